"""Market data: bar merging, coarser bars, signal tables, rule backtests, diagnostics.

Symbols are independent: every window and aggregate is keyed by the series
(symbol or coin), so adding one symbol never changes another's rows and the
work spreads over as many tasks as there are series.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import lenient_double, nan_to_null
from quarry.operators.ordered import RANGE, in_ranges, running
from quarry.operators.series import add_signals, running_growth, series_window

BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "ingested_at"]
SIGNAL_COLUMNS = ["sma_20", "rsi_14", "momentum_10", "macd", "macd_signal", "returns"]
FEATURE_COLUMNS = ["symbol", "bar_ts", "close", "sma_20", "rsi_14", "momentum_10", "macd",
                   "macd_signal", "returns"]
TRADING_DAYS = 252


def select_bars(bars: DataFrame, symbols: Sequence[str] | None = None, as_of: dt.datetime | None = None,
                period_days: int | None = None) -> DataFrame:
    """Bars of some symbols in a look-back period; these are column filters that reach the scan.

    A look-back without ``as_of`` ends at the latest bar of any symbol.
    """
    chosen = bars if symbols is None else bars.where(F.col("symbol").isin(list(symbols)))
    if as_of is None and period_days is None:
        return chosen
    end = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else bars.agg(F.max("bar_ts")).scalar()
    chosen = chosen.where(F.col("bar_ts") <= end)
    if period_days is None:
        return chosen
    return chosen.where(F.col("bar_ts") > F.timestamp_add("DAY", F.lit(-period_days), end))


def clean_bars(bars: DataFrame, symbols: Sequence[str] | None = None,
               as_of: dt.datetime | None = None, period_days: int | None = None,
               value_cols: Sequence[str] | None = None) -> DataFrame:
    """One current bar per (symbol, bar_ts): the latest delivery wins.

    Ties on ingested_at go to the larger close (NULL/NaN last).  NaN prices become
    NULL.  Implemented as a grouped max_by, so duplicates collapse in the
    map-side partial aggregate before the shuffle.  The optional choice of bars is
    that of ``select_bars``.  ``value_cols``
    narrows the bar to the columns a caller needs (close is always kept), so
    the scan reads only those; the kept close is the same either way, since
    the other columns only break ties between rows with equal close.
    """
    bars = select_bars(bars, symbols, as_of, period_days)
    values = ["open", "high", "low", "close", "volume"]
    if value_cols is not None:
        values = [c for c in values if c in set(value_cols) | {"close"}]
    clean = bars.select(
        "symbol", "bar_ts",
        *[nan_to_null(c).alias(c) if c != "volume" else F.col(c) for c in values], "ingested_at")
    ties = [F.coalesce(c, F.lit(float("-inf"))) if c != "volume" else F.coalesce(c, F.lit(-1).cast("bigint"))
            for c in values if c != "close"]
    rank = F.struct(F.col("ingested_at"), F.col("close").isNotNull(),
                    F.coalesce("close", F.lit(float("-inf"))), *ties)
    row = F.struct(*[F.col(c) for c in values + ["ingested_at"]])
    return (clean.groupBy("symbol", "bar_ts").agg(F.max_by(row, rank).alias("b"))
            .select("symbol", "bar_ts", "b.*"))


def resample_bars(clean: DataFrame, unit: str = "week", out: str = "week_start") -> DataFrame:
    """Coarser bars per symbol: first open, max high, min low, last close, summed volume.

    ``unit`` is a date_trunc unit ('week' starts on Monday, 'month', 'quarter',
    'year').  The last close is the latest bar's close even when it is NULL.
    """
    start = F.to_date(F.date_trunc(unit, "bar_ts"))
    return (clean.groupBy("symbol", start.alias(out))
            .agg(F.min_by("open", "bar_ts").alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "bar_ts").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bar_count")))


def weekly_bars(clean: DataFrame) -> DataFrame:
    """One bar per symbol and Monday-started week."""
    return resample_bars(clean, "week", "week_start")


# Look-back periods as a vendor states them, in days or months.
PERIOD_DAYS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
# Bar sizes as a vendor states them, as date_trunc units.
INTERVAL_UNITS = {"1d": None, "1wk": "week", "1mo": "month", "3mo": "quarter"}


def equity_bars(bars: DataFrame, tickers: Sequence[str] | None, period: str = "1y", interval: str = "1d",
                as_of: dt.datetime | None = None) -> DataFrame:
    """Bars of some tickers over a look-back period ending at ``as_of``, at a bar size.

    Deliveries are merged first (latest wins); 'max' keeps all history.  The
    period is measured back from ``as_of`` (default: the latest bar of any ticker).
    """
    clean = clean_bars(bars, tickers)
    if period != "max":
        end = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else bars.agg(F.max("bar_ts")).scalar()
        if period in PERIOD_DAYS:
            lo = F.timestamp_add("DAY", F.lit(-PERIOD_DAYS[period]), end)
        elif period in PERIOD_MONTHS:
            lo = F.timestamp_add("MONTH", F.lit(-PERIOD_MONTHS[period]), end)
        else:
            raise ValueError(f"unknown period {period!r}")
        clean = clean.where((F.col("bar_ts") > lo) & (F.col("bar_ts") <= end))
    if interval not in INTERVAL_UNITS:
        raise ValueError(f"unknown interval {interval!r}")
    unit = INTERVAL_UNITS[interval]
    if unit is None:
        return clean
    return resample_bars(clean, unit, "bar_start")


def lookback_bars(bars: DataFrame, tickers: Sequence[str] | None = None,
                  periods: Sequence[str] = ("5d", "6mo", "1y", "max"), sizes: Sequence[str] = ("1d", "1wk", "1mo"),
                  as_of: dt.date | None = None) -> DataFrame:
    """Bars for every look-back period and bar size at once, from one pass over the merged bars.

    A period holds the bars dated after ``as_of`` (default: the latest date of any bar) minus its
    length, up to ``as_of``.  Earlier bars never count, also not in a week or month that the period cuts.
    """
    day = F.to_date("bar_ts")
    end = F.lit(as_of) if as_of is not None else bars.agg(F.max(day)).scalar()
    held = []
    for period in periods:
        after = (F.date_sub(end, PERIOD_DAYS[period]) if period in PERIOD_DAYS else
                 F.add_months(end, -PERIOD_MONTHS[period]) if period != "max" else None)
        inside = (day <= end) if after is None else (day <= end) & (day > after)
        for size in sizes:
            unit = INTERVAL_UNITS[size]
            start = day if unit is None else F.to_date(F.date_trunc(unit, "bar_ts"))
            held.append(F.when(inside, F.struct(F.lit(period).alias("period"), F.lit(size).alias("bar_size"),
                                                start.alias("bar_start"))))
    return (clean_bars(bars, tickers).withColumn("at", F.explode(F.array_compact(F.array(*held))))
            .groupBy("at.period", "at.bar_size", "symbol", "at.bar_start")
            .agg(F.min_by("open", "bar_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "bar_ts").alias("close"), F.sum("volume").alias("volume"))
            .select("period", "bar_size", "symbol", "bar_start", "open", "high", "low", "close", "volume"))


PRICE_CANDIDATES = ["close", "Close", "price"]


def normalize_prices(df: DataFrame, sep: str = "|", symbol: str | None = None) -> DataFrame:
    """Wide vendor frames to one long price table keyed by symbol.

    Column names of the form ``field<sep>ticker`` (a two-level header) are
    split; each ticker becomes rows tagged with ``symbol``.  The price column is
    the first of close, Close, price that exists (else ValueError); names are
    then lower-cased and NaN prices become NULL.
    """
    split = [c for c in df.columns if sep in c]
    if split:
        keep = [c for c in df.columns if sep not in c]
        tickers = sorted({c.split(sep, 1)[1] for c in split})
        fields = sorted({c.split(sep, 1)[0] for c in split})
        rows = F.array(*[F.struct(F.lit(t).alias("symbol"), *[
            (F.col(f"`{f}{sep}{t}`") if f"{f}{sep}{t}" in split else F.lit(None)).alias(f) for f in fields])
            for t in tickers])
        df = df.select(*keep, F.inline(rows))
    elif symbol is not None:
        df = df.withColumn("symbol", F.lit(symbol))
    price = next((c for c in PRICE_CANDIDATES if c in df.columns), None)
    if price is None:
        raise ValueError(f"no price column among {PRICE_CANDIDATES}: {df.columns}")
    lowered = [F.col(f"`{c}`").alias(c.lower()) for c in df.columns if c != price]
    return df.select(*lowered, nan_to_null(F.col(price)).alias("close"))


def trend_signals(df: DataFrame, price: str = "close", keys: Sequence[str] = ("symbol",),
                  order: str = "bar_ts") -> DataFrame:
    """Add sma_20, rsi_14 and momentum_10 of ``price`` per series."""
    return add_signals(df, price, keys, order, sma=[20], rsi=[14], momentum=[10])


def signal_table(df: DataFrame, price: str = "close", keys: Sequence[str] = ("symbol",),
                 order: str = "bar_ts") -> DataFrame:
    """All signals of a series in one table: SMA, RSI, momentum, MACD, signal, returns."""
    return add_signals(df, price, keys, order, sma=[20], rsi=[14], momentum=[10], returns=True, macd=(12, 26, 9))


def market_features(clean: DataFrame) -> DataFrame:
    """The wide signal table (close, SMA, RSI, momentum, MACD, signal line, returns) per symbol and day."""
    return signal_table(clean.select("symbol", "bar_ts", "close")).select(*FEATURE_COLUMNS)


def rule_positions(features: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "bar_ts",
                   rsi_low: float = 40, rsi_high: float = 60, price: str = "close") -> DataFrame:
    """RSI/SMA rule: +1 oversold above trend, -1 overbought below trend, else 0.

    The position is held from the next row (one-row delay), so the first row has
    no position; strategy_returns = position * returns.
    """
    w = series_window(keys, order)
    raw = (F.when((F.col("rsi_14") < rsi_low) & (F.col(price) > F.col("sma_20")), 1)
           .when((F.col("rsi_14") > rsi_high) & (F.col(price) < F.col("sma_20")), -1)
           .otherwise(0))
    return (features.withColumn("position", F.lag(raw, 1).over(w).cast("int"))
            .withColumn("strategy_returns", F.col("position") * F.col("returns")))


def performance(df: DataFrame, keys: Sequence[str], strategy: str = "strategy_returns",
                market: str | None = "returns") -> DataFrame:
    """total_return (sum), annualised Sharpe and final growth of one per series."""
    r = F.col(strategy)
    aggs = [
        F.coalesce(F.sum(r), F.lit(0.0)).alias("total_return"),
        F.when(F.count(r) >= 2,
               F.avg(r) / (F.stddev_samp(r) + F.lit(1e-10)) * F.lit(math.sqrt(TRADING_DAYS))
               ).alias("sharpe_ratio"),
        F.product(F.lit(1.0) + F.coalesce(r, F.lit(0.0))).alias("final_cum_strategy"),
    ]
    if market is not None:
        aggs.append(F.product(F.lit(1.0) + F.coalesce(F.col(market), F.lit(0.0))).alias("final_cum_market"))
    return df.groupBy(*keys).agg(*aggs)


def cumulative_curves(positions: DataFrame, keys: Sequence[str] = ("symbol",),
                      order: str = "bar_ts", fill: bool = True) -> DataFrame:
    """Growth-of-one curves of the strategy and of holding; ``fill=False`` leaves rows without a return NULL."""
    w = series_window(keys, order)
    return positions.select(*keys, order, "position", "strategy_returns",
                            running_growth(F.col("strategy_returns"), w, fill).alias("cum_strategy"),
                            running_growth(F.col("returns"), w, fill).alias("cum_market"))


def parameter_sweep(features: DataFrame, lows: Sequence[int] = (30, 35, 40),
                    highs: Sequence[int] = (60, 65, 70)) -> DataFrame:
    """Rule backtest for every (rsi_low, rsi_high) pair in one pass over the rows.

    Positions of all pairs are columns of the same window (no row copies); the
    per-symbol aggregate computes every pair's figures, then a stack turns the
    pair columns into rows.
    """
    w = series_window(["symbol"], "bar_ts")
    pairs = [(lo, hi) for lo in lows for hi in highs]
    cols = []
    for lo, hi in pairs:
        raw = (F.when((F.col("rsi_14") < lo) & (F.col("close") > F.col("sma_20")), 1)
               .when((F.col("rsi_14") > hi) & (F.col("close") < F.col("sma_20")), -1).otherwise(0))
        cols.append((F.lag(raw, 1).over(w) * F.col("returns")).alias(f"sr_{lo}_{hi}"))
    rets = features.select("symbol", *cols)
    aggs = []
    for lo, hi in pairs:
        r = F.col(f"sr_{lo}_{hi}")
        aggs.append(F.struct(
            F.lit(lo).alias("rsi_low"), F.lit(hi).alias("rsi_high"),
            F.coalesce(F.sum(r), F.lit(0.0)).alias("total_return"),
            F.when(F.count(r) >= 2, F.avg(r) / (F.stddev_samp(r) + F.lit(1e-10))
                   * F.lit(math.sqrt(TRADING_DAYS))).alias("sharpe_ratio")).alias(f"p_{lo}_{hi}"))
    per_symbol = rets.groupBy("symbol").agg(*aggs)
    return per_symbol.select("symbol", F.inline(F.array(*[F.col(f"p_{lo}_{hi}") for lo, hi in pairs])))


def walk_forward(clean: DataFrame, sma: Sequence[int] = (10, 20, 50), rsi: Sequence[int] = (7, 14, 21),
                 rsi_low: float = 40, rsi_high: float = 60) -> DataFrame:
    """Choose the rule's windows per symbol on past years, then measure the choice on the next year.

    One pass over the bars gives each pair of windows its count, mean and squared deviations a
    year.  These merge, so the figures of all years before a test year need no second pass.
    """
    pairs = [(a, b) for a in sorted(sma) for b in sorted(rsi)]
    signals = add_signals(clean.select("symbol", "bar_ts", "close"), "close", ["symbol"], "bar_ts", sma=sma, rsi=rsi,
                          returns=True)
    raw = F.array(*[F.when((F.col(f"rsi_{b}") < rsi_low) & (F.col("close") > F.col(f"sma_{a}")), 1)
                    .when((F.col(f"rsi_{b}") > rsi_high) & (F.col("close") < F.col(f"sma_{a}")), -1).otherwise(0)
                    for a, b in pairs])
    held = F.lag(raw).over(series_window(["symbol"], "bar_ts"))
    rows = signals.select("symbol", F.year("bar_ts").alias("year"), "returns", held.alias("held"))
    r = [F.col("held")[i] * F.col("returns") for i in range(len(pairs))]
    yearly = rows.groupBy("symbol", "year").agg(F.array(*[
        F.struct(F.lit(a).alias("sma_window"), F.lit(b).alias("rsi_window"), F.count(x).cast("double").alias("n"),
                 F.coalesce(F.avg(x), F.lit(0.0)).alias("mean"),
                 F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias("squares"),
                 F.coalesce(F.sum(x), F.lit(0.0)).alias("total")) for (a, b), x in zip(pairs, r)]).alias("pair"))
    figures = yearly.select("symbol", "year", F.inline("pair"))
    past = Window.partitionBy("symbol", "sma_window", "rsi_window").orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1)
    known = figures.withColumn("past", F.collect_list(F.struct("n", "mean", "squares")).over(past)).where("size(past) > 0")

    def added(of):
        return F.aggregate("past", F.lit(0.0), lambda total, y: total + of(y))

    known = known.withColumn("past_n", added(lambda y: y["n"]))
    known = known.withColumn("past_mean", F.coalesce(F.try_divide(added(lambda y: y["n"] * y["mean"]), "past_n"), F.lit(0.0)))
    spread = added(lambda y: y["squares"] + y["n"] * F.pow(y["mean"] - F.col("past_mean"), 2.0))
    scored = known.withColumn("train_sharpe", sharpe(F.col("past_n"), F.col("past_mean"), spread))
    choice = Window.partitionBy("symbol", "year").orderBy(F.round("train_sharpe", 6).desc_nulls_last(), "sma_window",
                                                          "rsi_window")
    return (scored.withColumn("place", F.row_number().over(choice)).where("place = 1")
            .select("symbol", F.col("year").alias("test_year"), "sma_window", "rsi_window", "train_sharpe",
                    F.col("total").alias("test_return"),
                    sharpe(F.col("n"), F.col("mean"), F.col("squares")).alias("test_sharpe")))


def sharpe(n: Column, mean: Column, squares: Column) -> Column:
    """Annualised Sharpe ratio from a count, a mean and the sum of squared deviations; NULL below 2 returns."""
    deviation = F.sqrt(F.try_divide(squares, F.nullif(n - 1, F.lit(0.0))))
    return F.when(n >= 2, mean / (deviation + F.lit(1e-10)) * F.lit(math.sqrt(TRADING_DAYS)))


def risk_metrics(curves: DataFrame) -> DataFrame:
    """Drawdown, hit rate and turnover per symbol, from ``cumulative_curves``."""
    w = series_window(["symbol"], "bar_ts")
    peak = F.max("cum_strategy").over(w.rowsBetween(Window.unboundedPreceding, 0))
    position = F.coalesce("position", F.lit(0))
    rows = curves.select(
        "symbol", (F.try_divide(F.col("cum_strategy"), F.nullif(peak, F.lit(0.0))) - 1).alias("fall"),
        F.abs(position - F.lag(position, 1, 0).over(w)).alias("moved"),
        F.when((position != 0) & F.col("strategy_returns").isNotNull(), F.col("strategy_returns") > 0).alias("hit"))
    return rows.groupBy("symbol").agg(
        F.coalesce(F.min("fall"), F.lit(0.0)).alias("max_drawdown"), F.count("hit").alias("invested_bars"),
        F.avg(F.col("hit").cast("int")).alias("hit_rate"), F.sum("moved").cast("bigint").alias("turnover"))


def portfolio(positions: DataFrame, ranges: int | None = None) -> DataFrame:
    """The rule strategy as one equally weighted portfolio of all symbols, beside holding them all.

    Symbols out of the market earn nothing but keep their weight.
    """
    priced = F.col("returns").isNotNull()
    daily = positions.groupBy("bar_ts").agg(
        F.count("returns").alias("symbol_count"),
        F.count_if(priced & F.col("position").isin(1, -1)).alias("invested_count"),
        F.coalesce(F.avg("returns"), F.lit(0.0)).alias("market_return"),
        F.coalesce(F.avg(F.when(priced, F.coalesce("strategy_returns", F.lit(0.0)))), F.lit(0.0)).alias("strategy_return"))
    rows = in_ranges(daily, "bar_ts", ranges=ranges)
    for kind in ("market", "strategy"):
        rows = running(rows, [], ["bar_ts"], f"cum_{kind}", 1 + F.col(f"{kind}_return"), "product")
    rows = running(rows, [], ["bar_ts"], "peak", F.greatest("cum_strategy", F.lit(1.0)), "max")
    return rows.withColumn("drawdown", F.col("cum_strategy") / F.col("peak") - 1).drop("peak", RANGE)


def direction_labels(features: DataFrame, signals: Sequence[str] = ("rsi_14", "sma_20", "momentum_10", "macd"),
                     threshold: float = 0.0) -> DataFrame:
    """target = 1 when the next row's return beats ``threshold``; rows missing a signal dropped."""
    w = series_window(["symbol"], "bar_ts")
    labelled = features.withColumn(
        "target", F.when(F.lead("returns", 1).over(w) > threshold, 1).otherwise(0).cast("int"))
    return labelled.dropna(subset=list(signals)).select("symbol", "bar_ts", *signals, "target")


def latest_rows(features: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "bar_ts") -> DataFrame:
    """Each series' newest row, via a grouped max_by (no window, map-side reduced)."""
    others = [c for c in features.columns if c not in keys]
    return (features.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("r"))
            .select(*keys, "r.*"))


# --- crypto and macro payloads ------------------------------------------------

PRICE_BODY_SCHEMA = T.StructType([
    T.StructField("prices", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


def crypto_prices(quotes: DataFrame, coin_ids: Sequence[str] | None = None,
                  days: int | None = None) -> DataFrame:
    """Flatten market-chart payloads to one price per (coin_id, price_ts).

    Overlapping fetches are merged: the point from the latest fetch wins, ties to
    the larger price with NULL last.  Error bodies without prices give nothing.
    """
    if coin_ids is not None:
        quotes = quotes.where(F.col("coin_id").isin(list(coin_ids)))
    points = quotes.select("coin_id", "fetched_at",
                           F.explode(F.from_json("body", PRICE_BODY_SCHEMA)["prices"]).alias("p"))
    points = points.select(
        "coin_id", "fetched_at",
        F.timestamp_millis(F.get("p", 0).cast("bigint")).alias("price_ts"),
        F.get("p", 1).alias("price")).where(F.col("price_ts").isNotNull())
    rank = F.struct("fetched_at", F.col("price").isNotNull(), F.coalesce("price", F.lit(float("-inf"))))
    merged = points.groupBy("coin_id", "price_ts").agg(F.max_by("price", rank).alias("price"))
    if days is not None:
        latest = merged.groupBy("coin_id").agg(F.max("price_ts").alias("_latest"))
        merged = (merged.join(latest, "coin_id")
                  .where(F.col("price_ts") > F.col("_latest") - F.make_interval(days=F.lit(days)))
                  .drop("_latest"))
    return merged


def macro_values(points: DataFrame, series_id: str | None = None) -> DataFrame:
    """Typed series observations; missing markers are NULL, the largest value wins on repeats."""
    if series_id is not None:
        points = points.where(F.col("series_id") == F.lit(series_id))
    dated = points.where(F.col("obs_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).select(
        "series_id", F.try_to_date("obs_date", "yyyy-MM-dd").alias("obs_date"),
        lenient_double("value").alias("value"))
    return (dated.where(F.col("obs_date").isNotNull())
            .groupBy("series_id", "obs_date").agg(F.max("value").alias("value")))


def latest_values(days: DataFrame, values: DataFrame) -> DataFrame:
    """For each day (trade_date) and series, the latest non-null value dated on or before it.

    An observation holds until the next one of its series; the days in between are listed and
    matched by equality, so no range join is needed.  ``days`` has at most one row a calendar day.
    """
    known = values.where("value is not null")
    until = F.date_sub(F.lead("obs_date").over(Window.partitionBy("series_id").orderBy("obs_date")), 1)
    first, last = days.agg(F.min("trade_date")).scalar(), days.agg(F.max("trade_date")).scalar()
    spans = (known.withColumn("until", F.least(until, last)).withColumn("since", F.greatest("obs_date", first))
             .where("since <= until"))
    return (spans.withColumn("trade_date", F.explode(F.sequence("since", "until")))
            .join(F.broadcast(days), "trade_date")
            .select("trade_date", "series_id", "obs_date", "value", F.datediff("trade_date", "obs_date").alias("age_days")))
