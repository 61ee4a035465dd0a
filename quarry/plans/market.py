"""Market-signal jobs over a folder of landed tables (price_bars, coin_quotes, macro_points)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import market as ops
from quarry.operators import stats
from quarry.operators.series import add_macd, add_signals
from quarry.session import cut_lineage, work_path
from quarry.sources import input_version, read_landed, read_table, write_full_refresh
from quarry.sources.sinks import current_version

DIAGNOSTIC_COLUMNS = ["sma_20", "rsi_14", "momentum_10", "macd", "macd_signal", "returns"]


def output_root(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """``out_root``, by default a folder for the bars as they are now."""
    return out_root or work_path(spark, "market", input_version(spark, data_dir, "price_bars"))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_bars(read_landed(spark, data_dir, "price_bars"))


def price_bars_clean(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                     as_of: dt.datetime | None = None, period_days: int | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Merge the landed deliveries into the table ``price_bars_clean`` and return it, or a part of it.

    Bars that the table has already compete with new deliveries by the same rule, so landing
    a delivery twice changes nothing.
    """
    root = output_root(spark, data_dir, out_root)
    bars = read_landed(spark, data_dir, "price_bars")
    if current_version(spark, root, "price_bars_clean") is not None:
        bars = read_table(spark, root, "price_bars_clean").unionByName(bars)
    write_full_refresh(ops.clean_bars(bars), root, "price_bars_clean")
    return ops.select_bars(read_table(spark, root, "price_bars_clean"), symbols, as_of, period_days)


def clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars narrowed to (symbol, bar_ts, close): the input of every signal."""
    bars = read_landed(spark, data_dir, "price_bars").select("symbol", "bar_ts", "close", "ingested_at")
    return ops.clean_bars(bars, value_cols=["close"]).select("symbol", "bar_ts", "close")


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_bars(clean_bars(spark, data_dir))


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_closes(spark, data_dir)
    return ops.trend_signals(clean).select("symbol", "bar_ts", "close", "sma_20", "rsi_14", "momentum_10")


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_closes(spark, data_dir)
    return add_macd(clean, "close", ["symbol"], "bar_ts").select(
        "symbol", "bar_ts", "ema_12", "ema_26", "macd", "macd_signal")


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_closes(spark, data_dir)
    return add_signals(clean, "close", ["symbol"], "bar_ts", returns=True).select("symbol", "bar_ts", "returns")


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.market_features(clean_closes(spark, data_dir))


def market_signal_features(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge deliveries into clean bars and write the table of all signals, replacing the previous one."""
    root = output_root(spark, data_dir, out_root)
    write_full_refresh(signal_table(spark, data_dir), root, "market_signal_features")
    return read_table(spark, root, "market_signal_features")


def rule_positions(spark: SparkSession, data_dir: str, rsi_low: float = 40, rsi_high: float = 60) -> DataFrame:
    return ops.rule_positions(signal_table(spark, data_dir), rsi_low=rsi_low, rsi_high=rsi_high)


def rule_strategy_backtest(spark: SparkSession, data_dir: str, rsi_low: float = 40, rsi_high: float = 60,
                           out_root: str | None = None) -> DataFrame:
    """Per-symbol performance of the RSI/SMA rule; writes the positions of every bar and the performance."""
    root = output_root(spark, data_dir, out_root)
    write_full_refresh(rule_positions(spark, data_dir, rsi_low, rsi_high), root, "rule_positions")
    write_full_refresh(ops.performance(read_table(spark, root, "rule_positions"), ["symbol"]), root, "rule_performance")
    return read_table(spark, root, "rule_performance")


def rule_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows chosen per symbol on past years only, with what the choice earned in the following year."""
    return ops.walk_forward(clean_closes(spark, data_dir))


def strategy_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown, hit rate and turnover of the rule strategy per symbol."""
    return ops.risk_metrics(cumulative_return_curves(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The rule strategy over all symbols as one portfolio, day by day; written as a table."""
    root = output_root(spark, data_dir, out_root)
    write_full_refresh(ops.portfolio(rule_positions(spark, data_dir)), root, "portfolio")
    return read_table(spark, root, "portfolio")


def cumulative_return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cumulative_curves(rule_positions(spark, data_dir))


def rule_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parameter_sweep(signal_table(spark, data_dir))


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.direction_labels(signal_table(spark, data_dir))


def signal_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_columns(signal_table(spark, data_dir), ["symbol"], DIAGNOSTIC_COLUMNS)


def signal_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return stats.histogram(signal_table(spark, data_dir), DIAGNOSTIC_COLUMNS, bins)


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(signal_table(spark, data_dir), DIAGNOSTIC_COLUMNS)


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(signal_table(spark, data_dir), ["symbol"],
                                  ["sma_20", "rsi_14", "momentum_10", "macd", "returns"])


def crypto_price_series(spark: SparkSession, data_dir: str, coin_ids: Sequence[str] | None = None,
                        days: int | None = None) -> DataFrame:
    return ops.crypto_prices(read_landed(spark, data_dir, "coin_quotes"), coin_ids, days)


def crypto_rule_backtest(spark: SparkSession, data_dir: str, rsi_low: float = 40,
                         rsi_high: float = 60) -> DataFrame:
    prices = crypto_price_series(spark, data_dir).withColumnRenamed("price", "close")
    keys, order = ["coin_id"], "price_ts"
    feats = ops.signal_table(prices, "close", keys, order)
    positions = ops.rule_positions(feats, keys, order, rsi_low, rsi_high)
    return ops.performance(positions, keys)


def macro_series_values(spark: SparkSession, data_dir: str, series_id: str | None = None) -> DataFrame:
    return ops.macro_values(read_landed(spark, data_dir, "macro_points"), series_id)


def monthly_bars(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                 period: str = "max") -> DataFrame:
    """One bar per symbol and calendar month over a vendor-style look-back period."""
    return ops.equity_bars(read_landed(spark, data_dir, "price_bars"), symbols, period, "1mo")


def equity_bars_lookback(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                         periods: Sequence[str] = ("5d", "6mo", "1y", "max"), sizes: Sequence[str] = ("1d", "1wk", "1mo"),
                         as_of: dt.date | None = None) -> DataFrame:
    """Bars by ticker, look-back period and bar size, as a market-data vendor serves them."""
    return ops.lookback_bars(read_landed(spark, data_dir, "price_bars"), tickers, periods, sizes, as_of)


def macro_asof_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every economic series on every trading day, with the latest value dated by then."""
    days = read_landed(spark, data_dir, "price_bars").select(F.to_date("bar_ts").alias("trade_date")).distinct()
    return ops.latest_values(cut_lineage(days), cut_lineage(macro_series_values(spark, data_dir)))
