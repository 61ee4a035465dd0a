"""Market operators against brute-force Python on small series the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import market, stats
from quarry.operators.meta import classification_report, with_random_split
from quarry.operators.series import add_macd, add_signals


def _series(spark, prices, symbol="AAAA"):
    start = dt.datetime(2020, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, close double")


def _ema_by_recursion(xs, span):
    # The recursion written out: no value until the first price; at a price k rows
    # after the previous one, y = ((1-a)^k y + a x) / ((1-a)^k + a); a gap repeats y.
    a = 2.0 / (span + 1)
    out, y, gap = [], None, 0
    for x in xs:
        gap += 1
        if x is None:
            out.append(y)
            continue
        if y is None:
            y = x
        else:
            b = (1 - a) ** gap
            y = (b * y + a * x) / (b + a)
        gap = 0
        out.append(y)
    return out


def test_macd_matches_the_recursion_with_gaps(spark):
    rng = random.Random(3)
    prices = [None, None] + [100 + rng.gauss(0, 2) if rng.random() > 0.15 else None for _ in range(120)]
    got = add_macd(_series(spark, prices), "close", ["symbol"], "bar_ts").orderBy("bar_ts").collect()
    e12, e26 = _ema_by_recursion(prices, 12), _ema_by_recursion(prices, 26)
    line = [None if a is None else a - b for a, b in zip(e12, e26)]
    sig = _ema_by_recursion(line, 9)
    for r, a, b, m, s in zip(got, e12, e26, line, sig):
        for v, w in ((r["ema_12"], a), (r["ema_26"], b), (r["macd"], m), (r["macd_signal"], s)):
            assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9)
    small = add_macd(_series(spark, [10.0, None, 20.0]), "close", ["symbol"], "bar_ts")
    assert [round(r["ema_12"], 6) for r in small.orderBy("bar_ts").collect()][:1] == [10.0]
    assert _ema_by_recursion([10.0, None, 20.0], 7)[2] == pytest.approx(13.0769, abs=1e-4)


def test_trend_signals_and_returns_by_brute_force(spark):
    rng = random.Random(5)
    prices = [50 + rng.gauss(0, 1) for _ in range(60)]
    prices[25] = None
    out = add_signals(market.trend_signals(_series(spark, prices)), "close", ["symbol"], "bar_ts", returns=True)
    rows = out.orderBy("bar_ts").collect()
    q = []
    for p in prices:
        q.append(p if p is not None else q[-1])
    for i, r in enumerate(rows):
        win = prices[max(0, i - 19): i + 1]
        want_sma = None if len(win) < 20 or None in win else sum(win) / 20
        assert (r["sma_20"] is None) == (want_sma is None)
        if want_sma is not None:
            assert r["sma_20"] == pytest.approx(want_sma)
        d = [0.0] + [(prices[j] - prices[j - 1]) if prices[j] is not None and prices[j - 1] is not None else 0.0
                     for j in range(1, len(prices))]
        if i >= 13:
            g = sum(max(x, 0) for x in d[i - 13:i + 1]) / 14
            lo = sum(max(-x, 0) for x in d[i - 13:i + 1]) / 14
            assert r["rsi_14"] == pytest.approx(100 - 100 / (1 + g / (lo + 1e-10)))
        else:
            assert r["rsi_14"] is None
        mom = None if i < 10 or prices[i] is None or prices[i - 10] is None else prices[i] - prices[i - 10]
        assert (r["momentum_10"] is None and mom is None) or r["momentum_10"] == pytest.approx(mom)
        ret = None if i == 0 else q[i] / q[i - 1] - 1
        assert (r["returns"] is None and ret is None) or r["returns"] == pytest.approx(ret)
    assert rows[25]["returns"] == 0.0


def test_flat_series_rsi_is_zero(spark):
    rows = market.trend_signals(_series(spark, [5.0] * 20)).orderBy("bar_ts").collect()
    assert rows[13]["rsi_14"] == 0.0


def test_clean_bars_latest_delivery_wins(spark):
    t = dt.datetime(2021, 3, 1)
    late = dt.datetime(2021, 3, 5, tzinfo=dt.timezone.utc)
    early = dt.datetime(2021, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("AAAA", t, 1.0, 2.0, 0.5, 1.5, 10, early), ("AAAA", t, 1.0, 2.0, 0.5, 1.7, 10, late),
            ("AAAA", t, 1.0, 2.0, 0.5, float("nan"), 10, late), ("AAAA", t, 1.0, 2.0, 0.5, 1.7, 10, late),
            ("BBBB", t, float("nan"), 2.0, 0.5, None, None, early)]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, open double, high double, low double, "
                                     "close double, volume bigint, ingested_at timestamp")
    got = {r["symbol"]: r for r in market.clean_bars(df).collect()}
    assert got["AAAA"]["close"] == 1.7 and len(got) == 2
    assert got["BBBB"]["open"] is None and got["BBBB"]["close"] is None
    again = market.clean_bars(df.unionByName(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, market.clean_bars(df).collect()))


def test_weekly_bars(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 8, 12)]        # 2024-01-01 is a Monday
    rows = [("AAAA", d, float(i), float(i) + 1, float(i) - 1, None if i == 2 else float(i) + 0.5, 10, d)
            for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, open double, high double, low double, "
                                     "close double, volume bigint, ingested_at timestamp_ntz")
    got = {r["week_start"]: r for r in market.weekly_bars(df).collect()}
    first = got[dt.date(2024, 1, 1)]
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"], first["bar_count"]) == \
        (0.0, 3.0, -1.0, None, 30, 3)
    assert got[dt.date(2024, 1, 8)]["bar_count"] == 2


def test_backtest_and_sweep_agree(spark, data_root):
    from quarry.plans import market as jobs
    d = f"{data_root}/sf0.001"
    base = {r["symbol"]: r for r in jobs.rule_strategy_backtest(spark, d).collect()}
    sweep = {r["symbol"]: r for r in jobs.rule_parameter_sweep(spark, d).collect()
             if (r["rsi_low"], r["rsi_high"]) == (40, 60)}
    assert base.keys() == sweep.keys()
    for s in base:
        assert sweep[s]["total_return"] == pytest.approx(base[s]["total_return"])


def test_describe_histogram_correlation(spark):
    rng = np.random.default_rng(11)
    n = 400
    a = rng.normal(size=n)
    b = 2 * a + rng.normal(scale=0.1, size=n)
    rows = [("S" if i % 2 else "T", float(a[i]), None if i % 7 == 0 else float(b[i]), 3.0) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, x double, y double, c double")
    desc = {(r["symbol"], r["column_name"]): r for r in stats.describe_columns(df, ["symbol"], ["x", "y"]).collect()}
    xs = np.array([r[1] for r in rows if r[0] == "S"])
    d = desc[("S", "x")]
    assert d["n"] == len(xs) and d["mean"] == pytest.approx(xs.mean()) and d["std"] == pytest.approx(xs.std(ddof=1))
    assert [d["p25"], d["p50"], d["p75"]] == pytest.approx(list(np.percentile(xs, [25, 50, 75])))
    hist = stats.histogram(df, ["x", "c"], 30).collect()
    assert sum(r["count"] for r in hist if r["column_name"] == "x") == n
    const = sorted((r["bin"], r["bin_start"], r["count"]) for r in hist if r["column_name"] == "c")
    counts, edges = np.histogram(np.full(n, 3.0), bins=30, range=(2.5, 3.5))
    assert len(const) == 30 and const[0][1] == pytest.approx(2.5)
    assert [c for _, _, c in const] == list(counts)
    corr = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    mask = np.array([r[2] is not None for r in rows])
    want = np.corrcoef(a[mask], b[mask])[0, 1]
    assert corr[("x", "y")]["corr"] == pytest.approx(want) and corr[("y", "x")]["corr"] == pytest.approx(want)
    assert corr[("x", "y")]["n_pairs"] == mask.sum()
    assert corr[("x", "x")]["corr"] == 1.0 and corr[("c", "c")]["corr"] is None and corr[("x", "c")]["corr"] is None
    assert len(corr) == 9


def test_approx_quantiles_within_rank_error(spark):
    vals = list(np.random.default_rng(2).normal(size=2000))
    df = spark.createDataFrame([("S", float(v)) for v in vals], "symbol string, v double")
    r = stats.approx_quantiles(df, ["symbol"], ["v"]).first()
    s = sorted(vals)
    for q, name in [(0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
        rank = sum(1 for x in s if x <= r[name])
        assert (q - 0.01) * len(s) <= rank <= (q + 0.01) * len(s) + 1
        assert r[name] in vals


def test_random_split_share_and_report_laws(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 3 == 0).cast("int").alias("target"),
                                  (F.col("id") % 2 == 0).cast("int").alias("predicted"))
    split = with_random_split(df, ["k"])
    share = split.where("is_test").count() / 5000
    assert abs(share - 0.2) < 0.01
    assert sorted(r["k"] for r in split.where("is_test").collect()) == \
        sorted(r["k"] for r in with_random_split(df.repartition(7), ["k"]).where("is_test").collect())
    rep = {r["label"]: r for r in classification_report(df).collect()}
    pdf = df.toPandas()
    tp = ((pdf.target == 1) & (pdf.predicted == 1)).sum()
    assert rep["1"]["precision"] == pytest.approx(tp / (pdf.predicted == 1).sum())
    assert rep["1"]["recall"] == pytest.approx(tp / (pdf.target == 1).sum())
    assert rep["0"]["support"] + rep["1"]["support"] == 5000 == rep["accuracy"]["support"]
    assert rep["accuracy"]["precision"] == pytest.approx((pdf.target == pdf.predicted).mean())


@pytest.mark.parametrize("ranges", [3, 25, 400])
def test_signals_do_not_depend_on_how_series_are_cut(spark, data_root, ranges):
    from quarry.plans import market as jobs
    rng = random.Random(6)
    clean = jobs.price_bars_clean(spark, f"{data_root}/odd").select("symbol", "bar_ts", "close")
    clean = (clean.unionByName(_series(spark, [None, 3.0, None, None, 4.0, 5.0], "ZZZZ"))
             .unionByName(_series(spark, [None if 40 < i < 90 or rng.random() < 0.2 else 50 + rng.gauss(0, 3)
                                          for i in range(300)], "YYYY"))
             .unionByName(_series(spark, [None] * 30 + [0.0, 1.0, None, 2.0], "XXXX")))
    every = dict(sma=[3, 20], rsi=[14], momentum=[1, 10], returns=True, macd=(12, 26, 9))
    want = {(r["symbol"], r["bar_ts"]): r for r in
            add_signals(clean, "close", ["symbol"], "bar_ts", **every, ranges=1).collect()}
    got = add_signals(clean, "close", ["symbol"], "bar_ts", **every, ranges=ranges)
    assert got.columns[3:] == ["sma_3", "sma_20", "rsi_14", "momentum_1", "momentum_10", "returns", "ema_12", "ema_26",
                               "macd", "macd_signal"]
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[(r["symbol"], r["bar_ts"])]
        for c in got.columns[3:]:
            assert (r[c] is None and w[c] is None) or math.isclose(r[c], w[c], rel_tol=1e-9, abs_tol=1e-9), c


def test_a_carried_average_equals_the_recursion(spark):
    rng = random.Random(3)
    prices = [None, None] + [100 + rng.gauss(0, 2) if rng.random() > 0.3 else None for _ in range(90)]
    got = add_macd(_series(spark, prices), "close", ["symbol"], "bar_ts", ranges=30).orderBy("bar_ts").collect()
    fast, slow = _ema_by_recursion(prices, 12), _ema_by_recursion(prices, 26)
    signal = _ema_by_recursion([None if a is None else a - b for a, b in zip(fast, slow)], 9)
    for r, a, b, s in zip(got, fast, slow, signal):
        assert (r["ema_12"], r["ema_26"], r["macd_signal"]) == ((None,) * 3 if a is None else pytest.approx((a, b, s)))


def test_growth_curves_with_and_without_fill(spark):
    from quarry.operators.series import running_growth, series_window
    w = series_window(["symbol"], "bar_ts")
    rets = _series(spark, [None, 0.1, None, None]).withColumnRenamed("close", "returns")
    rows = rets.select("bar_ts", "returns", running_growth(F.col("returns"), w).alias("g"),
                       running_growth(F.col("returns"), w, fill=False).alias("h")).orderBy("bar_ts").collect()
    assert [r["returns"] is None for r in rows] == [True, False, True, True]
    assert [round(r["g"], 10) for r in rows] == [1.0, 1.1, 1.1, 1.1]
    assert [r["h"] if r["h"] is None else round(r["h"], 10) for r in rows] == [None, 1.1, None, None]


def test_crypto_lookback_days(spark, data_root):
    from quarry.plans import market as jobs
    d = f"{data_root}/sf0.001"
    full = jobs.crypto_price_series(spark, d)
    recent = jobs.crypto_price_series(spark, d, days=2)
    latest = {r["coin_id"]: r["m"] for r in full.groupBy("coin_id").agg(F.max("price_ts").alias("m")).collect()}
    rows = recent.collect()
    assert rows and all(latest[r["coin_id"]] - r["price_ts"] < dt.timedelta(days=2) for r in rows)
    want = [r for r in full.collect() if latest[r["coin_id"]] - r["price_ts"] < dt.timedelta(days=2)]
    assert len(rows) == len(want)
