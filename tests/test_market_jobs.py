"""Look-back bars, walk-forward choice, risk, portfolio and as-of values against brute-force Python."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import math
import os
import random

import pytest

from quarry.operators import market as ops
from quarry.plans import market
from quarry.sources import read_table

BARS = ("symbol string, bar_ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
        "ingested_at timestamp")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _close(got, want):
    return (got is None and want is None) or (None not in (got, want) and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9))


def _bars(spark, days, rng, symbols=("AAAA", "BBBB")):
    rows = []
    for symbol in symbols:
        price = 100.0
        for i in range(days):
            price *= math.exp(rng.gauss(0, 0.03))
            rows.append((symbol, dt.datetime(2019, 10, 1) + dt.timedelta(days=i), price, price + 1, price - 1,
                         None if rng.random() < 0.02 else price, rng.randrange(100) or None,
                         dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(rows, BARS), rows


def _add_months(day, months):
    at = day.year * 12 + day.month - 1 + months
    for last in (day.day, 30, 29, 28):
        try:
            return dt.date(at // 12, at % 12 + 1, min(day.day, last))
        except ValueError:
            continue


def test_lookback_bars(spark):
    bars, rows = _bars(spark, 900, random.Random(2))
    as_of = dt.date(2021, 8, 31)
    after = {"5d": as_of - dt.timedelta(days=5), "6mo": _add_months(as_of, -6), "1y": _add_months(as_of, -12), "max": dt.date.min}
    assert after["6mo"] == dt.date(2021, 2, 28)
    start = {"1d": lambda d: d, "1wk": lambda d: d - dt.timedelta(days=d.weekday()), "1mo": lambda d: d.replace(day=1)}
    groups = collections.defaultdict(list)
    for row in rows:
        for period, low in after.items():
            if row[0] == "AAAA" and low < row[1].date() <= as_of:
                for size, of in start.items():
                    groups[period, size, row[0], of(row[1].date())].append(row)
    want = {key: (g[0][2], max(r[3] for r in g), min(r[4] for r in g), g[-1][5], sum(r[6] or 0 for r in g) or None)
            for key, g in groups.items()}
    got = ops.lookback_bars(bars, ["AAAA", "none"], as_of=as_of).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)


def test_lookback_ends_at_the_latest_bar_of_any_ticker(spark):
    bars, rows = _bars(spark, 30, random.Random(2))
    short = bars.where("symbol = 'BBBB' or bar_ts < timestamp_ntz'2019-10-20'")
    assert ops.lookback_bars(short, ["AAAA"], ["5d"], ["1d"]).count() == 0
    assert ops.equity_bars(short, ["AAAA"], "5d").count() == 0
    assert ops.clean_bars(short, ["BBBB"], period_days=3).count() == 3


def _figures(values):
    values = [v for v in values if v is not None]
    if len(values) < 2:
        return sum(values), None
    mean = sum(values) / len(values)
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
    return sum(values), mean / (spread + 1e-10) * math.sqrt(252)


def test_walk_forward_by_brute_force(spark):
    bars, _ = _bars(spark, 1300, random.Random(8))
    clean = ops.clean_bars(bars).select("symbol", "bar_ts", "close")
    earned = collections.defaultdict(dict)
    for a in (10, 20, 50):
        for b in (7, 14, 21):
            signals = ops.add_signals(clean, "close", ["symbol"], "bar_ts", sma=[a], rsi=[b], returns=True)
            named = signals.withColumnsRenamed({f"sma_{a}": "sma_20", f"rsi_{b}": "rsi_14"})
            for r in ops.rule_positions(named).collect():
                earned[r.symbol, a, b].setdefault(r.bar_ts.year, []).append(r.strategy_returns)
    want = {}
    for symbol in ("AAAA", "BBBB"):
        for year in range(2020, 2024):
            scored = []
            for (name, a, b), years in earned.items():
                if name == symbol:
                    train = _figures([v for y, values in years.items() if y < year for v in values])[1]
                    scored.append((train is None, -round(train or 0, 6), a, b, train, *_figures(years[year])))
            want[symbol, year] = min(scored)[2:]
    got = {(r.symbol, r.test_year): tuple(r[2:]) for r in ops.walk_forward(clean).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row[:2] == want[key][:2] and all(map(_close, row[2:], want[key][2:])), key
    earlier = ops.walk_forward(clean.where("year(bar_ts) <= 2021")).collect()
    assert {(r.symbol, r.test_year): tuple(r[2:5]) for r in earlier} == {k: v[:3] for k, v in got.items() if k[1] <= 2021}


def test_risk_metrics_by_brute_force(spark, folder):
    series = collections.defaultdict(list)
    for r in market.cumulative_return_curves(spark, folder).collect():
        series[r.symbol].append(r)
    got = {r.symbol: r for r in market.strategy_risk_metrics(spark, folder).collect()}
    assert got.keys() == series.keys()
    for symbol, rows in series.items():
        rows.sort(key=lambda r: r.bar_ts)
        peak, fall, turnover, before, hits = 0.0, 0.0, 0, 0, []
        for r in rows:
            peak = max(peak, r.cum_strategy)
            fall = min(fall, r.cum_strategy / peak - 1)
            turnover += abs((r.position or 0) - before)
            before = r.position or 0
            if r.position and r.strategy_returns is not None:
                hits.append(r.strategy_returns > 0)
        m = got[symbol]
        assert _close(m.max_drawdown, fall) and (m.invested_bars, m.turnover) == (len(hits), turnover)
        assert _close(m.hit_rate, sum(hits) / len(hits) if hits else None)


def test_portfolio_by_brute_force(spark, folder, scratch):
    positions = market.rule_positions(spark, folder)
    days = collections.defaultdict(list)
    for r in positions.collect():
        days[r.bar_ts].append(r)
    for got in (market.portfolio_backtest(spark, folder, scratch), ops.portfolio(positions, ranges=40)):
        rows = sorted(got.collect(), key=lambda r: r.bar_ts)
        assert [r.bar_ts for r in rows] == sorted(days)
        cum_market = cum_strategy = peak = 1.0
        for r in rows:
            priced = [p for p in days[r.bar_ts] if p.returns is not None]
            gain = sum(p.returns for p in priced) / len(priced) if priced else 0
            own = sum(p.strategy_returns or 0 for p in priced) / len(priced) if priced else 0
            cum_market, cum_strategy = cum_market * (1 + gain), cum_strategy * (1 + own)
            peak = max(peak, cum_strategy)
            assert (r.symbol_count, r.invested_count) == (len(priced), sum(bool(p.position) for p in priced))
            assert all(map(_close, r[3:], (gain, own, cum_market, cum_strategy, cum_strategy / peak - 1)))
    assert read_table(spark, scratch, "portfolio").count() == len(days)


def test_a_portfolio_of_one_symbol_follows_its_curve(spark, folder):
    positions = market.rule_positions(spark, folder)
    one = positions.where(positions.symbol == positions.first().symbol)
    curves = {r.bar_ts: r for r in ops.cumulative_curves(one).collect()}
    for r in ops.portfolio(one).collect():
        assert _close(r.cum_market, curves[r.bar_ts].cum_market) and _close(r.cum_strategy, curves[r.bar_ts].cum_strategy)


def test_asof_values_by_brute_force(spark, folder):
    known = collections.defaultdict(list)
    for r in market.macro_series_values(spark, folder).collect():
        if r.value is not None:
            known[r.series_id].append((r.obs_date, r.value))
    days = {r.bar_ts.date() for r in market.clean_bars(spark, folder).collect()}
    want = set()
    for series, points in known.items():
        points.sort()
        for day in days:
            at = bisect.bisect_right(points, (day, math.inf))
            if at:
                want.add((day, series, *points[at - 1], (day - points[at - 1][0]).days))
    got = market.macro_asof_daily(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 1000


def test_deliveries_merge_into_the_clean_table(spark, folder, scratch):
    first = market.price_bars_clean(spark, folder, out_root=scratch)
    rows = sorted(map(str, first.collect()))
    assert rows == sorted(map(str, market.price_bars_clean(spark, folder, out_root=scratch).collect()))
    assert rows == sorted(map(str, market.clean_bars(spark, folder).collect()))


def test_jobs_write_their_tables(spark, folder, scratch):
    signals = market.market_signal_features(spark, folder, scratch)
    assert read_table(spark, scratch, "market_signal_features").count() == signals.count() > 0
    performance = market.rule_strategy_backtest(spark, folder, out_root=scratch)
    assert read_table(spark, scratch, "rule_positions").count() == signals.count()
    assert read_table(spark, scratch, "rule_performance").count() == performance.count() > 0
