"""Saved forecast models: the coming month, categories they do not know, new bills, and feature ablation."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from quarry.operators import forecast as ops
from quarry.plans import electricity, forecast
from quarry.sources import read_table


@pytest.fixture
def linear_only(monkeypatch):
    monkeypatch.setattr(ops, "REGISTRY", ["linear_regression", "ridge"])


def _bills(spark, folder, rows, page=0):
    """Landed bills made up for the test: (development, borough, month, kWh, rate class)."""
    records = [(page, i, dt.datetime(2026, 1, 1), json.dumps({
        "development_name": name, "borough": borough, "revenue_month": month, "consumption_kwh": str(kwh),
        "days": "30", "rate_class": rate})) for i, (name, borough, month, kwh, rate) in enumerate(rows)]
    (spark.createDataFrame(records, "page_no long, pos int, fetched_at timestamp, record string")
     .write.mode("append").parquet(f"{folder}/bill_pages.parquet"))


def _months(first, n):
    year, month = map(int, first.split("-"))
    return [f"{year + (month - 1 + i) // 12}-{(month - 1 + i) % 12 + 1:02d}" for i in range(n)]


def test_coming_month_by_brute_force(spark, scratch, linear_only):
    rng = np.random.default_rng(4)
    months = _months("2021-03", 40)
    rows = [(f"D{d}", "BRONX" if d % 2 else "QUEENS", m, 100 * d + rng.integers(0, 50), "A")
            for d in range(1, 6) for m in months]
    rows += [("SHORT", "BRONX", m, 5, "A") for m in months[-11:]] + [("GONE", "BRONX", m, 5, "A") for m in months[:-1]]
    rows += [("TWO", b, m, k, "A") for m in months for b, k in (("BRONX", 10), ("QUEENS", 20))]
    _bills(spark, scratch, rows)
    got = {r.development_name: r for r in forecast.next_month_forecast(spark, scratch, f"{scratch}/out").collect()}
    assert set(got) == {"D1", "D2", "D3", "D4", "D5", "TWO"}
    for name, r in got.items():
        own = sorted((m, b, k) for n, b, m, k, _ in rows if n == name)
        assert r.revenue_month == dt.date(2024, 7, 1) and r.borough == own[-1][1]
        assert (r.lag_1_kwh, r.lag_12_kwh) == (own[-1][2], own[-12][2])
        assert r.rolling_mean_3_kwh == pytest.approx(sum(k for *_, k in own[-3:]) / 3)
        assert np.isfinite(r.predicted_kwh)
    again = {r.development_name: r for r in forecast.next_month_forecast(spark, scratch, f"{scratch}/out").collect()}
    assert again == got

    best = forecast.best_model_predictions(spark, scratch, f"{scratch}/out")
    rescored = forecast.saved_model_rescore(spark, scratch, f"{scratch}/out")
    joined = best.join(rescored.withColumnRenamed("predicted_kwh", "again"), ops.KEYS).collect()
    assert len(joined) == best.count() == rescored.count() > 0
    assert all(r.again == pytest.approx(r.predicted_kwh, rel=1e-9) for r in joined)

    _bills(spark, scratch, [(n, b, "2024-07", 7, "A") for n, b in (("D1", "BRONX"), ("D2", "QUEENS"))], page=1)
    later = {r.development_name: r for r in forecast.next_month_forecast(spark, scratch, f"{scratch}/out").collect()}
    assert set(later) == {"D1", "D2"} and later["D1"].lag_1_kwh == 7
    assert later["D1"].revenue_month == dt.date(2024, 8, 1)


def test_unknown_categories_are_scored_and_change_no_other_row(spark, data_root, scratch, linear_only):
    folder = os.path.join(data_root, "sf0.01")
    forecast.electricity_forecast_train(spark, folder, scratch)
    root = forecast.output_root(spark, folder, scratch)
    panel = read_table(spark, root, "development_panel")
    some = panel.where("borough is not null").limit(200)
    known = forecast._score_with_winner(spark, root, lambda _: some).collect()
    stranger = some.limit(50).replace({b: f"new {b}" for b, in some.select("borough").distinct().collect()}, subset=["borough"])
    both = forecast._score_with_winner(spark, root, lambda _: some.unionByName(stranger)).collect()
    key = lambda r: (r.development_name, r.borough, r.revenue_month)
    scored = {key(r): r.prediction for r in both}
    assert len(both) > len(known) > 0 and all(np.isfinite(p) for p in scored.values())
    assert all(scored[key(r)] == r.prediction for r in known)


def test_ablation_equals_separate_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    panel = electricity.development_panel(spark, folder)
    levels = ops.all_category_levels(panel)
    rows = ops.holdout_split(ops.forecast_features(panel, True, levels)).toPandas()
    train, test = rows[~rows.is_test], rows[rows.is_test]
    for cat in ops.CATEGORIES:
        test = test[test[cat].fillna("-").isin(train[cat].fillna("-").unique())]
    groups = ops.feature_groups(levels)
    assert sorted(sum(groups.values(), [])) == list(range(len(rows.features.iloc[0])))
    got = {r.left_out: r for r in forecast.forecast_feature_ablation(spark, folder).collect()}
    assert set(got) == {"none", *groups}
    for name, r in got.items():
        held = np.setdiff1d(np.arange(len(rows.features.iloc[0])), groups.get(name, []))
        x, xt = np.vstack(train.features)[:, held], np.vstack(test.features)[:, held]
        fit = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), train.label.to_numpy(), rcond=None)[0]
        error = np.column_stack([np.ones(len(xt)), xt]) @ fit - test.label.to_numpy()
        assert r.test_rows == len(test)
        assert (r.rmse, r.mae) == pytest.approx((np.sqrt((error ** 2).mean()), np.abs(error).mean()), rel=1e-7)
        assert r.rmse_ratio == pytest.approx(r.rmse / got["none"].rmse)


def test_least_squares_keep_their_digits_far_from_zero(spark):
    rng = np.random.default_rng(8)
    x = 1e8 + rng.normal(size=(3000, 2))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 5
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    assert ops.LinearForecast.fit(rows).coefficients == pytest.approx([3, -2], rel=1e-6)


def test_training_rows_spread_over_tasks(spark):
    rows = spark.range(25_000)
    assert ops.settled_rows(rows, ["id"]).rdd.getNumPartitions() == 3
    assert ops.settled_rows(rows.limit(10), ["id"]).rdd.getNumPartitions() == 1
