"""Forecast features, split, least squares, metrics and a tree model against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import forecast as ops
from quarry.plans import electricity, forecast


@pytest.fixture(scope="module")
def panel_pdf(spark, data_root):
    return electricity.development_panel(spark, os.path.join(data_root, "sf0.01")).toPandas()


def test_features_by_brute_force(spark, data_root, panel_pdf):
    feats = forecast.forecast_features(spark, os.path.join(data_root, "sf0.01")).toPandas()
    rows = panel_pdf.dropna(subset=ops.BASE_FEATURES + ["consumption_kwh"])
    assert len(feats) == len(rows)
    boroughs = sorted(rows.borough.dropna().unique())
    rates = sorted(rows.dominant_rate_class.dropna().unique())
    assert len(feats.features.iloc[0]) == 6 + len(boroughs) + 1 + len(rates) + 1
    key = ["development_name", "borough", "revenue_month"]
    merged = feats.merge(rows, on=key)
    for _, r in merged.head(200).iterrows():
        m = r.month_of_year
        want = [r.lag_1_kwh, r.lag_12_kwh, r.rolling_mean_3_kwh, r.avg_billing_days,
                math.sin(2 * math.pi * m / 12), math.cos(2 * math.pi * m / 12)]
        want += [1.0 if r.borough == b else 0.0 for b in boroughs] + [1.0 if r.borough is None else 0.0]
        want += [1.0 if r.dominant_rate_class == c else 0.0 for c in rates]
        want += [1.0 if r.dominant_rate_class is None else 0.0]
        assert list(r.features) == pytest.approx(want)
        assert r.label == r.consumption_kwh


def test_holdout_is_the_last_twelve_months(spark, data_root):
    split = forecast.forecast_holdout_split(spark, os.path.join(data_root, "sf0.01")).toPandas()
    latest = split.revenue_month.max()
    months = sorted(split[split.is_test].revenue_month.unique())
    assert months[-1] == latest and len(months) <= 12
    assert all((latest.year - m.year) * 12 + latest.month - m.month < 12 for m in months)
    assert not any((latest.year - m.year) * 12 + latest.month - m.month < 12
                   for m in split[~split.is_test].revenue_month)


def test_least_squares_match_closed_forms(spark, data_root):
    rows = forecast.split_features(spark, os.path.join(data_root, "sf0.01")).toPandas()
    tr, te = rows[~rows.is_test], rows[rows.is_test]
    x, y, xt = np.vstack(tr.features), tr.label.to_numpy(), np.vstack(te.features)
    coef = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    want_ols = np.column_stack([np.ones(len(xt)), xt]) @ coef
    xm, ym = x.mean(0), y.mean()
    w = np.linalg.solve((x - xm).T @ (x - xm) + np.eye(x.shape[1]), (x - xm).T @ (y - ym))
    want_ridge = xt @ w + (ym - xm @ w)
    key = ["development_name", "borough", "revenue_month"]
    for fit, want in ((forecast.forecast_linear_fit, want_ols), (forecast.forecast_ridge_fit, want_ridge)):
        got = fit(spark, os.path.join(data_root, "sf0.01")).toPandas()
        merged = te.assign(want=want).merge(got, on=key)
        assert len(merged) == len(te)
        assert np.allclose(merged.predicted_kwh, merged.want, rtol=1e-8, atol=1e-6)
        assert (merged.actual_kwh == merged.label).all()


def test_regression_metrics_by_hand(spark):
    pred = spark.createDataFrame(
        [("m", 10.0, 11.0), ("m", 0.0, 1.0), ("m", 20.0, 19.0), ("m", 5.0, 5.4), ("z", 1.0, 1.0)],
        "model_name string, actual_kwh double, predicted_kwh double")
    got = {r["model_name"]: r for r in ops.regression_metrics(pred, ["m", "z", "empty"]).collect()}
    a = np.array([10.0, 0.0, 20.0, 5.0])
    p = np.array([11.0, 1.0, 19.0, 5.4])
    e = p - a
    m = got["m"]
    assert m["rmse"] == pytest.approx(np.sqrt((e ** 2).mean()))
    assert m["mae"] == pytest.approx(np.abs(e).mean())
    assert m["mape"] == pytest.approx(100 * np.mean(np.abs(e[a != 0] / a[a != 0])))
    assert m["r2"] == pytest.approx(1 - (e ** 2).sum() / ((a - a.mean()) ** 2).sum())
    assert m["hit_rate_10pct"] == pytest.approx(100 * 3 / 4)     # the zero actual is a miss
    assert got["z"]["is_best"] and not m["is_best"] and got["empty"]["rmse"] is None


def test_forest_beats_the_mean_and_stays_in_range(spark, data_root):
    rows = forecast.split_features(spark, os.path.join(data_root, "sf0.01"))
    got = forecast.forecast_forest_fit(spark, os.path.join(data_root, "sf0.01")).toPandas()
    train = rows.where(~F.col("is_test")).agg(F.avg("label"), F.min("label"), F.max("label")).first()
    assert len(got) >= 30
    rmse = np.sqrt(((got.predicted_kwh - got.actual_kwh) ** 2).mean())
    base = np.sqrt(((train[0] - got.actual_kwh) ** 2).mean())
    assert rmse < base
    assert got.predicted_kwh.between(train[1], train[2]).all()


def test_leaderboard_winner_is_saved_and_reloads(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    board = forecast.electricity_forecast_train(spark, d, scratch).toPandas()
    assert list(board.model_name) == ops.REGISTRY and board.is_best.sum() == 1
    best = forecast.best_model_predictions(spark, d, scratch).toPandas()
    winner = board[board.is_best].iloc[0]
    assert np.sqrt(((best.predicted_kwh - best.actual_kwh) ** 2).mean()) == pytest.approx(winner.rmse)
    again = forecast.saved_model_rescore(spark, d, scratch).toPandas()
    merged = best.merge(again, on=["development_name", "borough", "revenue_month"])
    assert len(merged) == len(best) and (again.model_name == winner.model_name).all()
    assert np.allclose(merged.predicted_kwh_x, merged.predicted_kwh_y, rtol=1e-9)
    over = forecast.prediction_overview(spark, d, scratch).first()
    assert over["developments"] == sorted(best.development_name.dropna().unique())
    assert over["axis_max"] == pytest.approx(max(best.actual_kwh.max(), best.predicted_kwh.max()))


def test_least_squares_without_training_rows_predicts_nothing(spark):
    from quarry.operators.forecast import LinearForecast
    rows = spark.createDataFrame([([1.0, 2.0], 3.0)], "features array<double>, label double")
    for alpha in (0.0, 1.0):
        assert LinearForecast.fit(rows.limit(0), alpha).predict(rows).count() == 0
