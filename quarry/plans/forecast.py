"""Forecast jobs: features, split, baselines, model fits, leaderboard and the saved winner."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forecast as ops
from quarry.plans import electricity
from quarry.session import cut_lineage, work_path
from quarry.sources import input_version, read_table, write_full_refresh
from quarry.sources.sinks import current_version

PRED_COLUMNS = ["development_name", "borough", "revenue_month", "actual_kwh", "predicted_kwh"]


def output_root(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Folder of the outputs that belong to the bills as they are now; other bills have another one."""
    return f"{out_root or work_path(spark, 'forecast')}/{input_version(spark, data_dir, 'bill_pages')}"


def split_features(spark: SparkSession, data_dir: str, with_inputs: bool = False) -> DataFrame:
    """Feature rows with their is_test flag, checkpointed: every fit reads them."""
    feats = ops.forecast_features(electricity.development_panel(spark, data_dir), with_inputs)
    return cut_lineage(ops.holdout_split(feats))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forecast_features(electricity.development_panel(spark, data_dir))


def forecast_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.holdout_split(forecast_features(spark, data_dir)).select(*ops.KEYS, "is_test")


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.predict(test).select(*ops.KEYS, F.col("label").alias("actual_kwh"),
                                      F.col("prediction").alias("predicted_kwh"))


def fit_and_score(rows: DataFrame, name: str):
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    model = ops.fit_model(name, train)
    return model, _predictions(model, test)


def fit_and_score_all(rows: DataFrame, names: Sequence[str]) -> dict[str, tuple]:
    """Each model and its predictions, fitted side by side: the short jobs of one fit leave most cores idle."""
    fits = [inheritable_thread_target(rows.sparkSession)(partial(fit_and_score, rows, name)) for name in names]
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(lambda fit: fit(), fits)))


def lag_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of three naive predictors, ranked like the model leaderboard."""
    rows = ops.holdout_split(ops.forecast_features(electricity.development_panel(spark, data_dir), True))
    test = rows.where(F.col("is_test"))
    order = ["lag_1", "lag_12", "rolling_mean_3"]
    preds = test.select(*ops.KEYS, F.col("label").alias("actual_kwh"),
                        F.inline(F.array(*[F.struct(F.lit(n).alias("model_name"),
                                                    F.col(c).alias("predicted_kwh"))
                                           for n, c in zip(order, ["lag_1_kwh", "lag_12_kwh",
                                                                   "rolling_mean_3_kwh"])])))
    return ops.regression_metrics(preds, order)


def forecast_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(split_features(spark, data_dir), "linear_regression")[1]


def forecast_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(split_features(spark, data_dir), "ridge")[1]


def forecast_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(split_features(spark, data_dir), "random_forest")[1]


def forecast_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_features(spark, data_dir)
    parts = [pred.select(F.lit(name).alias("model_name"), *PRED_COLUMNS) for name, (_, pred) in
             fit_and_score_all(rows, ["gradient_boosting", "deep_boosting"]).items()]
    return parts[0].unionByName(parts[1])


def forecast_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each group of features adds: holdout errors of the linear model without it."""
    panel = cut_lineage(electricity.development_panel(spark, data_dir))
    levels = ops.all_category_levels(panel)
    split = ops.holdout_split(ops.forecast_features(panel, True, levels))
    return ops.feature_ablation(split, ops.feature_groups(levels))


def electricity_forecast_train(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fit the five-model suite, publish the leaderboard and winner's predictions, save the winner.

    The development panel is written as a mart and everything is fitted on what is read back from
    it.  Predictions of each model are checkpointed, so the leaderboard and the published winner
    read the same numbers.  The winner is saved with its category levels,
    since a feature vector means nothing without them.  Rerunning refits and rewrites every output.
    """
    root = output_root(spark, data_dir, out_root)
    write_full_refresh(electricity.development_panel(spark, data_dir), root, "development_panel")
    panel = read_table(spark, root, "development_panel")
    levels = ops.all_category_levels(panel)
    rows = cut_lineage(ops.holdout_split(ops.forecast_features(panel, levels=levels)))
    models, preds = {}, []
    for name, (model, pred) in fit_and_score_all(rows, ops.REGISTRY).items():
        models[name] = model
        preds.append(cut_lineage(pred.select(F.lit(name).alias("model_name"), *PRED_COLUMNS)))
    all_preds = preds[0]
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p)
    board = ops.regression_metrics(all_preds, ops.REGISTRY)
    board_rows = board.collect()
    board = spark.createDataFrame(board_rows, board.schema)
    winner = next((r["model_name"] for r in board_rows if r["is_best"]), None)
    write_full_refresh(board, root, "leaderboard")
    if winner:
        models[winner].save(spark, f"{root}/model/{winner}")
    write_full_refresh(spark.createDataFrame([(winner, json.dumps(levels))] if winner else [],
                                             "model_name string, levels string"), root, "winner")
    write_full_refresh(all_preds.where(F.col("model_name") == F.lit(winner)).select(*PRED_COLUMNS),
                       root, "best_model_predictions")
    return board


def _ensure_trained(spark: SparkSession, data_dir: str, out_root: str | None) -> str:
    root = output_root(spark, data_dir, out_root)
    if current_version(spark, root, "best_model_predictions") is None:
        electricity_forecast_train(spark, data_dir, out_root)
    return root


def _score_with_winner(spark: SparkSession, root: str, panel_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Predictions of the saved winner for rows made from the panel mart; none without a winner."""
    saved = read_table(spark, root, "winner").first()
    panel = panel_rows(read_table(spark, root, "development_panel"))
    if saved is None:
        return (ops.forecast_features(panel, True).where(F.lit(False))
                .withColumns({"model_name": F.lit(""), "prediction": F.lit(0.0)}))
    model = ops.load_model(spark, f"{root}/model/{saved.model_name}", saved.model_name)
    rows = ops.forecast_features(panel, True, json.loads(saved.levels))
    return model.predict(rows).withColumn("model_name", F.lit(saved.model_name))


def best_model_predictions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The published holdout predictions of the leaderboard winner (training first if needed)."""
    return read_table(spark, _ensure_trained(spark, data_dir, out_root), "best_model_predictions")


def saved_model_rescore(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Reload the saved winner and score the holdout rows again."""
    scored = _score_with_winner(spark, _ensure_trained(spark, data_dir, out_root), lambda panel: panel)
    return (ops.holdout_split(scored).where("is_test")
            .select("model_name", *ops.KEYS, F.col("label").alias("actual_kwh"),
                    F.col("prediction").alias("predicted_kwh")))


def next_month_forecast(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Forecast each development's kWh for the month after the latest billed one with the saved winner."""
    root = _ensure_trained(spark, data_dir, out_root)
    # The coming month has no consumption yet; features ask for one, so it stands at 0 and is not returned.
    scored = _score_with_winner(spark, root, lambda panel: ops.next_month_rows(panel).fillna(0.0, ["consumption_kwh"]))
    write_full_refresh(scored.select("model_name", *ops.KEYS, "lag_1_kwh", "lag_12_kwh", "rolling_mean_3_kwh",
                                     F.col("prediction").alias("predicted_kwh")), root, "next_month_forecast")
    return read_table(spark, root, "next_month_forecast")


def prediction_overview(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Dashboard header: sorted developments with predictions and a shared axis maximum."""
    preds = best_model_predictions(spark, data_dir, out_root)
    devs = (preds.select("development_name").where(F.col("development_name").isNotNull()).distinct()
            .agg(F.sort_array(F.collect_list("development_name")).alias("developments")))
    return devs.select("developments", F.size("developments").cast("bigint").alias("development_count"),
                       preds.agg(F.greatest(F.max("actual_kwh"), F.max("predicted_kwh"))).scalar()
                       .alias("axis_max"))
