"""Meta-signal jobs: a boosted classifier over the signal table, scored and backtested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import market as market_ops
from quarry.operators import meta as ops
from quarry.operators.trees import Trees
from quarry.plans import market
from quarry.session import cut_lineage, work_path
from quarry.sources import input_version, read_table, write_full_refresh
from quarry.sources.sinks import current_version


def output_root(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Folder of the classifier and tables that belong to the bars as they are now."""
    return f"{out_root or work_path(spark, 'meta_signal')}/{input_version(spark, data_dir, 'price_bars')}"


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal table, checkpointed: labelling, training and scoring all read it."""
    return cut_lineage(market.signal_table(spark, data_dir))


def labelled_split(feats: DataFrame) -> DataFrame:
    return ops.with_random_split(market_ops.direction_labels(feats), ["symbol", "bar_ts"])


def fitted_classifier(spark: SparkSession, data_dir: str, feats: DataFrame, out_root: str | None = None,
                      refit: bool = False):
    """The classifier saved for these bars; fitted and saved when there is none yet, or with ``refit``."""
    root = output_root(spark, data_dir, out_root)
    if refit or current_version(spark, root, "classifier") is None:
        model = ops.train_classifier(labelled_split(feats).where(~F.col("is_test")))
        model.save(spark, f"{root}/model")
        write_full_refresh(spark.createDataFrame([(f"{root}/model",)], "path string"), root, "classifier")
        return model
    return Trees.load(spark, read_table(spark, root, "classifier").first().path)


def meta_signal_backtest(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         delay: int = 0) -> DataFrame:
    """Train on labelled rows, score every bar, backtest the predicted positions per symbol.

    By default positions are not delayed: a prediction made from a bar's close
    earns that same bar's return, which looks ahead.  ``delay=1`` holds each
    position from the next bar instead, as the rule strategy does.
    """
    root = output_root(spark, data_dir, out_root)
    feats = features(spark, data_dir)
    model = fitted_classifier(spark, data_dir, feats, out_root, refit=True)
    from pyspark.sql import Window
    position = F.col("predicted_position")
    if delay:
        position = F.lag("predicted_position", delay).over(Window.partitionBy("symbol").orderBy("bar_ts"))
    scored = cut_lineage(ops.score(feats, model).withColumn("strategy_returns", position * F.col("returns")))
    perf = (market_ops.performance(scored, ["symbol"], market=None)
            .join(scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("scored_rows")), "symbol")
            .select("symbol", "scored_rows", "total_return", "sharpe_ratio"))
    write_full_refresh(scored.select("symbol", "bar_ts", "predicted_prob", "predicted_position",
                                     "strategy_returns"), root, "predicted_positions")
    write_full_refresh(perf, root, "performance")
    return perf


def meta_predicted_positions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    feats = features(spark, data_dir)
    model = fitted_classifier(spark, data_dir, feats, out_root)
    return ops.score(feats, model).select("symbol", "bar_ts", "predicted_prob", "predicted_position")


def meta_classification_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    feats = features(spark, data_dir)
    model = fitted_classifier(spark, data_dir, feats, out_root)
    test = labelled_split(feats).where(F.col("is_test"))
    scored = ops.score(test, model).withColumn("predicted", (F.col("predicted_prob") > 0.5).cast("int"))
    return ops.classification_report(scored)
