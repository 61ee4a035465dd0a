"""Meta-signal classifier: label, split, boosted trees, scoring and a classification report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.forecast import settled_rows
from quarry.operators.trees import Trees, boosted

META_SIGNALS = ["rsi_14", "sma_20", "momentum_10", "macd"]
TEST_SHARE = 0.2
SEED = 42


def with_random_split(df: DataFrame, keys: Sequence[str], test_share: float = TEST_SHARE,
                      seed: int = SEED, accuracy: int = 1_000_000) -> DataFrame:
    """Add ``is_test``: a seeded, unstratified random split independent of partitioning.

    Each row gets a 64-bit hash of its key and the seed (a reproducible random
    draw); the test set is the rows whose hash is at or below the
    ``test_share`` quantile of all hashes.  The quantile comes from a mergeable
    sketch with rank error 1/accuracy, so the test share is ``test_share`` up to
    that error at any size, and the same seed selects the same rows on any
    cluster layout.
    """
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    hashed = df.withColumn("_h", h)
    cut = hashed.agg(F.percentile_approx("_h", F.lit(test_share), accuracy)).scalar()
    return hashed.withColumn("is_test", F.coalesce(F.col("_h") <= cut, F.lit(False))).drop("_h")


def _signals(signals: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in signals])


def train_classifier(labelled: DataFrame, signals: Sequence[str] = META_SIGNALS) -> Trees:
    """Boosted binary classifier: 100 trees of depth 3, learning rate 0.1, log loss."""
    rows = settled_rows(labelled, ["symbol", "bar_ts"]).select(
        _signals(signals).alias("features"), F.col("target").cast("double").alias("label")).cache()
    try:
        return boosted(rows, rounds=100, depth=3, rate=0.1, logistic=True)
    finally:
        rows.unpersist()


def score(df: DataFrame, model: Trees, signals: Sequence[str] = META_SIGNALS) -> DataFrame:
    """P(up next bar) and the resulting +1/-1 position; missing signals are scored as 0."""
    filled = df.fillna(0.0, subset=list(signals))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-model.score(_signals(signals))))
    return filled.select(*df.columns, prob.alias("predicted_prob")).withColumn(
        "predicted_position", F.when(F.col("predicted_prob") > 0.5, 1).otherwise(-1).cast("int"))


def classification_report(df: DataFrame, label: str = "target", predicted: str = "predicted") -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages.

    All figures come from one aggregate of the four confusion counts; undefined
    ratios are 0.
    """
    y, p = F.col(label), F.col(predicted)
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, F.when(pr + rc != 0, pr + rc)), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    m = c.select(
        "*", (tp + fn).alias("s1"), (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"),
        ratio(tp + tn, tp + tn + fp + fn).alias("acc"))
    m = m.select("*", f1(F.col("p1"), F.col("r1")).alias("f1_1"), f1(F.col("p0"), F.col("r0")).alias("f1_0"))
    n = F.col("s0") + F.col("s1")

    def row(name, pr, rc, f, support):
        return F.struct(F.lit(name).alias("label"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    def weighted(a0, a1):
        return ratio(a0 * F.col("s0") + a1 * F.col("s1"), n)

    return m.select(F.inline(F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, n),
        row("weighted avg", weighted(F.col("p0"), F.col("p1")), weighted(F.col("r0"), F.col("r1")),
            weighted(F.col("f1_0"), F.col("f1_1")), n))))
