"""Column diagnostics: summaries, histograms, correlations, quantiles, shares, top-k.

Wide-to-long reshaping uses ``unpivot`` so each statistic is one grouped
aggregate over (group, column_name) instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import half_away_round, nan_to_null
from quarry.operators.ordered import in_ranges, ranked
from quarry.session import cut_lineage


def long_values(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """(ids..., column_name, value) for every row and column, NULLs kept."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), "column_name", "value")


def exact_quantiles(long: DataFrame, group: Sequence[str], levels: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at q * (n - 1).

    Values are ranked over sorted ranges, so a huge group spreads over many tasks; only
    the two order statistics around each level are kept and interpolated.
    """
    rows = in_ranges(long.where(F.col("value").isNotNull()), *group, "value")
    counted = ranked(rows, group, ["value"], "_rn", "_n").withColumn("_rn", F.col("_rn") - 1)
    aggs = []
    for q, name in zip(levels, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(F.col("_rn") == lo, F.col("value"))).alias(f"_{name}_lo"),
                 F.max(F.when(F.col("_rn") == hi, F.col("value"))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
    keep = F.lit(False)
    for q in levels:
        pos = F.lit(q) * (F.col("_n") - 1)
        keep = keep | (F.col("_rn") == F.floor(pos)) | (F.col("_rn") == F.ceil(pos))
    picked = counted.where(keep).groupBy(*group).agg(*aggs)
    return picked.select(*group, *[
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
        for n in names])


def describe_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per group and column."""
    long = long_values(cut_lineage(df.select(*ids, *cols)), ids, cols)
    group = [*ids, "column_name"]
    moments = long.groupBy(*group).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long, group, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return (moments.join(quarts, group, "left")
            .select(*ids, "column_name", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def approx_quantiles(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                     levels: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks).

    Rank error is 1/accuracy, so 10,000 keeps every answer within 0.0001 * n
    ranks; memory per group is bounded by the sketch, not the group size.
    """
    long = long_values(df, ids, cols)
    q = F.percentile_approx("value", F.array(*[F.lit(x) for x in levels]), accuracy)
    out = long.groupBy(*ids, "column_name").agg(F.count("value").alias("n"), q.alias("_q"))
    names = [f"q{int(round(x * 100)):02d}" for x in levels]
    return out.select(*ids, "column_name", "n",
                      *[F.get("_q", i).alias(name) for i, name in enumerate(names)])


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column over [min, max] (last bin closed).

    A constant column spans value +/- 0.5.  Ranges are one tiny aggregate joined
    back by broadcast (one row per column); empty bins come from a bin spine.
    """
    long = long_values(df, [], cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (long.join(F.broadcast(ranges), "column_name")
              .select("column_name",
                      F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))
                      .cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = ranges.select("column_name", "lo", "hi",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _pair_sums(centre: list[float], batches):
    """Counts, sums, squares and products of every column pair over the rows where both have a value."""
    k = len(centre)
    total = np.zeros((4, k, k))
    for batch in batches:
        x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float) - centre
        known = ~np.isnan(x)
        x = np.where(known, x, 0.0)
        known = known.astype(float)
        total += [known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x]
    yield pa.record_batch({"at": pa.array(np.arange(total.size), pa.int32()), "total": pa.array(total.ravel())})


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair with pairwise deletion.

    Each task multiplies its rows into a few small matrices, which are summed up; a value of each
    column is taken off first, so that a constant column sums to exactly 0.  Constant columns
    and fewer than two pairs give NULL.  NaN counts as missing.
    """
    cols, k, spark = list(cols), len(cols), df.sparkSession
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    centre = [v or 0.0 for v in values.agg(*[F.first(c, ignorenulls=True) for c in cols]).first()]
    sums = np.zeros(4 * k * k)
    for at, total in (values.mapInArrow(partial(_pair_sums, centre), "at int, total double")
                      .groupBy("at").agg(F.sum("total")).collect()):
        sums[at] = total
    n, x, xx, xy = sums.reshape(4, k, k)
    count = np.maximum(n, 1)
    spread = np.maximum(xx - x * x / count, 0)
    defined = (n >= 2) & (spread > 0) & (spread.T > 0)
    corr = (xy - x * x.T / count) / np.sqrt(np.where(defined, spread * spread.T, 1))
    np.fill_diagonal(corr, 1.0)
    return spark.createDataFrame(
        [(a, b, int(n[i, j]), float(corr[i, j]) if defined[i, j] else None)
         for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "col_a string, col_b string, n_pairs long, corr double")


def share_of_total(df: DataFrame, col: str, out: str, digits: int = 4) -> DataFrame:
    """col / sum(col) over all rows; the total is a scalar subquery (no global window)."""
    total = df.agg(F.sum(col)).scalar()
    return df.withColumn(out, half_away_round(
        F.try_divide(F.col(col).cast("double"), total.cast("double")), digits))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int = 1) -> DataFrame:
    """First k rows per group under ``order`` (Spark plans this as a group-limited window)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
