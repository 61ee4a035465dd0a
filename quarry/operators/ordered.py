"""Running figures over long orders of rows, without a task that holds a whole group.

Rows are sorted and cut into ranges; a window then works inside a range and adds what the
ranges before it sum up to.  Only the first group of a range can go on from an earlier one,
so there are at most as many carried figures as ranges, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

RANGE = "range_no"

# How each running figure sums up rows, and how a carried figure joins the one of its own range.
FIGURES = {
    "sum": (F.sum, lambda own, carried: F.coalesce(own, F.lit(0)) + carried),
    "max": (F.max, lambda own, carried: F.greatest(own, carried)),
    "product": (F.product, lambda own, carried: F.coalesce(own, F.lit(1.0)) * carried),
}


def in_ranges(df: DataFrame, *order: str | Column, ranges: int | None = None) -> DataFrame:
    """The rows with ``range_no``: every row of a range comes before those of the next one under ``order``.

    Rows that are equal in ``order`` share a range.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return cut_lineage(dealt).withColumn(RANGE, F.spark_partition_id())


def _with_carried(rows: DataFrame, keys: Sequence[str], table: DataFrame) -> DataFrame:
    """Join figures of (keys, range_no), of which there are at most two a range; null keys are equal."""
    on = [RANGE, *keys]
    table = table.withColumnsRenamed({name: f"_on_{name}" for name in on})
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_on_{name}")) for name in on])
    return rows.join(F.broadcast(table), same, "left").drop(*[f"_on_{name}" for name in on])


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: str, value: Column,
            figure: str = "sum", before: bool = False) -> DataFrame:
    """Add the running sum, max or product of ``value`` in each group of ``keys``, the row included.

    ``rows`` come from ``in_ranges`` over the keys and then ``order``.  With ``before``, the row
    itself does not count, and the first row of a group has NULL.
    """
    sum_up, join = FIGURES[figure]
    valued = rows.withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (valued.groupBy(*keys, RANGE).agg(sum_up("_value").alias("_total"))
               .withColumn("_carried", sum_up("_total").over(earlier)).where("_carried is not null").drop("_total"))
    own = sum_up("_value").over(Window.partitionBy(RANGE, *keys).orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, -1 if before else 0))
    both = _with_carried(valued.withColumn("_own", own), keys, carried)
    return (both.withColumn(out, F.when(F.col("_carried").isNull(), F.col("_own"))
                            .otherwise(join(F.col("_own"), F.col("_carried")))).drop("_value", "_own", "_carried"))


def ranked(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], rank: str = "rank",
           size: str = "size") -> DataFrame:
    """Add each row's place in its group of ``keys``, from 1 without gaps, and the number of rows in the group.

    ``rows`` come from ``in_ranges`` over the keys and then ``order``.
    """
    group, inside = Window.partitionBy(*keys), Window.partitionBy(RANGE, *keys)
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    spread = (rows.groupBy(*keys, RANGE).agg(F.count("*").alias("_n"))
              .select(*keys, RANGE, F.sum("_n").over(earlier).alias("_before"), F.sum("_n").over(group).alias("_all"),
                      F.count("*").over(group).alias("_ranges")).where("_ranges > 1").drop("_ranges"))
    placed = rows.withColumns({rank: F.row_number().over(inside.orderBy(*order)), size: F.count("*").over(inside)})
    return (_with_carried(placed, keys, spread)
            .withColumns({rank: F.col(rank) + F.coalesce("_before", F.lit(0)), size: F.coalesce("_all", size)})
            .drop("_before", "_all"))
