"""Key construction: extract-order positions and composite ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Pages per block of the two-level prefix sum.  The block totals table has
# (#pages / PAGE_BLOCK) rows and is the only input of the unpartitioned window.
PAGE_BLOCK = 4096
# Most pages whose offsets (two numbers each) are broadcast; more are joined by a shuffle.
BROADCAST_PAGES = 4_000_000


def _page_offsets(stats: DataFrame, page_col: str) -> DataFrame:
    """page -> number of rows on all earlier pages (two-level prefix sum over page counts)."""
    counts = stats.withColumn("_block", F.floor(F.col(page_col) / F.lit(PAGE_BLOCK)))
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_block_n"))
    block_order = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_block_offset", F.coalesce(F.sum("_block_n").over(block_order), F.lit(0)))
    in_block = Window.partitionBy("_block").orderBy(page_col).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("_page_offset", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
            .join(blocks.select("_block", "_block_offset"), "_block")
            .select(page_col, (F.col("_block_offset") + F.col("_page_offset")).alias("_offset")))


def extract_positions(df: DataFrame, page_col: str = "page_no", pos_col: str = "pos",
                      out_col: str = "idx") -> DataFrame:
    """Add the 0-based rank of each row in (page, pos) order over the whole table.

    There is no global sort and no single-partition window over the rows.  A
    narrow aggregate over (page, pos) gives each page's row count and whether
    its positions are exactly 0..n-1; page offsets are a prefix sum over the
    per-page counts, done in two levels (blocks of pages, then pages inside a
    block) so no step sees more than #pages / PAGE_BLOCK rows in one task.
    When every page is dense (the normal case) the rank is offset + pos: the
    records only meet a broadcast of the offsets table, with no shuffle or sort
    of the records themselves.  Otherwise rows are ranked inside their page
    (bounded by the extract's page size) by a window partitioned by page.
    """
    narrow = df.select(page_col, pos_col)
    stats = narrow.groupBy(page_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_min"), F.max(pos_col).alias("_max"),
        F.count_distinct(pos_col).alias("_distinct"))
    dense = (F.col("_min") == 0) & (F.col("_max") == F.col("_n") - 1) & (F.col("_distinct") == F.col("_n"))
    stats = stats.withColumn("_dense", dense)
    # One row per page: small, and read twice below, so it is materialised once.
    offsets = cut_lineage(_page_offsets(stats.select(page_col, "_n"), page_col)
                          .join(stats.select(page_col, "_dense"), page_col))
    pages, all_dense = offsets.agg(F.count("*"), F.coalesce(F.every("_dense"), F.lit(True))).first()
    offsets = offsets.drop("_dense")
    if pages <= BROADCAST_PAGES:
        offsets = F.broadcast(offsets)
    if all_dense:
        ranked = df.withColumn("_rank_in_page", F.col(pos_col).cast("bigint"))
    else:
        in_page = Window.partitionBy(page_col).orderBy(pos_col)
        ranked = df.withColumn("_rank_in_page", F.row_number().over(in_page) - 1)
    return (ranked.join(offsets, page_col)
            .withColumn(out_col, (F.col("_offset") + F.col("_rank_in_page")).cast("bigint"))
            .drop("_offset", "_rank_in_page"))


def composite_key(*parts: Column, sep: str = ":") -> Column:
    """Join key parts with ``sep``; a NULL part is written as the text 'None'."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("None")) for p in parts])
