"""Pair generation that stays balanced when one item is shared by very many sets.

A plain self-join on the item emits all k(k-1)/2 pairs of a hot item from a
single task.  Here every (item, set) membership is assigned to one of
ceil(k / block_size) blocks of its item; the k^2 pair work of the item is
split into one join key per block pair, so no task emits more than
block_size^2 pairs however popular the item is.  Every pair is still produced
exactly once (nothing is capped or sampled).

Where most sets meet each other, the pairs outgrow the sets by far.  ``described_pairs``
then brings the members to the pairs, so that no pair is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import in_ranges, ranked
from quarry.session import cut_lineage

DEFAULT_BLOCK = 512
# Sets in a block of described_pairs; one task counts the pairs of two blocks.
DENSE_BLOCK = 2048
# Few sets are dealt into so many blocks, so that their pairs still spread over tasks.
LEAST_BLOCKS = 6


def shared_item_pairs(members: DataFrame, set_col: str, item_col: str,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Unordered set pairs (set_a < set_b as strings) with their shared-item count.

    ``members`` must hold distinct (set, item) rows.
    """
    per_item = members.groupBy(item_col).agg(F.count(F.lit(1)).alias("_k"))
    blocked = (members.join(per_item.where(F.col("_k") > 1), item_col)
               .withColumn("_nb", F.ceil(F.col("_k") / F.lit(block_size)).cast("int"))
               .withColumn("_b", F.pmod(F.xxhash64(F.col(set_col)), F.col("_nb")).cast("int")))
    # Left side: block i goes to every block pair (i, j) with j >= i; right side:
    # block j goes to every (i, j) with i <= j.  Equal (item, i, j) keys meet once.
    left = blocked.select(
        F.col(item_col), F.col(set_col).alias("_sa"), F.col("_b").alias("_i"),
        F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_j"))
    right = blocked.select(
        F.col(item_col), F.col(set_col).alias("_sb"), F.col("_b").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"))
    joined = left.join(right, [item_col, "_i", "_j"]).where(
        ((F.col("_i") == F.col("_j")) & (F.col("_sa") < F.col("_sb"))) |
        ((F.col("_i") < F.col("_j")) & (F.col("_sa") != F.col("_sb"))))
    pairs = joined.select(F.least("_sa", "_sb").alias("set_a"), F.greatest("_sa", "_sb").alias("set_b"))
    return pairs.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).alias("shared"))


def all_pairs(ids: DataFrame, id_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every ordered (row_id, col_id) pair of a chosen id set, diagonal included.

    The output is inherently |ids|^2 rows; ids are dealt into blocks by hash and
    each (row block, col block) is its own join key, so the product is spread
    evenly over tasks instead of landing in one.
    """
    n = ids.agg(F.count(F.lit(1))).scalar()
    dealt = (ids.withColumn("_nb", F.greatest(F.ceil(n / F.lit(block_size)), F.lit(1)).cast("int"))
             .withColumn("_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_nb")).cast("int")))
    rows = dealt.select(F.col(id_col).alias("row_id"), F.col("_b").alias("_rb"),
                        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_cb"))
    cols = dealt.select(F.col(id_col).alias("col_id"), F.col("_b").alias("_cb"),
                        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_rb"))
    return rows.join(cols, ["_rb", "_cb"]).select("row_id", "col_id")


def described_pairs(members: DataFrame, sets: DataFrame, set_col: str, item_col: str, every: bool = False,
                    block_size: int = DENSE_BLOCK) -> DataFrame:
    """Set pairs (a < b as strings) with a shared item, their count ``shared``, and the rows of ``sets`` as ``a`` and ``b``.

    ``members`` must hold distinct (set, item) rows; ``every`` adds the pairs that share nothing.
    Sets are numbered in order and cut into blocks.  Each pair of blocks gets a partition of its
    own with what both blocks hold; pairs are counted and described there.
    """
    names = sets.select(set_col).where(F.col(set_col).isNotNull()).distinct()
    placed = cut_lineage(ranked(in_ranges(names, set_col), [], [set_col]).select(
        set_col, F.col("rank").cast("int").alias("_no")))
    count = placed.count()
    size = max(1, min(block_size, -(-count // LEAST_BLOCKS)))
    blocks = max(1, -(-count // size))
    block = F.floor((F.col("_no") - 1) / F.lit(size)).cast("int")

    shared = (members.groupBy(item_col).agg(F.count("*").alias("_k")).where("_k > 1")
              .select(item_col, F.monotonically_increasing_id().alias("_item")))
    held = (members.join(cut_lineage(shared), item_col).join(placed, set_col)
            .groupBy("_item", block.alias("_block")).agg(F.collect_list("_no").alias("_nos")))
    if every:
        # An item that every set holds makes all pairs meet; it does not count as shared.
        held = held.unionByName(placed.groupBy(F.lit(-1).cast("bigint").alias("_item"), block.alias("_block"))
                                .agg(F.collect_list("_no").alias("_nos")))
    held = cut_lineage(held)
    described = cut_lineage(sets.join(placed, set_col).select(
        "_no", block.alias("_block"), F.struct(*sets.columns).alias("_row")))

    def sent(rows: DataFrame, first: bool) -> DataFrame:
        """Rows of a block to all pairs of blocks in which it comes first, or second."""
        others = F.sequence(F.col("_block"), F.lit(blocks - 1)) if first else F.sequence(F.lit(0), F.col("_block"))
        low, high = ("_block", "_other") if first else ("_other", "_block")
        cell = (F.col(high) * (F.col(high) + 1) / 2).cast("int") + F.col(low)
        return (rows.withColumn("_other", F.explode(others)).withColumn("_cell", cell).drop("_block", "_other")
                .repartitionById(blocks * (blocks + 1) // 2, F.col("_cell")))

    met = (sent(held.withColumnRenamed("_nos", "_as"), True)
           .join(sent(held.withColumnRenamed("_nos", "_bs"), False).hint("shuffle_hash"), ["_cell", "_item"])
           .select("_cell", "_item", "_bs", F.explode("_as").alias("_a"))
           .select("_cell", "_item", "_a", F.explode("_bs").alias("_b")).where("_a < _b"))
    counted = met.groupBy("_cell", "_a", "_b").agg(F.count_if(F.col("_item") >= 0).alias("shared"))
    a = sent(described, True).select("_cell", F.col("_no").alias("_a"), F.col("_row").alias("a"))
    b = sent(described, False).select("_cell", F.col("_no").alias("_b"), F.col("_row").alias("b"))
    return (counted.join(a.hint("shuffle_hash"), ["_cell", "_a"]).join(b.hint("shuffle_hash"), ["_cell", "_b"])
            .select("a", "b", "shared"))
