"""Exact copies among texts: sorted runs of digests, merged up a tree of runs and answered down it.

Every partition of the input is a run.  A run keeps one entry for each text in it:
the digest, the smallest row that has it, and the number of such rows.  Each round
merges ``FAN_IN`` neighbouring runs into one, until a single run holds the smallest row of
every text.  The answers then go back down the same tree.  So a text that a third of
all rows share is at most ``FAN_IN`` entries wherever runs meet, and no task ever sees
all its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Runs that one round merges into one: four binary rounds in a single exchange.
FAN_IN = 16


def normalised(text: str = "text") -> Column:
    """The text with each run of blanks (space and the controls 9 to 13) as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> list[Column]:
    """A text's identity: SHA-256, verified by its length in bytes and a second, unrelated hash."""
    return [F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("length"),
            F.xxhash64(text).alias("check")]


TEXT = ["digest", "length", "check"]


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): which row of its equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  The smallest doc_id stays; of rows
    that share it, exactly one.  A row without doc_id stays only if no equal text has one.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = cut_lineage(docs.select("doc_id", normalised().alias("clean"))
                       .select("doc_id", *_digest(F.col("clean")), F.monotonically_increasing_id().alias("row"))
                       .withColumn("run", F.shiftright("row", 33)))
    entry = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    levels = [rows.groupBy("run", *TEXT).agg(F.min(entry).alias("least"), F.count("*").alias("size"))]
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        levels.append(levels[-1].withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("run", *TEXT)
                      .agg(F.min("least").alias("least"), F.sum("size").alias("size")))
        runs = -(-runs // FAN_IN)
    answers = levels.pop()
    while levels:
        answers = (levels.pop().select("run", *TEXT, F.expr(f"run div {FAN_IN}").alias("above"))
                   .join(answers.withColumnRenamed("run", "above"), ["above", *TEXT]).drop("above"))
    return (rows.join(answers, ["run", *TEXT])
            .select(rows.doc_id, F.col("least.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("row") == F.col("least.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller doc_id has, with all their columns.

    Rows that repeat a doc_id and its text stay or go together.
    """
    dropped = exact_copies(docs).where("not kept and not doc_id <=> keep_id").select(
        F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text")).distinct()
    return docs.join(dropped, docs.doc_id.eqNullSafe(F.col("dropped_id"))
                     & (F.sha2(normalised(), 256) == F.col("dropped_text")), "left_anti")
