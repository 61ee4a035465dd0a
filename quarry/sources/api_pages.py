"""Readers of landed API responses: offset-paged JSON arrays and cursor-paged objects.

Each landed file is one API page.  A page is read whole (it is bounded by the
API's page size), its items are exploded with their position, and the page
number comes from the file name, so the original extract order survives as
explicit (page_no, pos) columns instead of relying on file or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The first run of digits in a page file's name is its page number.
PAGE_NUMBER = r"([0-9]+)"


def _pages(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("wholetext", "true").option("recursiveFileLookup", "false").text(path)
    name = F.col("_metadata.file_name")
    return df.select("*", F.regexp_extract(name, PAGE_NUMBER, 1).cast("bigint").alias("page_no"),
                     name.alias("file_name"))


def read_offset_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages that are bare JSON arrays -> (page_no, pos, record) with record as JSON text."""
    pages = _pages(spark, path)
    items = F.from_json("value", T.ArrayType(T.StringType()))
    return pages.select("page_no", F.posexplode(items).alias("pos", "record")).select(
        "page_no", F.col("pos").cast("int"), "record")


def read_cursor_pages(spark: SparkSession, path: str, items: str | None = "items") -> DataFrame:
    """Cursor pages ``{items: [...], next: ...}`` -> (page_no, pos, body[, partition columns]).

    Partition folders such as ``playlist_id=<id>/`` become columns, which is how
    child pages are tagged with their parent.  With ``items=None`` each file is a
    single object (for example a profile) returned whole with pos 0.
    """
    pages = _pages(spark, path)
    extra = [c for c in pages.columns if c not in ("value", "page_no", "file_name")]
    if items is None:
        return pages.select(*extra, "page_no", F.lit(0).alias("pos"), F.col("value").alias("body"))
    schema = T.StructType([T.StructField(items, T.ArrayType(T.StringType()))])
    return pages.select(*extra, "page_no", F.posexplode(F.from_json("value", schema)[items]).alias("pos", "body")) \
        .select(*extra, "page_no", F.col("pos").cast("int"), "body")
