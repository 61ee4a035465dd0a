"""Declared schemas of the landed inputs and a reader that never infers.

Each landed table is a folder or file of Parquet named ``<name>.parquet`` under a
root folder.  Readers select the declared columns, so the scan's ReadSchema is
exactly what a job asks for and filters on these columns reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Paged meter-bill extract: one JSON record per row; (page_no, pos) is the extract order.
    "bill_pages": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]),
    # 5-minute zonal load readings from monthly archives of daily CSV files.
    "grid_readings": T.StructType([
        T.StructField("archive", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("ptid", T.LongType()),
        T.StructField("load_mw", T.DoubleType()),
    ]),
    # Monthly zip archives of daily CSV load files, still packed.
    "grid_archives": T.StructType([
        T.StructField("archive", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
    # Daily vendor bars, possibly delivered more than once.
    "price_bars": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    # Crypto market-chart payloads, one fetch per row.
    "coin_quotes": T.StructType([
        T.StructField("coin_id", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # Economic series observations as text.
    "macro_points": T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    # Music-library feeds: paged API items as JSON text.
    "profile_pages": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("body", T.StringType()),
    ]),
    "playlist_pages": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "playlist_entries": T.StructType([
        T.StructField("playlist_id", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "saved_entries": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "play_entries": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "artist_profiles": T.StructType([
        T.StructField("artist_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
}


# Session setting overriding the scan parallelism floor of read_landed (0 turns it off).
MIN_PARTITIONS_CONF = "spark.quarry.scan.minPartitions"


def landed_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema.

    Parquet splits by row group, so a small landed file can arrive as a single
    split and put all JSON parsing in one task.  When the scan has fewer splits
    than ``min_partitions`` (default: the cluster's default parallelism) the
    rows are dealt round-robin to that many partitions first.  Large inputs
    already have many splits and are read as they are, with no extra shuffle.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(landed_path(root, name))
    if min_partitions is None:
        setting = spark.conf.get(MIN_PARTITIONS_CONF, None)
        min_partitions = int(setting) if setting else spark.sparkContext.defaultParallelism
    floor = min_partitions
    if df.rdd.getNumPartitions() < floor:
        df = df.repartition(floor)
    return df


def input_version(spark: SparkSession, root: str, *names: str) -> str:
    """A short digest of the files behind some landed tables: their paths, sizes and times of change.

    Results kept for later runs are stored under it, so that new data never meets old results.
    """
    digests = []
    for name in names:
        files = (spark.read.schema(SCHEMAS[name]).parquet(landed_path(root, name))
                 .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct())
        digests.append(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())
    return hashlib.sha256(repr([root, names, [tuple(d) for d in digests]]).encode()).hexdigest()[:16]
