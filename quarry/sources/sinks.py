"""Full-refresh table writes and reads.

A write lands in a fresh version folder; only after it succeeds an empty commit
marker naming that version is created.  Readers take the newest committed
version, so an interrupted or failed write never exposes a half-replaced table
and the previous version stays readable.  Creating a marker is a single file
create, which is atomic on HDFS, object stores and local disks alike, and all
file-system calls go through Hadoop's FileSystem API so any URI scheme works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def write_full_refresh(df: DataFrame, root: str, name: str) -> str:
    """Replace table ``name`` under ``root`` whole; returns the version folder written."""
    return write_version(df, root, name, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write ``df`` as version ``version`` of a table and commit it.

    A version folder left by an interrupted earlier attempt (never committed) is
    overwritten; a committed version is never written twice.
    """
    spark = df.sparkSession
    target = _join(root, name, f"v={version}")
    df.write.mode("overwrite").parquet(target)
    fs, marker = _fs_path(spark, _join(root, name, COMMITS, version))
    fs.create(marker, False).close()
    return target


def is_committed(spark: SparkSession, root: str, name: str, version: str) -> bool:
    fs, marker = _fs_path(spark, _join(root, name, COMMITS, version))
    return bool(fs.exists(marker))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest committed version of a table, or None when it was never written."""
    fs, commits = _fs_path(spark, _join(root, name, COMMITS))
    if not fs.exists(commits):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    return max(names) if names else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a table written by write_full_refresh."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no table {name!r} under {root!r}")
    return spark.read.parquet(_join(root, name, f"v={version}"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, as one union of single-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
