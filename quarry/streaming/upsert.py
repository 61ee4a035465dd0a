"""Keyed upserts of micro-batches into versioned tables (exactly-once per batch id)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.sinks import current_version, is_committed, read_table, write_version


def batch_version(batch_id: int) -> str:
    # Sorts after the time-stamped versions of full refreshes and in batch order.
    return f"b{batch_id:019d}"


def upsert(updates: DataFrame, root: str, name: str, keys: Sequence[str], batch_id: int) -> None:
    """Replace the rows of ``updates``' keys in table ``name`` (insert new keys).

    Keys compare null-safely, so a NULL key part (e.g. an unknown borough) is a
    key like any other.  A batch id that is already committed is skipped.
    """
    spark = updates.sparkSession
    version = batch_version(batch_id)
    if is_committed(spark, root, name, version):
        return
    if current_version(spark, root, name) is None:
        merged = updates
    else:
        current = read_table(spark, root, name)
        cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(updates[k]) for k in keys])
        merged = current.join(updates, cond, "left_anti").unionByName(updates)
    write_version(merged, root, name, version)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    from quarry.sources.landed import SCHEMAS, landed_path
    from quarry.sources.sinks import _fs_path
    path = landed_path(root, name).rstrip("/")
    fs, hpath = _fs_path(spark, path)
    if not fs.getFileStatus(hpath).isDirectory():
        # A single landed file: the file source watches folders or globs, so the
        # file is named by a glob that matches exactly that one path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
