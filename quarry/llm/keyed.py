"""Meetings of texts that share a 64-bit key, with packed columns instead of one row for each key.

Every slice of texts deals its keys to buckets; a bucket is then sorted as a whole
in numpy.  A key that many texts of a slice have goes on for a few of them only;
the rest meet these few under a key of their own slice, so that one very frequent
key spreads over the buckets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix

#: Buckets for each shuffle partition; a bucket is what one step holds in memory.
BUCKETS_PER_PARTITION = 4
#: Text bytes behind one bucket, so that buckets do not grow with the input.
BYTES_PER_BUCKET = 1 << 22


def bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def buckets_for(docs: DataFrame) -> int:
    """Buckets for the entries of ``docs``: more of them for more text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(bucket_count(docs.sparkSession), -(-size // BYTES_PER_BUCKET))


def ranks(key: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices sorted by key and ``order``; for each, where its key begins and its place there."""
    by = np.lexsort((order, key))
    ordered = key[by]
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(by) else by
    first = np.repeat(begins, np.diff(np.append(begins, len(by))))
    return by, first, np.arange(len(by)) - first


def spread(key: np.ndarray, order: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and keys to deal, so that at most ``few`` texts of a slice go on under one key.

    The ``few`` first by ``order`` do; with them, the others have a second key that
    only this slice uses.
    """
    by, first, place = ranks(key, order)
    held = place < few
    size = np.bincount(first, minlength=len(by))[first] if len(by) else first
    crowded = size > few
    own = mix(key[by] ^ mix(order[by[first]].astype(np.uint64) + size.astype(np.uint64)))
    return np.concatenate((by[held], by[crowded])), np.concatenate((key[by[held]], own[crowded]))


def deal(columns: dict[str, np.ndarray], by: np.ndarray, buckets: int,
         runs: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None,
         small: dict[str, np.ndarray] | None = None, owner: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket that a slice has entries for, with the entries' columns as lists.

    ``runs`` has columns of several values an entry: the values, and where an entry's begin and how many they are.
    ``small`` has columns of mostly small integers, and ``owner`` is each entry's document.  Both travel as binary
    columns that take little room when compressed: a bucket's entries are sorted by owner, so that owners are
    small steps.  :func:`meet` gives them back as they were.
    """
    bucket = ((by >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable") if owner is None else np.lexsort((owner, bucket))
    bucket = bucket[order]
    begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else order
    cuts = np.append(begins, len(bucket))
    lists = {name: _lists(cuts, values[order]) for name, values in columns.items()}
    lists.update((name, _planes(cuts, values[order])) for name, values in (small or {}).items())
    if owner is not None:
        steps = np.diff(owner[order], prepend=0)
        steps[begins] = owner[order][begins]
        lists["owner"] = _planes(cuts, steps)
    for name, (values, begin, size) in (runs or {}).items():
        begin, size = begin[order], size[order]
        ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        lists[name] = _lists(ends[cuts], values[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])])
    return pa.record_batch({"bucket": pa.array(bucket[begins], pa.int32()), **lists})


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(_signed(values)))


def _planes(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of each list's integers: the lowest of all, then the next of all, so that unused ones are long runs."""
    size = np.diff(cuts)
    count, at = np.repeat(size, size), np.repeat(7 * cuts[:-1], size) + np.arange(len(values))
    own, out = values.astype("<i8").view(np.uint8).reshape(-1, 8), np.zeros(8 * len(values), np.uint8)
    for place in range(8):
        out[at + place * count] = own[:, place]
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((8 * cuts).astype(np.int32)), pa.py_buffer(out)])


def _from_planes(column: pa.ChunkedArray, steps: bool) -> np.ndarray:
    """The integers of :func:`_planes`, added up within each list if they are ``steps``."""
    size = pc.binary_length(column).to_numpy().astype(np.int64) // 8
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    begin = np.cumsum(size) - size
    count, at = np.repeat(size, size), np.repeat(7 * begin, size) + np.arange(size.sum())
    out = np.zeros((len(at), 8), np.uint8)
    for place in range(8):
        out[:, place] = raw[at + place * count]
    values = out.view("<i8").ravel()
    if steps:
        total = np.cumsum(values)
        values = total - np.repeat(total[begin] - values[begin], size)
    return values


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) if values.dtype == np.uint64 else values


def meet(dealt: DataFrame, step: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``step`` to all entries of each bucket."""
    def values(name, column):
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            return _from_planes(column, name == "owner")
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def gathered(table):
        return pa.Table.from_batches([step({name: values(name, table.column(name))
                                            for name in table.column_names if name != "bucket"})])

    return dealt.groupBy("bucket").applyInArrow(gathered, schema)
