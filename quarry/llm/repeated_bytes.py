"""Exact removal of byte strings that an earlier document has, by buckets of suffixes.

Only 50 bytes of a suffix matter, and most suffixes are the only ones of their kind.
So a cover sample is ranked first: of every 50-byte window, the 20-byte string with
the least hash, which is the same one wherever the window stands.  Neighbouring
windows with one sample are a run.  A run that an earlier document has whole is
settled at once.  Where a sample stands in runs that differ, the suffixes of these
are sorted bucket by bucket, so no step holds more than one bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.batches import SLICE_BYTES, map_texts
from quarry.llm.keyed import bucket_count, deal, meet, ranks, spread

LENGTH = 50
SAMPLE = 20
#: Low bits of a sample's rank hold its place, so the first of equal samples wins.
PLACE = np.uint64((1 << 31) - 1)
SETTLED, DIFFERS = np.uint64(1), np.uint64(2)


def cover(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows inside texts, the place of each one's sample, and the hash of the string at each place."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(raw) - SAMPLE + 1)
    hashes = W.span_hashes(raw, at, at + SAMPLE, lower=False)
    least, width, span = hashes & ~PLACE | at.astype(np.uint64), 1, LENGTH - SAMPLE + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    steps = np.zeros(len(raw) + 1, np.int64)
    np.add.at(steps, offsets[:-1], 1)
    np.add.at(steps, np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1), -1)
    starts = np.flatnonzero(np.cumsum(steps)[:len(least)] > 0)
    return starts, (least[starts] & PLACE).astype(np.int64), hashes


def _window_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run, the hash of its sample and that of all its bytes."""
    starts, places, hashes = cover(raw, offsets)
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    cuts = np.flatnonzero(new)
    low, high = starts[cuts[:-1]], starts[cuts[1:] - 1]
    return low, high, hashes[places[cuts[:-1]]], W.span_hashes(raw, low, high + LENGTH, lower=False)


def _deal_runs(buckets: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = W.column_bytes(batch.column("text"))
    low, _, samples, runs = _window_runs(raw, offsets)
    owner = batch.column("doc_id").to_numpy()[np.searchsorted(offsets, low, "right") - 1]
    at, keys = spread(samples, owner, 2)
    # Half of the sample's hash only finds runs to compare; that of the run decides, so it goes on whole.
    return deal({"sample": samples[at].astype(np.uint32).view(np.int32), "run": runs[at]}, keys, buckets,
                owner=owner[at])


def _lists(doc: np.ndarray, columns: dict[str, np.ndarray], **more: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal ``doc`` rows, with the columns as lists."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]).any(1)
    begins = np.flatnonzero(new)
    cuts = pa.array(np.append(begins, len(doc)), pa.int32())
    return pa.record_batch({"doc_id": pa.array(doc[begins, 0]), **{k: pa.array(v[begins]) for k, v in more.items()},
                            **{k: pa.ListArray.from_arrays(cuts, pa.array(v)) for k, v in columns.items()}})


def _settled_and_open(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Runs of each document that an earlier one has whole, and runs whose sample stands in other runs too."""
    owner, samples, runs = columns["owner"], columns["sample"], columns["run"].view(np.uint64)
    order, first, _ = ranks(runs, owner)
    settled = np.zeros(len(owner), bool)
    settled[order] = owner[order] > owner[order[first]]
    order, first, _ = ranks(samples, runs)
    size = np.bincount(first, minlength=len(order))[first] if len(order) else first
    differ = np.zeros(len(owner), bool)
    differ[order] = runs[order[first]] != runs[order[first + size - 1]]
    at = np.flatnonzero(settled | differ)
    at = at[np.argsort(owner[at], kind="stable")]
    # A document knows its own runs by fewer bits, so the two lowest have room for the answer.
    told = runs[at] & ~(SETTLED | DIFFERS) | settled[at] * SETTLED | differ[at] * DIFFERS
    return _lists(owner[at, None], {"told": told.view(np.int64)})


def _deal_windows(buckets: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = W.column_bytes(batch.column("text"))
    low, high, samples, runs = _window_runs(raw, offsets)
    text = np.searchsorted(offsets, low, "right") - 1
    told = batch.column("told")
    of = np.repeat(np.arange(len(told)), pc.list_value_length(told).fill_null(0).to_numpy(zero_copy_only=False))
    told = told.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)

    def of_text(names: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return W.mix((names & ~(SETTLED | DIFFERS)) + texts.astype(np.uint64) * W.BASE)

    own, asked = of_text(runs, text), of_text(told, of)
    settled, differ = (np.flatnonzero(np.isin(own, asked[told & state > 0])) for state in (SETTLED, DIFFERS))
    # Runs that differ travel with their bytes to their sample's bucket; of a settled run the length is enough.
    run, by = np.concatenate((differ, settled)), np.concatenate((samples[differ], own[settled]))
    size = (high - low + 1)[run]
    size[len(differ):] *= -1
    count = _byte_count(size)
    ids, rows = (batch.column(x).fill_null(0).to_numpy()[text[run]] for x in ("doc_id", "row"))
    return deal({"row": rows}, by, buckets, {"bytes": (raw.view(np.int8), low[run], count)},
                {"at": low[run] - offsets[text[run]], "size": size}, ids)


def _byte_count(size: np.ndarray) -> np.ndarray:
    """Bytes that runs of ``size`` windows travel with; settled runs have a negative size and one byte."""
    return np.where(size > 0, size + LENGTH - 1, 1)


def _window_hashes(raw: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the windows of all runs that are not settled, some runs at a time."""
    ends, found = np.cumsum(_byte_count(size)), [np.zeros(0, np.uint64)]
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(raw) + SLICE_BYTES, SLICE_BYTES), "right"))
    for a, b in zip(cuts[:-1], cuts[1:]):
        begin, count = ends[a - 1] if a else 0, np.maximum(size[a:b], 0)
        first = ends[a:b] - _byte_count(size[a:b]) - begin
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        found.append(W.span_hashes(raw[begin:ends[b - 1]], starts, starts + LENGTH, lower=False))
    return np.concatenate(found)


def _repeated(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Runs of bytes to remove, for each document."""
    ids, size = columns["owner"], columns["size"]
    windows = np.maximum(size, 0)
    run = np.repeat(np.arange(len(size)), windows)
    place = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, first, _ = ranks(_window_hashes(columns["bytes"].view(np.uint8), size), ids[run])
    gone, settled = order[ids[run[order]] > ids[run[order[first]]]], np.flatnonzero(size < 0)
    at = np.concatenate((columns["at"][run[gone]] + place[gone], columns["at"][settled]))
    size = np.concatenate((np.ones(len(gone), np.int64), -size[settled]))
    run = np.concatenate((run[gone], settled))
    owner, row = ids[run], columns["row"][run].astype(np.int64)
    order = np.lexsort((at, row, owner))
    doc, at, end = np.stack((owner[order], row[order]), 1), at[order], (at + size)[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]).any(1) | (at[1:] != end[:-1])
    low, high = np.flatnonzero(new)[:-1], np.flatnonzero(new)[1:] - 1
    return _lists(doc[low], {"begins": at[low].astype(np.int32), "ends": (end[high] + LENGTH - 1).astype(np.int32)},
                  row=doc[low, 1])


def _remove(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = W.column_bytes(batch.column("text"))
    kept, sizes, removed, runs = [], np.diff(offsets), [], []
    for text, (begins, ends) in enumerate(zip(batch.column("begins").to_pylist(), batch.column("ends").to_pylist())):
        own = raw[offsets[text]:offsets[text + 1]]
        if begins:
            steps = np.zeros(len(own) + 1, np.int64)
            np.add.at(steps, begins, 1)
            np.add.at(steps, ends, -1)
            gone = np.cumsum(steps)[:-1] > 0
            own = own[~gone]
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]))
        else:
            removed.append(0)
            runs.append(0)
        kept.append(own.tobytes())
    return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                            "kept": pa.array(kept, pa.binary())})


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs`` (doc_id, text).

    A byte is removed if a 50-byte string that covers it also starts in a row with a
    smaller doc_id; ``kept`` holds the other bytes and can end inside a character.
    A null text is empty.  Rows without doc_id keep all bytes and count for no other
    row; rows that share an id do not affect each other.
    """
    buckets = bucket_count(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.hash("text").alias("row"))
    told = (meet(map_texts(rows.where(f"doc_id is not null and octet_length(text) >= {LENGTH}"),
                           partial(_deal_runs, buckets),
                           "bucket int, sample array<int>, run array<long>, owner binary"),
                 _settled_and_open, "doc_id long, told array<long>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("told")).alias("told")))
    # Both joins read this one shuffle of the texts; outer joins, since a filter on either side would make it two.
    texts = rows.repartition("doc_id")
    runs = (meet(map_texts(texts.join(told, "doc_id", "left"), partial(_deal_windows, buckets),
                           "bucket int, row array<int>, at binary, size binary, owner binary, bytes array<tinyint>"),
                 _repeated, "doc_id long, row long, begins array<int>, ends array<int>")
            .groupBy("doc_id").agg(F.collect_list(F.struct("row", "begins", "ends")).alias("runs")))
    own = F.filter("runs", lambda run: run["row"] == F.col("row"))
    return map_texts(texts.join(runs, "doc_id", "left")
                     .select("doc_id", "text", *(F.flatten(own[x]).alias(x) for x in ("begins", "ends"))),
                     _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
