"""Arrow batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that one numpy or Python step works on; keeps its arrays within the CPU's cache and a worker's memory.
SLICE_BYTES = 1 << 21


class Memo(dict):
    """Results of ``compute`` by key, for ``limit`` keys at most, so its memory is bounded.

    When half of them are new, the older half goes; keys used since then stay.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.half, self.older = compute, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each; a longer text stands alone."""
    column = batch.column(text)
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for at, n in enumerate(lengths.tolist()):
        if held and held + n > size:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              text: str = "text", prepare: Callable[[], Callable] | None = None) -> DataFrame:
    """Apply ``step`` to whole rows of ``docs`` in slices of bounded text size.

    With ``prepare``, each task first calls it and uses the step that it returns,
    for steps that load a vocabulary or hold a memo.
    """
    return docs.mapInArrow(partial(_run, step, prepare, text), schema)


def _run(step, prepare, text, batches):
    if prepare:
        step = prepare()
    for batch in batches:
        for part in slices(batch, text):
            yield from _as_batches(step(part))


def _as_batches(out):
    if isinstance(out, pa.RecordBatch):
        return [out]
    return out if out is not None else []


def remainder(doc_id: str | Column, by: int) -> Column:
    """crc32 of the id's decimal text modulo ``by``: a fold that depends on the id alone (null: -1)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % by,
                      F.lit(-1))
