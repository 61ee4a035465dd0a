"""Token ids in ORC files: sorted by document, found by stripe and row-group metadata.

ORC keeps integer columns run-length encoded in stripes.  Each stripe has an index
with the range of document ids per 1,000 rows and a Bloom filter on them, so a
reader of some documents skips the other stripes, and a full read splits by stripe.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.batches import Memo, map_texts
from quarry.llm.pieces import LATIN, ship

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000",
               "orc.stripe.size": str(32 << 20), "compression": "zstd"}
#: Distinct parts that a worker remembers; to encode one takes far longer than to look it up.
KNOWN_PARTS = 800_000
#: Unicode white space, as byte-level vocabularies split it.
WHITE = r"\t-\r \x85\xa0  -     　"
#: Parts that encode apart: byte-level pre-tokens take at most one leading space, never go from ink to white space,
#: and never join letters with other ink.
PARTS = re.compile(f" ?[{LATIN}]++(?![^\\W\\d_])| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

LETTERS = re.compile(f" ?[{LATIN}]+")
#: Byte-level vocabularies write a byte as itself where that is printable, else as a character from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {byte: chr(256 + place) for place, byte in enumerate(sorted({*range(256)} - PRINTED))}


class ByteLevelEncoder:
    """Ids of a tokenizers file with byte-level pre-tokens; each distinct part is encoded once per worker."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        splits = self.library.pre_tokenizer
        # A word of Latin letters is one pre-token, so the model can have it at once.
        self.whole = (LETTERS.fullmatch if self.library.normalizer is None and isinstance(splits, ByteLevel)
                      and not splits.add_prefix_space
                      and not any(map(LETTERS.search, self._added())) else lambda part: None)
        self.memo = Memo(self._ids, KNOWN_PARTS)

    def _added(self) -> list[str]:
        """Added tokens that may stand in plain text."""
        return [token.content for token in self.library.get_added_tokens_decoder().values() if not token.special]

    def _ids(self, part: str) -> bytes:
        if self.whole(part):
            ids = [token.id for token in self.library.model.tokenize(part.encode().decode("latin-1").translate(BYTES))]
        else:
            ids = self.library.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, PARTS.findall(text)))


@lru_cache(maxsize=2)
def encoder(name: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(SparkFiles.get(name))


def _encoding(name: str, end_id: int):
    tokens, end = encoder(name), np.array([end_id], "<u4").tobytes()
    before = 0

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal before
        ids = [tokens.encode(text or "") + end for text in batch.column("text").to_pylist()]
        stops = np.cumsum([0, *(len(x) // 4 for x in ids)])
        flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        out = pa.record_batch({
            "part": batch.column("part"), "doc_id": batch.column("doc_id"),
            "part_start": pa.array(before + stops[:-1]),
            "n_tokens": pa.array(np.diff(stops)),
            "ids": pa.ListArray.from_arrays(pa.array(stops, pa.int32()), flat)})
        before += int(stops[-1])
        return out

    return step


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ORC files at ``path``, in ascending doc_id order.

    Every document ends with ``end_id``; null and empty texts have that id only.
    Rows with a null doc_id come first; repeated ids keep their rows, ordered by a
    hash of the text.  Rows are dealt by ranges of both, so many rows of one id
    spread over several files.
    """
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").withColumn("part", F.spark_partition_id()))
    rows = map_texts(ordered, None, "part int, doc_id long, part_start long, n_tokens long, ids array<int>",
                     prepare=partial(_encoding, ship(docs, tokenizer), end_id))
    rows.write.mode("errorifexists").options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the files; ``start`` counts the ids of all documents before.

    A filter on doc_id reaches the files' stripe statistics and Bloom filters.
    """
    rows = spark.read.schema("part int, doc_id long, part_start long, n_tokens long, ids array<int>").orc(path)
    # One row per written file, so one window over them and their broadcast stay small.
    before = (rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
              .select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        raw, cuts = memoryview(ids.values.to_numpy().tobytes()), (ids.offsets.to_numpy().astype("int64") * 4).tolist()
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": batch.column("n_tokens"),
            "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())})


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows of :func:`read_token_files`."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
