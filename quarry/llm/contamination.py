"""Benchmark items inside training documents, by MinHash containment.

An item is short and a document long, so their Jaccard similarity is small even
where the item stands there in full.  Containment is searched instead: the
shingles with the smallest values of several hash functions stand for an item,
and a document that has one of them is a candidate.  If a share c of an item's
shingles is in a document, each function's smallest one is there with
probability c, so k functions miss it with probability (1 - c)**k.  Items are
partitioned by size: small ones are searched by all their shingles, larger ones
by as many functions as bound the misses.  Candidates are verified exactly.
"""

from __future__ import annotations

from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.batches import map_texts

CONTAINMENT = 0.75
#: Chance that the hash functions of a partition miss an item at the least containment that counts.
MISS = 1e-9
#: Shingles of the items that one pass over the documents looks for; larger benchmarks take several passes.
SHINGLES_PER_PASS = 2_000_000
WIDTH = 5
SCHEMA = "item_id long, doc_id long, n_shared long, n_shingles long"


def signature(shingles: np.ndarray, containment: float = CONTAINMENT, miss: float = MISS) -> np.ndarray:
    """The shingles that stand for an item, by the size partition that it falls in."""
    functions = ceil(log(miss) / log(1 - containment)) if containment < 1 else 1
    if len(shingles) <= functions:
        return shingles
    salts = W.mix(np.arange(1, functions + 1, dtype=np.uint64))
    return np.unique(shingles[W.mix(shingles[None, :] ^ salts[:, None]).argmin(1)])


def _item_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = W.distinct_sets(*W.text_shingles(batch.column("text"), WIDTH))
    _, _, first = W.word_spans(*W.column_bytes(batch.column("text")))
    return pa.record_batch({"item_id": batch.column("item_id"), "n": pa.array([len(x) for x in sets], pa.int64()),
                            "width": pa.array(np.minimum(np.diff(first), WIDTH)),
                            "shingles": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))})


class ItemIndex:
    """Signatures and full shingle sets of one pass's items."""

    def __init__(self, item_ids: list[int], widths: list[int], sets: list[np.ndarray], containment: float):
        self.widths = sorted(set(widths))
        self.item_ids, self.containment = np.array(item_ids), containment
        self.sizes = np.array([len(x) for x in sets])
        signatures = [signature(x, containment) for x in sets]
        self.first, self.first_item = self._sorted(signatures)
        self.all, self.all_item = self._sorted(sets)

    @staticmethod
    def _sorted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(values, kind="stable")
        return values[order], owner[order]

    @staticmethod
    def _meet(keys: np.ndarray, owner: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each shingle that is a key, and the key's owner, once for each owner."""
        low, high = np.searchsorted(keys, shingles), np.searchsorted(keys, shingles, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(np.arange(len(shingles)), count), owner[at]

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        likely = np.zeros(1 << 20, bool)
        likely[self.all & np.uint64(len(likely) - 1)] = True
        docs, found = [], []
        for width in self.widths:
            hashes, begin = W.text_shingles(batch.column("text"), width)
            maybe = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
            docs.append(np.searchsorted(begin, maybe, "right") - 1)
            found.append(hashes[maybe])
        doc, hashes = np.concatenate(docs), np.concatenate(found)
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        doc, hashes = doc[new], hashes[new]
        size = len(self.item_ids)
        at, item = self._meet(self.first, self.first_item, hashes)
        candidates = np.unique(doc[at] * size + item)
        at, item = self._meet(self.all, self.all_item, hashes)
        pairs, shared = np.unique(doc[at] * size + item, return_counts=True)
        sure = np.isin(pairs, candidates) & (shared >= self.containment * self.sizes[pairs % size])
        pairs, shared = pairs[sure], shared[sure]
        return pa.record_batch({
            "item_id": pa.array(self.item_ids[pairs % size], pa.int64()),
            "doc_id": batch.column("doc_id").take(pa.array(pairs // size)),
            "n_shared": pa.array(shared, pa.int64()), "n_shingles": pa.array(self.sizes[pairs % size], pa.int64())})


def _searching(index):
    return index.value.search


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                 shingles_per_pass: int = SHINGLES_PER_PASS) -> DataFrame:
    """(item_id, doc_id, n_shared, n_shingles) where a document has the given share of an item's shingles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Shingles are runs
    of five lower-cased words; a shorter item is one shingle of its own length, so an
    item of one word is in every document that has the word.  Items without words, and null texts, match nothing;
    repeated rows give one pair for each.  Items are searched in blocks of bounded
    size, so a benchmark of any size is searched whole.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], SCHEMA)
    block: tuple[list, list, list] = ([], [], [])
    held = 0

    def searched() -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(*block, containment))
        return map_texts(docs.select("doc_id", "text"), None, SCHEMA, prepare=partial(_searching, index))

    items = map_texts(benchmark.where("item_id is not null and text is not null").select("item_id", "text"),
                      _item_sets, "item_id long, n long, width long, shingles array<long>").where("n > 0")
    for row in items.toLocalIterator():
        if held and held + row["n"] > shingles_per_pass:
            found, block, held = found.unionByName(searched()), ([], [], []), 0
        block[0].append(row["item_id"])
        block[1].append(row["width"])
        block[2].append(np.array(row["shingles"], np.int64).view(np.uint64))
        held += row["n"]
    return found.unionByName(searched()) if held else found


def without_contamination(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; rows without doc_id always stay."""
    return docs.join(contaminated(docs, benchmark, containment).select("doc_id").distinct(), "doc_id", "left_anti") \
               .select(docs.columns)
