"""Ranked word search of many short items over all texts, scoring each distinct bag of words once.

A text matters to a search only through its counts of the items' words and its length
class.  Texts that agree in both form one class: the class is scored once, and its
texts follow in order of doc_id.  All scores are 64-bit integers, so they agree
between runs and machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import SLICE_BYTES, map_texts
from quarry.llm.words import column_bytes, span_hashes, word_spans
from quarry.session import cut_lineage

#: Different words in the items that one pass over the texts looks for; more items take more passes.
WORDS_PER_PASS = 1 << 16
#: Numbers that one step of scoring holds.
SCORE_CELLS = 1 << 22

#: Bytes of terms as they count (A-Z in lower case), all others as a space: letters and digits of ASCII, and every
#: byte of a longer character.
TERM_BYTES = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
TERM_BYTES[65:91] = np.arange(97, 123)


def term_hashes(column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms of a string column with the row of each, in blocks of bounded size."""
    raw, offsets = column_bytes(column)
    start = 0
    while start < len(raw):
        end = min(start + SLICE_BYTES, len(raw))
        while end < len(raw) and TERM_BYTES[raw[end]] != 32:
            end += 1
        clean = TERM_BYTES[raw[start:end]]
        borders = offsets[(offsets > start) & (offsets < end)]
        starts, ends, _ = word_spans(clean, np.concatenate(([0], borders - start, [end - start])))
        yield span_hashes(clean, starts, ends, lower=False), np.searchsorted(offsets, starts + start, side="right") - 1
        start = end


def _bags(vocabulary: np.ndarray):
    """Step from texts to their number of terms and their counts of the vocabulary's terms, packed as bytes."""
    def step(batch):
        n, keys = np.zeros(batch.num_rows, np.int64), []
        for hashes, row in term_hashes(batch.column("text")):
            n += np.bincount(row, minlength=batch.num_rows)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            found = vocabulary[at] == hashes
            keys.append(row[found] * len(vocabulary) + at[found])
        key, count = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
        row, term = np.divmod(key, len(vocabulary))
        packed = np.column_stack((term, count)).astype("<i4").tobytes()
        cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)) * 8
        return pa.record_batch({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n": pa.array(n),
            "bag": pa.array([packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})
    return step


def _holders(batches):
    """Texts of these batches that hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        terms = np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<i4")[::2]
        count = np.bincount(terms, minlength=len(total))
        count[:len(total)] += total
        total = count
    term = np.flatnonzero(total)
    yield pa.record_batch({"term": pa.array(term, pa.int32()), "df": pa.array(total[term], pa.int64())})


def _score(items: list[tuple[int, np.ndarray]], weight: np.ndarray, top: int, batches):
    """The ``top`` best classes of these batches for each item, with their score."""
    held = [[] for _ in items]
    size = max(1, SCORE_CELLS // len(weight))

    def best(found):
        score, first, members = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((first, -score))[:top]
        return score[order], first[order], members[order]

    for batch in batches:
        for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
            bags = part.column("bag").to_pylist()
            pairs = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64)
            row = np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags])
            m = part.column("m").to_numpy()[row]
            worth = np.zeros((len(weight), len(bags)), np.int64)
            worth[pairs[:, 0], row] = weight[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 20 * m))
            members = np.empty(len(bags), object)
            members[:] = part.column("members").to_pylist()
            first = np.array([ids[0] for ids in members], np.int64)
            for found, (_, terms) in zip(held, items):
                score = worth[terms].sum(axis=0)
                floor = found[0][0][-1] if found and len(found[0][0]) == top else 1
                good = np.flatnonzero(score >= max(floor, 1))
                if len(good):
                    found.append((score[good], first[good], members[good]))
                    found[:] = [best(found)]
    for found, (item_id, _) in zip(held, items):
        for score, _, members in found:
            yield pa.record_batch({"item_id": pa.array([item_id] * len(score), pa.int64()),
                                   "score": pa.array(score), "members": pa.array(members.tolist(), pa.list_(pa.int64()))})


def _passes(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items' distinct terms, as many items at a time as one pass over the texts takes."""
    whole = (items.where("item_id is not null").groupBy("item_id")
             .agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    held, size = [], 0
    for item in whole.toLocalIterator():
        hashes = [h for h, _ in term_hashes(pa.array([item.text]))]
        terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        if held and size + len(terms) > WORDS_PER_PASS:
            yield held
            held, size = [], 0
        if len(terms):
            held.append((item.item_id, terms))
            size += len(terms)
    if held:
        yield held


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best texts of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score, for scores above 0 only; equal scores rank by doc_id.
    A rare term weighs more than a frequent one, and a long text needs more occurrences.  Null texts
    have no terms.  Rows of one item_id are one item; items without id or terms give no rows.  Texts
    without doc_id count in the statistics and are never returned.
    """
    spark = docs.sparkSession
    result = None
    for found in _passes(items):
        ranked = _one_pass(spark, docs, found, top)
        result = ranked if result is None else result.unionByName(ranked)
    if result is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result


def _one_pass(spark: SparkSession, docs: DataFrame, items: list[tuple[int, np.ndarray]], top: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    bags = cut_lineage(map_texts(docs.select("doc_id", "text"), _bags(vocabulary), "doc_id long, n long, bag binary"))
    texts, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in bags.select("bag").mapInArrow(_holders, "term int, df long").groupBy("term").agg(F.sum("df")).collect():
        weight[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))
    items = [(item_id, np.searchsorted(vocabulary, terms)) for item_id, terms in items]

    alike = Window.partitionBy("bag_hash", "m", "bag").orderBy("doc_id")
    classes = (bags.where("octet_length(bag) > 0 and doc_id is not null")
               .select("doc_id", "bag", F.xxhash64("bag").alias("bag_hash"),
                       F.expr(f"50 + (50 * n * {texts}) div {max(length, 1)}").alias("m"))
               .withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top)
               .groupBy("bag_hash", "m", "bag").agg(F.sort_array(F.collect_list("doc_id")).alias("members")))
    best = classes.select("m", "bag", "members").mapInArrow(
        partial(_score, items, weight, top), "item_id long, score long, members array<long>")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.select("item_id", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
