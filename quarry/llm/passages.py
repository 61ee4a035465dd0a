"""Passages that stand in several documents: found piece by piece, cut from all but the first.

Copied passages often stand amid other text, so texts are cut into pieces of five
words or more at places that depend on the words around them only: ends of
sentences and lines where there are any, other words elsewhere.  The smallest
hashes of a piece's word shingles are its bands; pieces that share one are compared
by Jaccard similarity where they meet, alike ones form components, and each component
stays in the document with the least id.  Only runs of such pieces of some length are
cut, so short stock phrases stay.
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
from quarry.llm.components import components
from quarry.llm.keyed import buckets_for, deal, meet, ranks, spread

SIMILARITY = 75
RECALL = 0.995
#: Least words of a piece.  The first and last of a text, and those after one word said over and over, can have
#: fewer; they are not looked up.
LEAST_WORDS = 5
#: Words that a run of repeated pieces needs to be cut.
RUN_WORDS = 30
#: Shingles from which a piece can be alike to another without being the same.
LEAST_SHINGLES = 3
#: Pairs of pieces that one step compares.
PAIRS_PER_STEP = 1 << 18
WHOLE = np.uint64(15)
ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True


def band_count(similarity: int = SIMILARITY, recall: float = RECALL) -> int:
    """Bands of one hash each that find a pair of the given similarity with the given chance."""
    return ceil(log(1 - recall) / log(1 - similarity / 100)) if similarity < 100 else 1


class Paragraphs:
    """Paragraphs of a text column: word spans, first word of each paragraph, paragraphs of each text."""

    def __init__(self, column):
        self.raw, offsets = W.column_bytes(column)
        self.starts, self.ends, first = W.word_spans(self.raw, offsets)
        hashes = W.span_hashes(self.raw, self.starts, self.ends)
        self.first = self._borders(hashes, first)
        self.of_text = np.searchsorted(self.first, first)
        self.n_words = np.diff(self.first)
        self.offsets = offsets
        self.shingles, self.begin = W.shingles(hashes, self.first)

    def _borders(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Words that begin a piece: the first of a text, and those that outrank all fewer than five words away.

        A word's rank is a hash of it and the word before; the first word of a sentence or line outranks others.
        """
        if not len(hashes):
            return np.zeros(1, np.int64)
        lines = np.concatenate(([0], np.cumsum(self.raw == 10)))
        rank = np.zeros(len(hashes), np.uint64)
        rank[1:] = W.mix(hashes[:-1] * W.BASE + hashes[1:]) >> np.uint64(1)
        natural = ENDS[self.raw[self.ends[:-1] - 1]] | (lines[self.starts[1:]] > lines[self.ends[:-1]])
        rank[1:][natural] |= np.uint64(1 << 63)
        opens = first[:-1][np.diff(first) > 0]
        rank[opens] = 0
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        new = np.ones(len(hashes) + 1, bool)
        for away in range(1, LEAST_WORDS):
            same = text[away:] == text[:-away]
            new[away:-1] &= ~same | (rank[away:] > rank[:-away])
            new[:-1 - away] &= ~same | (rank[:-away] >= rank[away:])
        new[opens] = True
        # One word over and over has no place that outranks others; any pieces of five are the same there.
        change = np.flatnonzero(np.concatenate(([True], (rank[1:] != rank[:-1]) | (text[1:] != text[:-1]))))
        since = np.arange(len(rank)) - np.repeat(change, np.diff(np.append(change, len(rank))))
        new[:-1] |= (since > 0) & (since % LEAST_WORDS == 0)
        return np.flatnonzero(new)

    def least(self, salt: int) -> np.ndarray:
        """Each piece's smallest shingle hash in the order that ``salt`` gives."""
        if not len(self.shingles):
            return self.shingles
        return W.mix(np.minimum.reduceat(W.mix(self.shingles ^ np.uint64(salt * 104729 + 1)), self.begin[:-1]))

    def ids(self) -> np.ndarray:
        """A hash of each piece's shingles in order."""
        if not len(self.shingles):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.shingles)) - np.repeat(self.begin[:-1], np.diff(self.begin))
        return W.mix(np.add.reduceat(W.mix(self.shingles + place.astype(np.uint64) * W.BASE), self.begin[:-1]))

    def texts(self) -> np.ndarray:
        """The text that each paragraph is in."""
        return np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))


def _deal_bands(bands: int, buckets: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every piece under its own id, and each different one of some length under its bands, with its shingles."""
    found = Paragraphs(batch.column("text"))
    long = found.n_words >= LEAST_WORDS
    ids, owner = found.ids(), batch.column("doc_id").to_numpy()[found.texts()]
    whole = np.flatnonzero(long)
    at, dealt = spread(ids[whole], owner[whole], 1)
    at, keys = [whole[at]], [W.mix(dealt) | WHOLE]
    _, different = np.unique(ids, return_index=True)
    different = different[(long & (np.diff(found.begin) >= LEAST_SHINGLES))[different]]
    n_whole = len(keys[0])
    for band in range(bands):
        at.append(different)
        keys.append(found.least(band)[different] & ~WHOLE | np.uint64(band))
    at, keys = np.concatenate(at), np.concatenate(keys)
    size = np.diff(found.begin)[at].astype(np.int32)
    size[:n_whole] = 0
    codes = (found.shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
    # The bucket tells keys apart too, and pieces that meet are compared, so half of a key is enough.
    return deal({"key": keys.astype(np.uint32).view(np.int32), "paragraph": ids[at]}, keys, buckets,
                {"codes": (codes, found.begin[at], size)}, {"size": size}, owner[at])


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the groups of each a and b have become one; a label is the group's least place."""
    while (label[a] != label[b]).any():
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def _alike(key: np.ndarray, size: np.ndarray, codes: np.ndarray, similarity: int) -> np.ndarray:
    """Links (2 x n places) that join all places with the same key and alike sets, directly or through others.

    ``codes`` has the 32-bit shingle hashes of each place in turn, ``size`` of them.  Two sets of given
    sizes can only be alike if they share one of their first few codes in any common order.
    With the rarest of a key's codes first, sets that have no more than a frequent phrase in common do
    not meet.  A set meets those of each other size apart, since few codes suffice for one pair of sizes.
    """
    held = np.unique(np.repeat(np.arange(len(key), dtype=np.uint64), size) << np.uint64(32) | codes.view(np.uint32))
    place = (held >> np.uint64(32)).astype(np.int64)
    size = np.bincount(place, minlength=len(key))
    begin = np.cumsum(size) - size
    token = W.mix(key[place] ^ W.mix(held & np.uint64(0xFFFFFFFF)))
    _, which, times = np.unique(token, return_inverse=True, return_counts=True)
    order = np.lexsort((token, times[which], place))
    token, shared = token[order], times[which][order] > 1
    rank = np.arange(len(place)) - begin[place]
    label, links = np.arange(len(key)), [np.zeros((2, 0), np.int64)]

    def compare(a, b):
        nonlocal label
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        pair = np.repeat(np.arange(len(a)), size[a])
        mine = held[np.repeat(begin[a] - np.cumsum(size[a]) + size[a], size[a]) + np.arange(len(pair))]
        wanted = b[pair].astype(np.uint64) << np.uint64(32) | mine & np.uint64(0xFFFFFFFF)
        found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
        both = np.bincount(pair[found], minlength=len(a))
        close = 100 * both >= similarity * (size[a] + size[b] - both)
        links.append(np.stack((a[close], b[close])))
        label = _join(label, a[close], b[close])

    def first_codes(more, larger):
        """(token and size of the smaller set, place) where a set can meet others that differ by ``more`` codes."""
        small = size - more if larger else size
        need = -(-similarity * (2 * small + more) // (100 + similarity))
        at = np.flatnonzero(shared & (rank <= (size - need)[place]) & (need <= small)[place])
        return W.mix(token[at] + small[place[at]].astype(np.uint64)), place[at]

    for more in range(int(size.max(initial=0)) * (100 - similarity) // 100 + 1):
        mine, a = first_codes(more, False)
        theirs, b = first_codes(more, True) if more else (mine, a)
        by = np.argsort(theirs, kind="stable")
        theirs, b = theirs[by], b[by]
        low, high = np.searchsorted(theirs, mine), np.searchsorted(theirs, mine, "right")
        met = high > low
        mine, a, low, high = mine[met], a[met], low[met], high[met]
        if not len(a):
            continue
        # One set of each meeting is compared with all others first; most large meetings are joined by that.
        compare(a, b[low])
        _, first = np.unique(mine, return_index=True)
        for some in _steps(high[first] - low[first]):
            compare(a[first][some[0]], b[low[first][some[0]] + some[1]])
        # What is left are meetings with sets of several groups.
        changes = np.concatenate(([0], np.cumsum(label[b[1:]] != label[b[:-1]])))
        split = (changes[high - 1] > changes[low]) | (label[a] != label[b[low]])
        a, low, high = a[split], low[split], high[split]
        for some in _steps(high - low):
            compare(a[some[0]], b[low[some[0]] + some[1]])
    return np.concatenate(links, 1)


def _steps(count: np.ndarray):
    """(i, j) for every j < count[i], in steps of bounded size."""
    ends = np.cumsum(count)
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_PER_STEP):
        at = np.arange(start, min(start + PAIRS_PER_STEP, int(ends[-1])))
        i = np.searchsorted(ends, at, "right")
        yield i, at - (ends - count)[i]


def _met(similarity: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Places of pieces that other documents repeat, and links between alike pieces."""
    key, ids, owner = columns["key"].view(np.uint32).astype(np.uint64), columns["paragraph"], columns["owner"]
    whole = np.flatnonzero(key & WHOLE == WHOLE)
    order, first, place = ranks(W.mix(key[whole] + ids[whole].view(np.uint64)), owner[whole])
    order = whole[order]
    later = np.flatnonzero((place > 0) & (owner[order] > owner[order[first]]))
    banded = np.flatnonzero(key & WHOLE != WHOLE)
    by, _, again = ranks(W.mix(key[banded] + ids[banded].view(np.uint64)), owner[banded])
    single = banded[by[again == 0]]
    _, which, times = np.unique(key[single], return_inverse=True, return_counts=True)
    single = np.sort(single[times[which] > 1])
    chosen = np.zeros(len(key), bool)
    chosen[single] = True
    a, b = single[_alike(key[single], columns["size"][single], columns["codes"][np.repeat(chosen, columns["size"])],
                         similarity)]
    member, leader = np.concatenate((order[later], a)), np.concatenate((order[first[later]], b))
    return pa.record_batch({"doc_id": pa.array(owner[member]), "paragraph": pa.array(ids[member]),
                            "other_doc": pa.array(owner[leader]), "other": pa.array(ids[leader])})


def _with_paragraphs(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``docs`` that have places (doc_id, paragraph), with these as a list."""
    return docs.join(places.groupBy("doc_id").agg(F.collect_set("paragraph").alias("paragraphs")), "doc_id")


def repeated_paragraphs(docs: DataFrame, path: str, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, paragraph) where a document with a smaller doc_id has an alike paragraph.

    Intermediate tables are written under ``path``.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    dealt = map_texts(docs, partial(_deal_bands, band_count(similarity), buckets_for(docs)),
                      "bucket int, key array<int>, paragraph array<long>, size binary, owner binary, codes array<int>")
    meet(dealt, partial(_met, similarity), "doc_id long, paragraph long, other_doc long, other long") \
        .write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    groups = components(met.select(F.col("paragraph").alias("a"), F.col("other").alias("b")))
    places = (met.select("doc_id", "paragraph").unionByName(
                  met.select(F.col("other_doc").alias("doc_id"), F.col("other").alias("paragraph"))).distinct()
              .join(groups.withColumnRenamed("node", "paragraph"), "paragraph", "left")
              .withColumn("component", F.coalesce("component", "paragraph")))
    least = places.groupBy("component").agg(F.min("doc_id").alias("least"))
    return places.join(least, "component").where("doc_id > least").select("doc_id", "paragraph")


def _runs(batch: pa.RecordBatch) -> list[list[tuple[int, int, int]]]:
    """Byte spans and words of the runs to cut from each text."""
    found = Paragraphs(batch.column("text"))
    ids = found.ids().view(np.int64)
    out = []
    for text, gone in enumerate(batch.column("paragraphs").to_pylist()):
        a, b = found.of_text[text], found.of_text[text + 1]
        hit = np.isin(ids[a:b], np.array(gone or [], np.int64))
        # Pieces too short to be looked up do not end a run.
        stays = np.concatenate(([True], ~hit & (found.n_words[a:b] >= LEAST_WORDS), [True]))
        edges = np.flatnonzero(stays)
        spans = []
        for low, high in zip(edges[:-1].tolist(), (edges[1:] - 1).tolist()):
            hits = np.flatnonzero(hit[low:high])
            if not len(hits):
                continue
            low, high = a + low + hits[0], a + low + hits[-1] + 1
            words = int(found.n_words[low:high].sum())
            if words >= RUN_WORDS:
                base = found.offsets[text]
                spans.append((int(found.starts[found.first[low]] - base), int(found.ends[found.first[high] - 1] - base),
                              words))
        out.append(spans)
    return out


def _spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [(doc_id, *span) for doc_id, spans in zip(batch.column("doc_id").to_pylist(), _runs(batch)) for span in spans]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.record_batch({name: pa.array(values, pa.int64())
                            for name, values in zip(("doc_id", "start_byte", "end_byte", "n_words"), columns)})


def repeated_passages(docs: DataFrame, path: str, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, start_byte, end_byte, n_words) of every passage that an earlier document has too.

    ``docs`` has doc_id and text; "earlier" is by doc_id.  Bytes are those of the
    UTF-8 text.  Rows without doc_id or text have no passages and count for none;
    rows that share an id count as one document and do not repeat each other; a
    repeat within one document is left alone.
    """
    return map_texts(_with_paragraphs(docs.select("doc_id", "text"), repeated_paragraphs(docs, path, similarity)), _spans,
                     "doc_id long, start_byte long, end_byte long, n_words long")


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = []
    for text, spans in zip(batch.column("text").to_pylist(), _runs(batch)):
        raw, at, kept = (text or "").encode(), 0, []
        for low, high, _ in spans:
            kept.append(raw[at:low])
            at = high
        texts.append(text if not spans else b"".join([*kept, raw[at:]]).decode())
    names = [name for name in batch.schema.names if name != "paragraphs"]
    return pa.record_batch([pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names],
                           names=names)


def without_repeated_passages(docs: DataFrame, path: str, similarity: int = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` with the passages of :func:`repeated_passages` cut from its text."""
    gone = repeated_paragraphs(docs, path, similarity).groupBy("doc_id") \
        .agg(F.collect_set("paragraph").alias("paragraphs"))
    return map_texts(docs.join(gone, "doc_id", "left").select(*docs.columns, "paragraphs"), _cut, docs.schema)
