"""Hard negatives: for an anchor and one of its positives, the best rows of other labels just below that positive.

The rows lie in a two-level tree of split points.  A row belongs to its nearest split
point, and every split point keeps the range of its distances to the rows of each
sibling.  A search asks for scores in a window, which is a ring of distances around
the anchor; a subtree that no ring can meet is not read.  Rows that are read are
compared exactly, so the tree saves work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split points of a node; a tree has at most the square of it as leaves.
FAN_OUT = 16
#: Rows that the split points are chosen from.
SAMPLE_ROWS = 4096
#: Anchors that one pass over the rows serves.
ANCHORS_PER_PASS = 4096
#: Scores that one step holds.
SCORE_CELLS = 1 << 22


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))


def whole_parts(vectors: list, size: int, scale: float) -> np.ndarray:
    """One row for each vector: floor(scale * component), with zeros after the end of a shorter vector."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(out * scale)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of whole numbers, in floating point where that is exact."""
    if not len(a) or not len(b) or np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return (whole(a) @ whole(b).T).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0))


def _spread_out(rows: np.ndarray) -> np.ndarray:
    """Up to FAN_OUT different rows, each the farthest from those before it."""
    chosen = rows[:1]
    while 0 < len(chosen) < FAN_OUT:
        gap = distances(rows, chosen).min(axis=1)
        if gap.max() < 1e-3:
            break
        chosen = np.vstack((chosen, rows[gap.argmax()]))
    return chosen


class SplitTree:
    """Split points of both levels and the ranges of distances from each to the rows of its siblings.

    The origin counts as one more split point without rows, so the ranges also tell the rows' lengths.
    """

    def __init__(self, sample: np.ndarray):
        self.top = _spread_out(sample) if len(sample) else np.zeros((1, sample.shape[1]))
        nearest = distances(sample, self.top).argmin(axis=1)
        self.below = [_spread_out(np.vstack((point, sample[nearest == at]))) for at, point in enumerate(self.top)]
        self.low = np.full((FAN_OUT, FAN_OUT + 1, FAN_OUT + 1), np.inf)
        self.high = np.full((FAN_OUT, FAN_OUT + 1, FAN_OUT + 1), -np.inf)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        top = distances(rows, self.top).argmin(axis=1)
        leaf = top * FAN_OUT
        for at in np.unique(top):
            leaf[top == at] += distances(rows[top == at], self.below[at]).argmin(axis=1)
        return leaf

    def _siblings(self, at: int, level: int) -> np.ndarray:
        points = self.below[at] if level else self.top
        return np.vstack((points, np.zeros((1, points.shape[1]))))

    def widen(self, rows: np.ndarray, leaf: np.ndarray) -> None:
        """Let the ranges take in ``rows``; the last place of a node's second axis is the node as a whole."""
        for at in np.unique(leaf // FAN_OUT):
            inside = leaf // FAN_OUT == at
            for place, held, level in [(FAN_OUT, inside, 0), *((j, leaf == at * FAN_OUT + j, 1)
                                                               for j in np.unique(leaf[inside] % FAN_OUT))]:
                far = distances(rows[held], self._siblings(at, level))
                slots = [*range(far.shape[1] - 1), FAN_OUT]
                self.low[at, place, slots] = np.minimum(self.low[at, place, slots], far.min(axis=0))
                self.high[at, place, slots] = np.maximum(self.high[at, place, slots], far.max(axis=0))

    def reachable(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each query and leaf, whether the leaf can hold a row with a score from ``least`` to ``most``."""
        alive = np.zeros((len(queries), FAN_OUT * FAN_OUT), bool)
        for at in range(len(self.top)):
            node = self._ring_meets(queries, least, most, at, FAN_OUT, 0)
            for j in range(len(self.below[at])):
                alive[:, at * FAN_OUT + j] = node & self._ring_meets(queries, least, most, at, j, 1)
        return alive

    def _ring_meets(self, queries, least, most, at, place, level):
        low, high = self.low[at, place], self.high[at, place]
        if low[FAN_OUT] > high[FAN_OUT]:
            return np.zeros(len(queries), bool)
        square = (queries * queries).sum(axis=1)
        inner = np.sqrt(np.maximum(square + low[FAN_OUT] ** 2 - 2 * most, 0))
        outer = np.sqrt(np.maximum(square + high[FAN_OUT] ** 2 - 2 * least, 0))
        far = distances(queries, self._siblings(at, level))
        slots = [*range(far.shape[1] - 1), FAN_OUT]
        nearest = np.maximum(far - high[slots], low[slots] - far).max(axis=1)
        farthest = (far + high[slots]).min(axis=1)
        slack = 1e-6 * (1 + farthest)
        return (nearest <= outer + slack) & (farthest >= inner - slack)


class Search:
    """Queries for the best ``k`` rows of the same or of other labels with scores from ``least`` to ``most``."""

    def __init__(self, anchors: dict[str, np.ndarray], least, most, same: bool, k: int):
        self.anchors, self.least, self.most, self.same, self.k = anchors, least, most, same, k
        self.alive = None

    def best(self, vectors, ids, labels, which=slice(None)):
        """(query, id, score) of the best rows for each query; equal scores go by id."""
        order = np.argsort(ids, kind="stable")
        ids, labels = ids[order], labels[order]
        score = inner_products(self.anchors["vector"][which], vectors[order])
        fits = (labels == self.anchors["label"][which][:, None]) == self.same
        fits &= ids != self.anchors["anchor_id"][which][:, None]
        fits &= (score >= self.least[which][:, None]) & (score <= self.most[which][:, None])
        score[~fits] = np.iinfo(np.int64).min
        if score.shape[1] > self.k:
            edge = np.partition(score, -self.k, axis=1)[:, -self.k][:, None]
            above, level = score > edge, score == edge
            fits &= above | (level & (np.cumsum(level, axis=1) <= self.k - above.sum(axis=1, keepdims=True)))
        query, row = np.nonzero(fits)
        return np.arange(len(self.least))[which][query], ids[row], score[query, row]

    def merge(self, found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, ids, score = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        held = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[held], ids[order][held], score[order][held]

    def prune(self, tree: SplitTree, sample: tuple) -> None:
        """Raise the least score to what the sample already offers ``k`` times, and mark the leaves in reach."""
        step = max(1, SCORE_CELLS // max(1, len(sample[1])))
        found = [self.best(*sample, slice(at, at + step)) for at in range(0, max(1, len(self.least)), step)]
        query, _, score = (np.concatenate(part) for part in zip(*found))
        full = np.bincount(query, minlength=len(self.least)) == self.k
        kth = np.full(len(self.least), np.iinfo(np.int64).max)
        np.minimum.at(kth, query, score)
        self.least = np.where(full, np.maximum(self.least, kth), self.least)
        self.alive = tree.reachable(self.anchors["vector"], self.least.astype(float), self.most.astype(float))

    def scan(self, batches) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            step = max(1, SCORE_CELLS // max(1, len(self.least)))
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                which = np.flatnonzero(self.alive[:, np.unique(part.column("leaf").to_numpy())].any(axis=1))
                if len(which):
                    found.append(self.best(_unpack(part.column("vector")), part.column("vec_id").to_numpy(),
                                           part.column("label").to_numpy(), which))
                    found = [self.merge(found)]
        for query, ids, score in found:
            keys = {name: pa.array(self.anchors[name][query]) for name in ("anchor_id", "positive_id", "positive_score")}
            yield pa.record_batch({**keys, "vec_id": pa.array(ids), "score": pa.array(score)})

    def run(self, index: DataFrame) -> DataFrame:
        leaves = np.flatnonzero(self.alive.any(axis=0)).tolist()
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (index.where(F.col("leaf").isin(leaves))
                .mapInArrow(self.scan, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= self.k))


def _unpack(column) -> np.ndarray:
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def _index(tree: SplitTree, size: int, scale: float, batches):
    for batch in batches:
        vectors = whole_parts(batch.column("embedding").to_pylist(), size, scale)
        yield pa.record_batch({
            "leaf": pa.array(tree.leaves(vectors), pa.int32()), "vec_id": batch.column("vec_id").cast(pa.int64()),
            "label": batch.column("label").cast(pa.int64()),
            "vector": pa.array([row.tobytes() for row in vectors.astype("<f8")], pa.binary())})


def _ranges(tree: SplitTree, batches):
    for batch in batches:
        tree.widen(_unpack(batch.column("vector")), batch.column("leaf").to_numpy())
    slot = np.flatnonzero(np.isfinite(tree.low))
    yield pa.record_batch({"slot": pa.array(slot), "low": pa.array(tree.low.flat[slot]),
                           "high": pa.array(tree.high.flat[slot])})


def build_index(vectors: DataFrame, path: str, scale: float) -> tuple[DataFrame, SplitTree, tuple]:
    """Write every row with its leaf to ``path``; return the table, the tree and the sample behind its split points."""
    rows = usable(vectors).select("vec_id", "label", "embedding")
    size = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample = (whole_parts([r.embedding for r in sample], size, scale),
              np.array([r.vec_id for r in sample], np.int64), np.array([r.label for r in sample], np.int64))
    tree = SplitTree(sample[0])
    (rows.mapInArrow(partial(_index, tree, size, scale), "leaf int, vec_id long, label long, vector binary")
     .sortWithinPartitions("leaf").write.parquet(path))
    index = vectors.sparkSession.read.parquet(path)
    for slot, low, high in (index.mapInArrow(partial(_ranges, tree), "slot long, low double, high double")
                            .groupBy("slot").agg(F.min("low"), F.max("high")).collect()):
        tree.low.flat[slot], tree.high.flat[slot] = low, high
    return index, tree, sample


def _blocks(anchors: DataFrame) -> Iterator[dict[str, np.ndarray]]:
    held = []
    for row in anchors.dropDuplicates(["vec_id"]).toLocalIterator():
        held.append(row)
        if len(held) == ANCHORS_PER_PASS:
            yield _anchor_columns(held)
            held = []
    if held:
        yield _anchor_columns(held)


def _anchor_columns(rows):
    ids = np.array([r.vec_id for r in rows], np.int64)
    return {"anchor_id": ids, "label": np.array([r.label for r in rows], np.int64), "vector": _unpack(
        pa.array([bytes(r.vector) for r in rows])), "positive_id": ids, "positive_score": np.zeros(len(rows), np.int64)}


def hard_negatives(vectors: DataFrame, anchors: str, path: str, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: float = 256) -> DataFrame:
    """Negatives for the rows of ``vectors`` (vec_id, label, embedding) that the condition ``anchors`` selects.

    A score is the inner product of two vectors of whole numbers, floor(``scale`` * component).  An
    anchor's positives are the ``positives`` best other rows of its label.  For each of them the result
    has the ``negatives`` best rows of other labels that score from ``percent`` percent of the positive up
    to all of it: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Equal
    scores go by smaller vec_id.

    Rows without id, label or vector, or with a component that is null or not finite, take no part.
    Shorter vectors count as if zeros followed.  An anchor that is repeated is searched once.  The
    anchors pass through in blocks of bounded size; each block reads the rows twice.
    ``path`` is a new folder for the index and the result.
    """
    spark = vectors.sparkSession
    index, tree, sample = build_index(vectors, f"{path}/index", scale)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    wide = np.iinfo(np.int64)
    for block in _blocks(index.where(anchors)):
        every = np.full(len(block["anchor_id"]), wide.min + 1), np.full(len(block["anchor_id"]), wide.max)
        search = Search(block, *every, same=True, k=positives)
        search.prune(tree, sample)
        found = search.run(index).select("anchor_id", "vec_id", "score").collect()
        if not found:
            continue
        order = np.argsort(block["anchor_id"])
        own = order[np.searchsorted(block["anchor_id"], [r.anchor_id for r in found], sorter=order)]
        score = np.array([r.score for r in found], np.int64)
        pairs = {**{name: block[name][own] for name in ("anchor_id", "label", "vector")},
                 "positive_id": np.array([r.vec_id for r in found], np.int64), "positive_score": score}
        search = Search(pairs, -(-percent * score // 100), score, same=False, k=negatives)
        search.prune(tree, sample)
        (search.run(index).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                  "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(f"{path}/found"))
    return spark.read.schema(schema).parquet(f"{path}/found")
