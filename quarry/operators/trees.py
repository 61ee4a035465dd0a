"""Tree ensembles over an array<double> column: boosted trees and a random forest.

Features are cut into at most 32 bins, so a node's best split needs only the sums of each bin.
Rows stay where they are, packed to a byte a feature; every task sums its rows, and the sums are
added up.  A boosted tree needs one short job a level, whatever the number of rows.  A forest's
large nodes are split from sums too; once a node's rows are few, they meet in one task, which grows
the rest of that branch.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
# A cut that sends every row to the left: the node is not split.
NO_CUT = 255
# Least weight on each side of a split.
LEAST_WEIGHT = 1e-3
# Boosted trees after which the scores kept with the rows are brought up to date.
FRESH_TREES = 10
# Tasks of a round, and the rows after which there are more; a short task costs more to start than to run.
ROUND_TASKS, ROUND_ROWS = 8, 300_000
# Rows of a forest's node that one task may hold to grow the branch below it.
BRANCH_ROWS = 200_000
# Tasks that grow branches, and the sampled rows after which there are more of them.
BRANCH_TASKS, TASK_ROWS = 96, 5_000_000


class Trees:
    """Complete binary trees in heap order: ``feature`` and ``cut`` of inner nodes, ``value`` of leaves."""

    def __init__(self, edges: Sequence[np.ndarray], feature: np.ndarray, cut: np.ndarray, value: np.ndarray,
                 base: float = 0.0, bounds: Sequence[float] = (-np.inf, np.inf)):
        self.edges, self.feature, self.cut, self.value = edges, feature, cut, value
        self.base, self.bounds = float(base), tuple(map(float, bounds))

    def score(self, features: str | Column = "features") -> Column:
        """base + the sum of what the trees say about each row, kept within the bounds."""
        edges, base, bounds, trees = self.edges, self.base, self.bounds, (self.feature, self.cut, self.value)

        @F.pandas_udf("double")
        def scores(x: pd.Series) -> pd.Series:
            if not len(x) or not edges:
                return pd.Series(np.full(len(x), base))
            return pd.Series(np.clip(base + added(binned(np.vstack(x.to_numpy()), edges), zip(*trees)), *bounds))

        return scores(features)

    def save(self, spark: SparkSession, path: str) -> None:
        body = io.BytesIO()
        np.savez_compressed(body, feature=self.feature, cut=self.cut, value=self.value, base=self.base,
                            bounds=self.bounds, edges=np.concatenate([*self.edges, np.zeros(0)]), sizes=[len(e) for e in self.edges])
        (spark.createDataFrame([(bytearray(body.getvalue()),)], "model binary").coalesce(1)
         .write.mode("overwrite").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Trees":
        body = np.load(io.BytesIO(spark.read.parquet(path).first().model))
        edges = np.split(body["edges"], np.cumsum(body["sizes"].astype(int))[:-1]) if len(body["sizes"]) else []
        return cls(edges, body["feature"], body["cut"], body["value"], body["base"], body["bounds"])


def bin_edges(rows: DataFrame, features: str = "features") -> list[np.ndarray]:
    """Upper bounds of every feature's bins but the last: its distinct quantiles; none without rows."""
    first = rows.select(F.size(features)).first()
    if first is None:
        return []
    shares = F.array(*[F.lit(i / BINS) for i in range(BINS + 1)])
    found = rows.agg(*[F.percentile_approx(F.get(features, F.lit(i)), shares, 10_000) for i in range(first[0])]).first()
    return [np.unique(np.array(values, dtype="float64"))[:-1] for values in found]


def binned(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin numbers, a row for each feature."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def packed(rows: DataFrame, edges: Sequence[np.ndarray], features: str = "features", label: str = "label") -> DataFrame:
    """One row for each partition of ``rows``: its number, bin numbers and labels."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = [], []
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                codes.append(binned(x.reshape(batch.num_rows, -1), edges))
                labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        if codes:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "codes": pa.array([np.concatenate(codes, axis=1).tobytes()], pa.binary()),
                "labels": pa.array([np.concatenate(labels).astype("float64").tobytes()], pa.binary())})

    return rows.select(features, F.col(label).cast("double")).mapInArrow(pack, "part int, codes binary, labels binary")


def unpacked(codes: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(labels)
    return np.frombuffer(codes, np.uint8).reshape(-1, len(y)), y


def reached(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Place within its level of the node that each row reaches ``levels`` below the root."""
    n = codes.shape[1]
    flat, rows, at = codes.ravel(), np.arange(n), np.zeros(n, np.int64)
    start = feature.astype(np.int64) * n
    for _ in range(levels):
        at = 2 * at + 1 + (flat[start[at] + rows] > cut[at])
    return at - (2 ** levels - 1)


def added(codes: np.ndarray, trees) -> np.ndarray:
    """Sum of the trees' values for each row."""
    total = np.zeros(codes.shape[1])
    for feature, cut, value in trees:
        total += value[reached(codes, feature, cut, len(value).bit_length() - 1)]
    return total


def bin_sums(codes: np.ndarray, sizes: Sequence[int], node: np.ndarray, nodes: int, weight: np.ndarray,
             total: np.ndarray) -> np.ndarray:
    """Sums of weight and total for each node and bin; the bins of all features stand side by side."""
    sums = []
    for code, size in zip(codes, sizes):
        at = node * size + code
        sums.append(np.stack([np.bincount(at, by, nodes * size).reshape(nodes, size) for by in (weight, total)]))
    return np.concatenate(sums, axis=2)


def best_splits(sums: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut that lower the squared error most in each node, and weight and total of its two sides."""
    weight, total = whole = sums[:, :, :sizes[0]].sum(axis=2)
    nodes = np.arange(len(weight))
    with np.errstate(divide="ignore", invalid="ignore"):
        best = np.where(weight > 0, total ** 2 / weight, 0.0) * (1 + 1e-12)
    feature, cut, left = np.zeros(len(nodes), np.int16), np.full(len(nodes), NO_CUT, np.uint8), whole.copy()
    start = 0
    for i, size in enumerate(sizes):
        if size > 1:
            low = sums[:, :, start:start + size - 1].cumsum(axis=2)
            high = whole[:, :, None] - low
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((low[0] > LEAST_WEIGHT) & (high[0] > LEAST_WEIGHT),
                                low[1] ** 2 / low[0] + high[1] ** 2 / high[0], -np.inf)
            at = gain.argmax(axis=1)
            better = gain[nodes, at] > best
            best = np.where(better, gain[nodes, at], best)
            feature[better], cut[better] = i, at[better]
            left[:, better] = low[:, nodes, at][:, better]
        start += size
    return feature, cut, np.stack([left, whole - left], axis=2).reshape(2, -1)


def means(sums: np.ndarray) -> np.ndarray:
    """total / weight; 0 for a leaf that no row reaches."""
    return np.divide(sums[1], sums[0], out=np.zeros(sums.shape[1]), where=sums[0] > LEAST_WEIGHT / 2)


# --- boosted trees ---------------------------------------------------------------

def _squared(y: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.ones(len(y)), y - score


def _logistic(y: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-score))
    return p * (1 - p), y - p


def _level_sums(trees, feature, cut, level, sizes, slopes, blocks):
    """What a task's rows add to the bins of one level of the tree that is being grown."""
    for codes, y, score in blocks:
        weight, total = slopes(y, score + added(codes, trees))
        yield bin_sums(codes, sizes, reached(codes, feature, cut, level), 2 ** level, weight, total)


def _moved(trees, block):
    codes, y, score = block
    return codes, y, score + added(codes, trees)


def boosted(rows: DataFrame, rounds: int, depth: int, rate: float, logistic: bool = False) -> Trees:
    """Trees that each correct the ones before, for the squared error or for the log loss of 0/1 labels."""
    edges = bin_edges(rows)
    sizes = [len(e) + 1 for e in edges]
    inner = 2 ** depth - 1
    if not edges:
        return Trees([], np.zeros((0, inner), np.int16), np.zeros((0, inner), np.uint8), np.zeros((0, inner + 1)))
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    base = 0.0 if logistic else mean

    def opened(row) -> tuple[np.ndarray, np.ndarray, float]:
        return *unpacked(row.codes, row.labels), base

    tasks = max(ROUND_TASKS, -(-count // ROUND_ROWS))
    kept = packed(rows, edges).rdd.map(opened).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    current: RDD = kept
    grown, fresh = [], []
    try:
        for _ in range(rounds):
            if len(fresh) == FRESH_TREES:
                if current is not kept:
                    current.unpersist()
                # From the first rows with all trees, so that no chain of steps builds up.
                current, fresh = kept.map(partial(_moved, list(grown))).persist(StorageLevel.MEMORY_AND_DISK), []
            feature, cut = np.zeros(inner, np.int16), np.full(inner, NO_CUT, np.uint8)
            for level in range(depth):
                step = partial(_level_sums, fresh, feature, cut, level, sizes, _logistic if logistic else _squared)
                found = best_splits(sum(current.mapPartitions(step).collect()), sizes)
                here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                feature[here], cut[here], sides = found
            tree = feature, cut, rate * means(sides)
            grown.append(tree)
            fresh.append(tree)
    finally:
        current.unpersist()
        kept.unpersist()
    return Trees(edges, *map(np.stack, zip(*grown)), base)


# --- random forest ---------------------------------------------------------------

def _drawn(seed: int, tree: int, part: int, n: int) -> np.ndarray:
    """How often each row of a partition is in the tree's bootstrap sample."""
    return np.random.default_rng([seed, tree, part]).poisson(1.0, n).astype(np.uint8)


def _branch(codes: np.ndarray, y: np.ndarray, weight: np.ndarray, sizes: Sequence[int], depth: int):
    """The tree of ``depth`` levels over rows that one task holds."""
    feature, cut = np.zeros(2 ** depth - 1, np.int16), np.full(2 ** depth - 1, NO_CUT, np.uint8)
    node, rows = np.zeros(len(y), np.int64), np.arange(len(y))
    for level in range(depth):
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        feature[here], cut[here], sides = best_splits(
            bin_sums(codes, sizes, node, 2 ** level, weight, weight * y), sizes)
        node = 2 * node + (codes[feature[here][node], rows] > cut[here][node])
    return feature, cut, means(sides)


def forest(rows: DataFrame, trees: int, depth: int, seed: int) -> Trees:
    """Trees grown on bootstrap samples of the rows; each leaf holds its share of the trees' mean."""
    edges = bin_edges(rows)
    sizes = [len(e) + 1 for e in edges]
    inner = 2 ** depth - 1
    feature, cut = np.zeros((trees, inner), np.int16), np.full((trees, inner), NO_CUT, np.uint8)
    value = np.zeros((trees, inner + 1))
    if not edges:
        return Trees([], feature[:0], cut[:0], value[:0])
    count, *bounds = rows.agg(F.count("*"), F.min("label"), F.max("label")).first()
    data = packed(rows, edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Nodes of the level whose rows are too many for one task, and the smaller ones that branches start from.
        large = [np.array([0] if count > BRANCH_ROWS else [], np.int64) for _ in range(trees)]
        small = [set() if count > BRANCH_ROWS else {(0, 0)} for _ in range(trees)]
        for level in range(depth):
            if not any(len(nodes) for nodes in large):
                break
            for tree, found in _large_splits(data, large, feature, cut, level, sizes, seed):
                nodes, at = large[tree], 2 ** level - 1 + large[tree]
                feature[tree, at], cut[tree, at], sides = found
                below = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
                if level + 1 == depth:
                    value[tree, below] = means(sides)
                    continue
                large[tree] = below[sides[0] > BRANCH_ROWS]
                small[tree].update((level + 1, int(b)) for b in below[(sides[0] > 0) & (sides[0] <= BRANCH_ROWS)])
        for row in _branches(data, small, feature, cut, depth, sizes, seed, count * trees).collect():
            left = depth - row.level
            parts = np.frombuffer(row.feature, np.int16), np.frombuffer(row.cut, np.uint8)
            for below in range(left):
                start = 2 ** (row.level + below) - 1 + row.node * 2 ** below
                for whole, part in zip((feature, cut), parts):
                    whole[row.tree, start:start + 2 ** below] = part[2 ** below - 1:2 ** (below + 1) - 1]
            value[row.tree, row.node * 2 ** left:(row.node + 1) * 2 ** left] = np.frombuffer(row.value)
    finally:
        data.unpersist()
    return Trees(edges, feature, cut, value / trees, bounds=bounds)


def _large_splits(data, large, feature, cut, level, sizes, seed):
    """The best splits of each tree's large nodes: tasks sum their rows, and a tree's sums meet in one task."""
    above = 2 ** level - 1
    feature, cut = feature[:, :above].copy(), cut[:, :above].copy()

    def summed(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes, y = unpacked(row["codes"], row["labels"])
                for tree, nodes in enumerate(large):
                    if len(nodes):
                        node = reached(codes, feature[tree], cut[tree], level)
                        place = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                        weight = _drawn(seed, tree, row["part"], len(y)) * (nodes[place] == node)
                        sums = bin_sums(codes, sizes, place, len(nodes), weight, weight * y)
                        yield pa.RecordBatch.from_pydict({
                            "tree": pa.array([tree], pa.int32()), "part": pa.array([row["part"]], pa.int32()),
                            "sums": pa.array([sums.tobytes()], pa.binary())})

    def split(sums: pd.DataFrame) -> pd.DataFrame:
        tree = int(sums.tree.iloc[0])
        whole = sum(np.frombuffer(s) for s in sums.sort_values("part").sums).reshape(2, len(large[tree]), -1)
        return pd.DataFrame([(tree, *(a.tobytes() for a in best_splits(whole, sizes)))],
                            columns=["tree", "feature", "cut", "sides"])

    found = (data.mapInArrow(summed, "tree int, part int, sums binary").groupBy("tree")
             .applyInPandas(split, "tree int, feature binary, cut binary, sides binary"))
    for row in found.collect():
        yield row.tree, (np.frombuffer(row.feature, np.int16), np.frombuffer(row.cut, np.uint8),
                         np.frombuffer(row.sides).reshape(2, -1))


def _branches(data, small, feature, cut, depth, sizes, seed, sampled) -> DataFrame:
    """The branch below each small node, grown where the sampled rows of that node meet."""
    levels = [sorted({level for level, _ in nodes}) for nodes in small]
    starts = {(tree, level): np.array(sorted(n for at, n in small[tree] if at == level))
              for tree in range(len(small)) for level in levels[tree]}
    top = 2 ** max((level for _, level in starts), default=0) - 1
    feature, cut = feature[:, :top].copy(), cut[:, :top].copy()

    def dealt(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes, y = unpacked(row["codes"], row["labels"])
                for (tree, level), nodes in starts.items():
                    weight = _drawn(seed, tree, row["part"], len(y))
                    node = reached(codes, feature[tree], cut[tree], level)
                    held = np.flatnonzero((weight > 0) & np.isin(node, nodes))
                    held = held[np.argsort(node[held], kind="stable")]
                    ends = np.flatnonzero(np.diff(node[held], append=-1)) + 1
                    for some in np.split(held, ends[:-1]) if len(held) else []:
                        yield pa.RecordBatch.from_pydict({
                            "tree": pa.array([tree], pa.int32()), "level": pa.array([level], pa.int32()),
                            "node": pa.array([node[some[0]]], pa.int32()), "part": pa.array([row["part"]], pa.int32()),
                            "codes": pa.array([codes[:, some].tobytes()], pa.binary()),
                            "labels": pa.array([y[some].tobytes()], pa.binary()),
                            "weights": pa.array([weight[some].tobytes()], pa.binary())})

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        codes, labels = zip(*map(unpacked, rows.codes, rows.labels))
        weight = np.frombuffer(b"".join(rows.weights), np.uint8).astype("float64")
        key = rows[["tree", "level", "node"]].iloc[0].tolist()
        found = _branch(np.concatenate(codes, axis=1), np.concatenate(labels), weight, sizes, depth - key[1])
        return pd.DataFrame([(*key, *(a.tobytes() for a in found))],
                            columns=["tree", "level", "node", "feature", "cut", "value"])

    keys = ["tree", "level", "node"]
    return (data.mapInArrow(dealt, "tree int, level int, node int, part int, codes binary, labels binary, weights binary")
            .repartition(max(BRANCH_TASKS, sampled // TASK_ROWS), *keys).groupBy(*keys)
            .applyInPandas(grow, "tree int, level int, node int, feature binary, cut binary, value binary"))
