"""Tree ensembles against trees grown row by row, on any layout of the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 20, 3000), rng.random(3000) < 0.01, np.full(3000, 7.0)]).astype(float)
    y = np.where(x[:, 0] > 12, 50.0, 3.0) + 200 * x[:, 1] + rng.random(3000)
    return spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)],
                                 "features array<double>, label double").repartition(3).cache()


def _best_cut(x, y):
    """Least squared error of all cuts of all features, tried one by one."""
    cuts = [(i, v) for i in range(x.shape[1]) for v in np.unique(x[:, i])[:-1]]
    error = [sum(((side - side.mean()) ** 2).sum() for side in (y[x[:, i] <= v], y[x[:, i] > v])) for i, v in cuts]
    return cuts[int(np.argmin(error))] if cuts else None


def test_boosted_trees_take_the_best_cuts(rows):
    pdf = rows.toPandas()
    x, y = np.vstack(pdf.features), pdf.label.to_numpy()
    want = np.full(len(y), y.mean())
    for _ in range(12):
        rest, node, step = y - want, np.zeros(len(y), int), np.zeros(len(y))
        for _ in range(2):
            above = node.copy()
            for n in np.unique(above):
                held = above == n
                cut = _best_cut(x[held], rest[held])
                node[held] = 2 * n + (x[held, cut[0]] > cut[1] if cut else 0)
        for n in np.unique(node):
            step[node == n] = rest[node == n].mean()
        want = want + 0.3 * step
    model = trees.boosted(rows, rounds=12, depth=2, rate=0.3)
    got = rows.select(model.score().alias("p")).toPandas().p
    assert np.allclose(got, want)


def test_forest_is_the_same_where_nodes_are_split_together(rows, monkeypatch):
    whole = trees.forest(rows, trees=8, depth=6, seed=1)
    monkeypatch.setattr(trees, "BRANCH_ROWS", 300)
    split = trees.forest(rows, trees=8, depth=6, seed=1)
    errors = rows.select(F.avg(F.abs(whole.score() - split.score())), F.avg(F.abs(whole.score() - F.col("label")))).first()
    assert errors[0] < 1e-6 and errors[1] < 1
    assert len({t.tobytes() for t in whole.value}) == 8


def test_saved_trees_and_log_loss(spark, rows, scratch):
    labelled = rows.withColumn("label", (F.col("label") > 20).cast("double"))
    model = trees.boosted(labelled, rounds=20, depth=2, rate=0.3, logistic=True)
    again = trees.Trees.load(spark, _saved(model, spark, f"{scratch}/model"))
    got = labelled.select("label", model.score().alias("a"), again.score().alias("b")).toPandas()
    assert (got.a == got.b).all() and ((got.a > 0) == (got.label == 1)).all()
    empty = trees.boosted(labelled.limit(0), rounds=2, depth=2, rate=0.3, logistic=True)
    assert rows.select(trees.Trees.load(spark, _saved(empty, spark, f"{scratch}/empty")).score()).distinct().count() == 1


def _saved(model, spark, path):
    model.save(spark, path)
    return path


def test_a_round_takes_one_job_a_level(spark, rows):
    """Many rounds stay quick only while each costs few jobs."""
    sc = spark.sparkContext

    def jobs(rounds):
        sc.setJobGroup(f"rounds {rounds}", "")
        trees.boosted(rows, rounds=rounds, depth=3, rate=0.1)
        return len(sc.statusTracker().getJobIdsForGroup(f"rounds {rounds}"))

    try:
        assert jobs(6) - jobs(2) == 4 * 3
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
