"""Pair generation (exact and approximate) and distinct-count sketches on built inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from quarry.operators.pairs import all_pairs, described_pairs, shared_item_pairs
from quarry.operators.sketches import approx_reach, approx_similar_pairs


def _brute_pairs(members):
    by_item = {}
    for s, i in members:
        by_item.setdefault(i, set()).add(s)
    out = Counter()
    for sets in by_item.values():
        for a, b in itertools.combinations(sorted(sets), 2):
            out[(a, b)] += 1
    return out


@pytest.mark.parametrize("block", [2, 5, 512])
def test_shared_item_pairs_with_a_hot_item(spark, block):
    rng = random.Random(1)
    members = {(f"p{rng.randint(0, 40):02d}", f"t{rng.randint(0, 60)}") for _ in range(300)}
    members |= {(f"p{k:02d}", "hot") for k in range(41)}          # one item in every set
    df = spark.createDataFrame(sorted(members), "s string, i string")
    got = {(r["set_a"], r["set_b"]): r["shared"] for r in shared_item_pairs(df, "s", "i", block).collect()}
    assert got == dict(_brute_pairs(members))


@pytest.mark.parametrize("every", [False, True])
def test_described_pairs_by_brute_force_without_a_shuffle_of_pairs(spark, every):
    rng = random.Random(2)
    members = {(f"p{rng.randint(0, 40):02d}", f"t{rng.randint(0, 60)}") for _ in range(200)}
    members |= {(f"p{k:02d}", "hot") for k in range(0, 41, 2)}
    held = {}
    for s, i in members:
        held.setdefault(s, set()).add(i)
    held["without items"] = set()
    df = spark.createDataFrame(sorted(members), "s string, i string")
    sets = spark.createDataFrame([(s, len(items)) for s, items in held.items()], "s string, n int")
    pairs = described_pairs(df, sets, "s", "i", every, block_size=4)
    assert "hashpartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = [((r.a.s, r.b.s), (r.shared, r.a.n, r.b.n)) for r in pairs.collect()]
    expected = {(a, b): (len(held[a] & held[b]), len(held[a]), len(held[b]))
                for a, b in itertools.combinations(sorted(held), 2) if every or held[a] & held[b]}
    assert len(got) == len(expected) and dict(got) == expected


def test_all_pairs_is_the_full_square(spark):
    ids = spark.createDataFrame([(f"x{i}",) for i in range(23)], "id string")
    got = [(r["row_id"], r["col_id"]) for r in all_pairs(ids, "id", block_size=4).collect()]
    assert sorted(got) == sorted(itertools.product([f"x{i}" for i in range(23)], repeat=2))


def test_minhash_pairs_meet_the_error_bounds(spark):
    rng = random.Random(9)
    sets = {}
    base = [f"t{i}" for i in range(400)]
    for k in range(60):
        core = rng.sample(base, 40)
        sets[f"p{k:02d}"] = set(core)
        if k % 3 == 0:                          # near-copies with planted overlap levels
            keep = rng.choice([0.95, 0.8, 0.7, 0.55, 0.45, 0.3])
            other = set(rng.sample(core, int(40 * keep))) | set(rng.sample(base, 40 - int(40 * keep)))
            sets[f"q{k:02d}"] = other
    members = [(s, t) for s, ts in sets.items() for t in ts]
    df = spark.createDataFrame(members, "playlist_id string, track_id string")
    got = {(r["playlist_id_a"], r["playlist_id_b"]): r["est_jaccard"]
           for r in approx_similar_pairs(df, "playlist_id", "track_id", 0.5).collect()}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            exact[(a, b)] = inter / len(sets[a] | sets[b])
    must = [p for p, j in exact.items() if j >= 0.6]
    assert must and sum(p in got for p in must) >= 0.95 * len(must)
    assert all(exact.get(p, 0.0) >= 0.4 for p in got)
    assert all(0.0 <= v <= 1.0 for v in got.values())
    close = [abs(v - exact.get(p, 0.0)) <= 0.1 for p, v in got.items()]
    assert sum(close) >= 0.95 * len(close)
    again = {(r["playlist_id_a"], r["playlist_id_b"])
             for r in approx_similar_pairs(df.repartition(3), "playlist_id", "track_id", 0.5).collect()}
    assert again == set(got)


def test_hll_reach_within_bounds(spark):
    rng = random.Random(4)
    taa_rows, enr_rows = [], []
    for a in range(30):
        n_tracks = rng.choice([1, 3, 50, 400])
        for t in range(n_tracks):
            taa_rows.append((f"a{a}", f"a{a}t{t}", True))
        for p in range(rng.choice([0, 2, 30, 900])):
            enr_rows.append((f"a{a}", f"pl{p}"))
    taa = spark.createDataFrame(taa_rows, "artist_id string, track_id string, is_primary_artist boolean")
    enr = spark.createDataFrame(enr_rows or [("a0", "pl0")], "artist_id string, playlist_id string")
    conc = taa.select("artist_id").distinct()
    got = {r["artist_id"]: r for r in approx_reach(taa, enr, conc).collect()}
    tracks = Counter(a for a, _, _ in taa_rows)
    plays = Counter(a for a, _ in set(enr_rows))
    ok = 0
    for a, r in got.items():
        good = all(abs(est - exact) <= max(0.05 * exact, 2)
                   for est, exact in ((r["est_track_count"], tracks[a]), (r["est_playlist_count"], plays[a])))
        ok += good
        assert r["est_playlist_count"] >= 0
    assert ok >= 0.95 * len(got)
