"""Exact copies, ranked search and hard negatives against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import sys
import tracemalloc

sys.path.insert(0, os.path.dirname(__file__))
import numpy as np
import texts as T

from quarry.llm import exact_copies, hard_negatives, ranked_search


def _clean(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark):
    rows = T.rows(3)
    rows += [(1000 + i, "a  b\tc" if i % 2 else "a b c", 7, "en") for i in range(60)]
    groups = collections.defaultdict(list)
    for row in rows:
        groups[_clean(row[1])].append(row[0])
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(rows, T.SCHEMA).repartition(37)
    got = exact_copies.exact_copies(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_exact_copies_without_ids_and_without_rows(spark):
    schema = "doc_id long, text string, size string"
    docs = spark.createDataFrame([(None, "a", ""), (4, "a", ""), (4, "a", ""), (None, "b", ""), (None, "b", "")], schema)
    got = exact_copies.exact_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 4, 3, False), (4, 4, 3, False), (4, 4, 3, True)]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(rows, items, top):
    docs = [(i, len(w), collections.Counter(w)) for i, w in ((r[0], _terms(r[1])) for r in rows) if w]
    total, length = len(docs), sum(n for _, n, _ in docs)
    holders = collections.Counter(word for *_, bag in docs for word in bag)
    for item_id, text in items:
        scored = []
        for doc_id, n, bag in docs:
            m = 50 + (50 * n * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[w] + 1)))
                        * ((10 ** 9 * bag[w]) // (1000 * bag[w] + 20 * m)) for w in set(_terms(text)) if w in bag)
            if score > 0:
                scored.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1))


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    rows = T.rows(4)
    rows += [(2000 + i, "Rare WORD, rare word" if i % 3 else "word rare; word rare!", 7, "en") for i in range(90)]
    items = [(i, " ".join(rng.sample(_terms(rng.choice(rows)[1]) or ["none"], 1) + _terms(rng.choice(rows)[1])[:9]))
             for i in range(12)] + [(50, None), (51, "?!"), (52, "rare word"), (53, "nowhere-found")]
    docs, wanted = spark.createDataFrame(rows, T.SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(_ranking(rows, items, 20))
    assert sorted(map(tuple, ranked_search.ranked_search(docs.repartition(5), wanted, 20).collect())) == want
    monkeypatch.setattr(ranked_search, "WORDS_PER_PASS", 30)
    assert sorted(map(tuple, ranked_search.ranked_search(docs, wanted, 20).collect())) == want
    assert ranked_search.ranked_search(docs.limit(0), wanted).count() == 0
    assert ranked_search.ranked_search(docs, wanted.limit(0)).count() == 0


def test_terms_of_a_long_text_do_not_break_at_blocks(monkeypatch):
    import numpy as np
    import pyarrow as pa
    column = pa.array(["ab cd-EF " * 40, None, "", "é1 " + "x" * 90 + " y"])
    whole = list(ranked_search.term_hashes(column))
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 16)
    parts = list(ranked_search.term_hashes(column))
    assert len(parts) > len(whole) == 1
    for k in (0, 1):
        assert np.array_equal(np.concatenate([p[k] for p in parts]), whole[0][k])


def _negatives(rows):
    for a, label, anchor in rows:
        if a % 5:
            continue
        order = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, other, v in rows)
        for top, p, _ in [r for r in order if r[2] == label and r[1] != a][:5]:
            fits = [(s, i) for s, i, other in order if other != label and -80 * top <= -100 * s <= -100 * top][:5]
            yield from ((a, p, rank, i, -top, -s) for rank, (s, i) in enumerate(fits, 1))


def test_hard_negatives_match_brute_force(spark, scratch, monkeypatch):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 3, [0.5] * 6) for i in range(60)] + [(500, 1, [2.0]), (505, 2, [])]
    odd = [(600, None, [1.0] * 6), (605, 1, None), (610, 1, [float("nan")] * 6), (615, 1, [float("inf")] * 6),
           (620, 1, [None, 1.0])]
    schema = "vec_id long, label int, embedding array<double>"
    vectors = spark.createDataFrame(rows + odd, schema).repartition(3)
    want = sorted(_negatives([(i, label, [math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, label, v in rows]))
    assert len(want) > 500
    got = hard_negatives.hard_negatives(vectors, "vec_id % 5 = 0", f"{scratch}/a")
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 40)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 30)
    got = hard_negatives.hard_negatives(vectors, "vec_id % 5 = 0", f"{scratch}/b")
    assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.hard_negatives(vectors.limit(0), "true", f"{scratch}/c").count() == 0


def test_far_subtrees_are_not_read():
    import numpy as np
    rng = np.random.default_rng(2)
    rows = np.floor(np.concatenate([rng.normal(c, 2, (60, 4)) for c in np.eye(4)[[0, 1, 2, 3]] * 900]))
    tree = hard_negatives.SplitTree(rows)
    tree.widen(rows, tree.leaves(rows))
    near = (rows @ rows[0]).astype(float)
    alive = tree.reachable(rows[:1], np.array([near.max() * 0.9]), np.array([near.max()]))[0]
    used = np.unique(tree.leaves(rows))
    assert set(tree.leaves(rows[near >= near.max() * 0.9])) <= set(np.flatnonzero(alive))
    assert alive[used].sum() < len(used) / 2


def test_many_queries_are_pruned_in_bounded_memory():
    rng = np.random.default_rng(3)
    n, rows = 12_000, 4_096
    sample = rng.integers(-200, 200, (rows, 8)).astype(float), np.arange(rows), rng.integers(0, 10, rows)
    anchors = {"anchor_id": np.arange(n), "label": rng.integers(0, 10, n),
               "vector": rng.integers(-200, 200, (n, 8)).astype(float)}
    search = hard_negatives.Search(anchors, np.full(n, np.iinfo(np.int64).min + 1), np.full(n, np.iinfo(np.int64).max),
                                   same=True, k=5)
    some = search.best(*sample, slice(11_990, n))
    tracemalloc.start()
    search.prune(hard_negatives.SplitTree(sample[0]), sample)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
    fifth = [sorted(some[2][some[0] == q])[0] for q in range(11_990, n)]
    assert search.least[11_990:].tolist() == fifth
