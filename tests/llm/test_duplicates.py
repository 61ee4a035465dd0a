"""Similarity join, repeated bytes, repeated passages and components against brute force."""

from __future__ import annotations

import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import texts as T

from quarry.llm import keyed, passages, repeated_bytes, similarity_join
from quarry.llm import words as W
from quarry.llm.components import components


def _shingles(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def _least_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_groups_match_brute_force(spark, scratch, seed):
    rows = T.rows(seed)
    sets = {row[0]: _shingles(row[1]) for row in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _least_reachable(sets, linked)
    docs = spark.createDataFrame(rows, T.SCHEMA).repartition(5)
    got = similarity_join.similar_groups(docs, f"{scratch}/a").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    kept = similarity_join.one_of_each_group(docs, f"{scratch}/b")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_similar_texts_with_one_long_template_all_meet(spark, scratch):
    rng = random.Random(11)
    template, rows = T.words(rng, 172), []
    for i in range(250):
        own = T.words(rng, 32)
        rows.append((i, " ".join([*template, *own])))
        rows.append((1000 + i, " ".join([*template, *own[:4], *T.words(rng, 28)])))
    sets = {row[0]: _shingles(row[1]) for row in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(linked) == 250
    want = _least_reachable(sets, linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = similarity_join.similar_groups(docs, f"{scratch}/a").collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_repeated_rows_and_missing_ids(spark, scratch):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None), (9, text)], "doc_id long, text string")
    got = similarity_join.similar_groups(docs, f"{scratch}/a").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5), (9, 5)]


def test_rows_that_share_an_id_but_not_the_text(spark, scratch):
    rng = random.Random(8)
    first, second = T.words(rng, 80), T.words(rng, 80)
    docs = spark.createDataFrame([(1, " ".join(first)), (1, " ".join(second)), (2, " ".join([*first, "more"])),
                                  (3, " ".join(T.words(rng, 80)))], "doc_id long, text string")
    got = similarity_join.similar_groups(docs, f"{scratch}/a").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def _without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        own = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = [False] * (len(raw) + 1)
        for i, window in enumerate(own):
            if window in seen:
                gone[i:i + 50] = [True] * 50
        seen.update(own)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(raw)))
        out[doc_id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = T.rows(seed)
    got = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, T.SCHEMA).repartition(6))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == _without_repeats(rows)


def test_repeated_bytes_of_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(9)
    first, second = (" ".join(T.words(rng, 30)) for _ in range(2))
    large = 1 << 60
    docs = spark.createDataFrame([(-4, first), (large, first), (large, first), (large, second), (large + 1, second),
                                  (None, first), (None, None)], "doc_id long, text string")
    got = repeated_bytes.without_repeated_bytes(docs).collect()
    a, b = len(first.encode()), len(second.encode())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == sorted(
        [(-4, a, 0), (large, a, a), (large, a, a), (large, b, 0), (large + 1, b, b), (0, a, 0), (0, 0, 0)])


def test_different_bytes_stay_when_half_of_their_hashes_agree(spark):
    # Made up for the test: the low halves of the two texts' hashes are equal, and so is the sample in them.
    rows = [(1, "the same line ends here for all of dmwzjccmvzfuowr"), (2, "the same line ends here for all of dpnhvyufjvowcng")]
    got = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept).decode()) for r in got} == {i: (0, text) for i, text in rows}


def test_shared_passages_stay_in_the_first_document_only(spark, scratch):
    rng = random.Random(5)
    passage = T.sentences(rng, 8)
    clean = [(100 + i, T.sentences(rng, 15) + " Licensed under the usual terms of this site.") for i in range(6)]
    mixed = [(i, f"{' '.join(T.words(rng, 12))} {passage} {T.sentences(rng, 5)}") for i in (3, 1, 2)]
    docs = spark.createDataFrame([*clean, *mixed, (None, passage), (50, None), (51, "")], "doc_id long, text string")
    found = passages.repeated_passages(docs, f"{scratch}/a").collect()
    assert {r.doc_id for r in found} == {2, 3}
    texts = dict(mixed)
    for r in found:
        assert texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode() in passage
    after = {r.doc_id: r.text for r in passages.without_repeated_passages(docs, f"{scratch}/b").collect()}
    assert len(after) == docs.count() and all(after[i] == text for i, text in clean)
    assert after[1] == texts[1] and after[50] is None and after[51] == ""
    assert all(passage[len(passage) // 2:] not in after[i] for i in (2, 3))


def test_passages_of_any_form_are_found(spark, scratch):
    rng = random.Random(21)
    forms = [" ".join(T.words(rng, 60)), "\n".join(" ".join(T.words(rng, 3)) for _ in range(20)),
             " ".join(f"{w}." for w in T.words(rng, 60)), " ".join(["again"] * 60), T.sentences(rng, 7)]
    rows = []
    for i, passage in enumerate(forms):
        rows += [(10 * i + k, f"{' '.join(T.words(rng, 41 + k))} {passage} {' '.join(T.words(rng, 37 - k))}") for k in range(4)]
    rows += [(1000 + i, " ".join(T.words(rng, 90))) for i in range(10)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                       f"{scratch}/a").collect()
    assert {r.doc_id for r in found} == {10 * i + k for i in range(len(forms)) for k in (1, 2, 3)}


def _linked(sets, key):
    size = np.array([len(x) for x in sets], np.int32)
    codes = np.concatenate([np.array(sorted(x), np.uint32).view(np.int32) for x in sets])
    return [tuple(link) for link in passages._alike(np.array(key, np.uint64), size, codes, passages.SIMILARITY).T.tolist()]


def test_edited_pieces_meet_in_a_crowd_that_shares_a_phrase():
    rng = random.Random(22)
    phrase, texts = T.words(rng, 6), []
    for _ in range(300):
        own = T.words(rng, 24)
        texts += [" ".join([*phrase, *own]), " ".join([*phrase, *own[:-1], "edited"])]
    # One piece for each text, so that only the comparison is tested.
    sets = [set((W.text_shingles(pa.array([text]))[0] >> np.uint64(32)).tolist()) for text in texts]
    near = {(min(a, b), max(a, b)) for a, b in _linked(sets, [1] * len(sets))}
    assert near == {(a, a + 1) for a in range(0, len(texts), 2)}


def test_links_of_alike_pieces_grow_with_the_pieces_and_join_all_of_them():
    rng = random.Random(23)
    for _ in range(20):
        bases = [rng.sample(range(60), rng.randrange(3, 25)) for _ in range(8)]
        sets = [{*rng.choice(bases), *rng.sample(range(100, 9000), rng.randrange(4))} for _ in range(150)]
        key = [rng.randrange(3) for _ in sets]
        alike = [(a, b) for a in range(len(sets)) for b in range(a) if key[a] == key[b] and
                 100 * len(sets[a] & sets[b]) >= passages.SIMILARITY * len(sets[a] | sets[b])]
        links = _linked(sets, key)
        assert {(max(link), min(link)) for link in links} <= set(alike)
        assert _least_reachable(range(len(sets)), links) == _least_reachable(range(len(sets)), alike)
    family = [{*range(20), 1000 + i} for i in range(2000)]
    assert len(_linked(family, [1] * len(family))) < 3 * len(family)


def test_more_text_is_dealt_to_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BYTES_PER_BUCKET", 100)
    docs = spark.createDataFrame([(i, "é" * 500) for i in range(40)] + [(None, None)], "doc_id long, text string")
    assert keyed.buckets_for(docs) == 400
    assert keyed.buckets_for(docs.limit(0)) == keyed.bucket_count(spark)


def _room(batch: pa.RecordBatch) -> int:
    """Bytes of a batch's values when compressed as shuffles are."""
    return sum(len(pa.compress(buffer, "lz4_raw", asbytes=True)) for column in batch.columns[1:]
               for buffer in (column.flatten() if pa.types.is_list(column.type) else column).buffers()[1:] if buffer)


def _words_of(ids):
    words = np.random.default_rng(5).integers(0, 50_000, (len(ids), 150)).astype(str)
    return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "text": pa.array([" ".join(row) for row in words])})


def test_runs_travel_with_little_more_than_their_hashes():
    dealt = repeated_bytes._deal_runs(16, _words_of(range(10, 9010, 9)))
    assert _room(dealt) < 14 * len(dealt.column("run").flatten())


def test_pieces_travel_with_little_more_than_their_hashes():
    dealt = passages._deal_bands(4, 16, _words_of(range(10, 9010, 9)))
    entries, codes = (len(dealt.column(name).flatten()) for name in ("paragraph", "codes"))
    assert _room(dealt) < 15 * entries + 4 * codes


def test_dealt_entries_come_back_as_they_were():
    rng = np.random.default_rng(3)
    by, owner = rng.integers(0, 1 << 62, 500).astype(np.uint64), rng.integers(-9, 1 << 40, 500)
    small = rng.integers(-300, 300, 500)
    dealt = pa.Table.from_batches([keyed.deal({"by": by}, by, 7, small={"small": small}, owner=owner)] * 2)
    got = zip(dealt.column("by").combine_chunks().flatten().to_pylist(),
              keyed._from_planes(dealt.column("small"), False).tolist(),
              keyed._from_planes(dealt.column("owner"), True).tolist())
    assert sorted(got) == sorted(2 * list(zip(by.tolist(), small.tolist(), owner.tolist())))


def test_components_match_brute_force(spark):
    rng = random.Random(6)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    want = _least_reachable({x for link in links for x in link}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: low for node, low in want.items() if node != low}


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], T.SCHEMA)
    assert similarity_join.similar_groups(docs, f"{scratch}/a").count() == 0
    assert repeated_bytes.without_repeated_bytes(docs).count() == 0
    assert passages.repeated_passages(docs, f"{scratch}/c").count() == 0
