"""Benchmark search and quality statistics against brute force; learned operators by held-out accuracy."""

from __future__ import annotations

import collections
import os
import random
import re
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import texts as T

import corpus_pipeline
from quarry.llm import contamination, language, quality_rules, toxicity
from quarry.llm.corpus import language_predictions, table, toxicity_scores


def _words(text):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def _shingles(text, width=5):
    found = _words(text)
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()


def test_contaminated_pairs_match_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(T.words(rng, n))) for i, n in enumerate((3, 6, 2, 12, 40, 90, 300))] + [(90, None), (91, "")]
    docs = [(1, None, 0, "en"), (2, "", 0, "en"), (3, items[0][1], 0, "en")]
    for at, (_, text) in enumerate(items[:7]):
        whole = text.split()
        for share in (1.0, 0.9, 0.7, 0.4):
            part = whole[:max(1, int(len(whole) * share))]
            docs.append((len(docs) + 1, " ".join([*T.words(rng, 200), *part, *T.words(rng, 200)]).upper(), 0, "en"))
    docs = [(i, text.replace("É", "é") if text else text, *rest) for i, text, *rest in docs]
    docs.append((500, f"The answer: {items[0][1]} of course", 0, "en"))
    width = {i: min(5, len(_words(item))) for i, item in items}
    asked = {i: _shingles(item, width[i]) for i, item in items}
    want = {(i, d) for i in asked for d, text, *_ in docs
            if asked[i] and len(asked[i] & _shingles(text, width[i])) >= 0.75 * len(asked[i])}
    assert (0, 500) in want
    frame, bench = spark.createDataFrame(docs, T.SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for limit in (100, 10_000):  # several passes over the documents, and one
        found = contamination.contaminated(frame, bench, shingles_per_pass=limit).collect()
        assert {(r.item_id, r.doc_id) for r in found} == want and len(found) == len(want)
    clean = contamination.without_contamination(frame, bench)
    assert sorted(r.doc_id for r in clean.collect()) == sorted({r[0] for r in docs} - {d for _, d in want})
    assert contamination.contaminated(frame, bench.limit(0)).count() == 0


def _statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = list(zip(found, found[1:], found[2:]))
    count = collections.Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_statistics_match_brute_force(spark):
    rows = T.rows(9) + [(9_001, "# a | b\n# a | b\n\n a b a b a b <x>", 1, "en")]
    got = quality_rules.text_statistics(spark.createDataFrame(rows, T.SCHEMA).repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _statistics(text) for i, text, *_ in rows}


def test_rules_find_a_planted_conjunction_and_spark_applies_them(spark):
    rng = np.random.default_rng(1)
    rows = {"n_words": rng.integers(50, 500, 3000).astype(float), "symbols_per_word": rng.random(3000)}
    poor = (rows["n_words"] <= 200) & (rows["symbols_per_word"] > 0.6)
    rules = quality_rules.learn_rules(rows, poor, np.arange(3000) % 3 > 0)
    hit = np.logical_or.reduce([quality_rules._covers(rule, rows, 3000) for rule in rules])
    assert (hit == poor).mean() > 0.97
    frame = spark.createDataFrame([(i, int(n), 5 * int(n), round(s * int(n)), 0, 0) for i, (n, s) in
                                   enumerate(zip(rows["n_words"][:300], rows["symbols_per_word"][:300]))],
                                  quality_rules.STATISTICS)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(frame, rules).collect()}
    assert np.mean([kept[i] != hit[i] for i in range(300)]) > 0.97


def test_without_labels_only_the_base_test_rejects(spark):
    statistics = quality_rules.text_statistics(spark.createDataFrame([(1, "a " * 80), (2, "short")], "doc_id long, text string"))
    rules = quality_rules.fit_rules(statistics, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert rules == [] and not any(r.kept for r in quality_rules.apply_rules(statistics, rules).collect())


def test_toxicity_ranks_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity_scores(spark, folder).where("held_out").join(
        table(spark, folder, "labels").where("toxic is not null"), "doc_id").toPandas()
    place, toxic = scored["score"].rank(), scored["toxic"] == 1
    area = (place[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.9 and scored["score"].between(0, 1).all()


def test_no_toxic_example_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert all(r.score <= 0.5 for r in toxicity.toxicity_scores(docs, model).collect())


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language_predictions(spark, folder).where("held_out").join(
        table(spark, folder, "documents").where("lang is not null").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.9


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "fr"), (4, "12 !?", None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    for profiles in (language.fit_profiles(docs), language.fit_profiles(docs.limit(0))):
        got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, profiles).collect()}
        assert got[3] == got[4] == got[5] == "und"


@pytest.mark.parametrize("size", ["sf0.001"])
def test_pipeline_runs_every_stage(spark, data_root, size):
    out = corpus_pipeline.run(spark, f"{data_root}/{size}")
    assert 0 < out.count() <= table(spark, f"{data_root}/{size}", "documents").count()
    assert out.where("not agrees or agrees is null").count() == 0
