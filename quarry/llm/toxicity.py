"""Toxicity scores from confirmed toxic examples and unlabelled texts.

Positive-unlabelled learning: toxic examples are confirmed, the other texts are
a mixture of both classes.  The risk of calling clean texts toxic is the risk on
the mixture less the toxic share of it; where that estimate drops below zero it
is overfitting, and the step is reversed (the non-negative correction).  The
model is linear in the logarithm of how often a text has each of some thousand
words and word beginnings, chosen by how much more often toxic texts have them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.batches import map_texts, remainder
from quarry.session import cut_lineage

#: Bytes of a word's beginning that are features of their own beside the whole word.
BEGINNINGS = (4, 6, 8)
#: Rows that a model is fitted on, chosen by a hash of their id.
TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 12_000
MOST_FEATURES = 4_096
#: Toxic texts are rare; they count for this share of the risk, so that the model does not pass them over.
TOXIC_WEIGHT = 0.3


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and feature hash of every word and word beginning; words of each text."""
    raw, offsets = W.column_bytes(batch.column("text"))
    starts, ends, first = W.word_spans(raw, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    of, found = [texts], [W.span_hashes(raw, starts, ends)]
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        of.append(texts[longer])
        found.append(W.span_hashes(raw, starts[longer], starts[longer] + length) ^ np.uint64(length))
    return np.concatenate(of), np.concatenate(found), np.diff(first)


def _frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How many toxic and unlabelled texts of a batch have each feature."""
    texts, features, _ = _features(batch)
    order = np.lexsort((texts, features))
    texts, features = texts[order], features[order]
    once = np.ones(len(texts), bool)
    once[1:] = (features[1:] != features[:-1]) | (texts[1:] != texts[:-1])
    texts, features = texts[once], features[once]
    toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[texts]
    begins = np.flatnonzero(np.concatenate(([True], features[1:] != features[:-1]))) if len(features) else texts
    hits = np.add.reduceat(toxic, begins) if len(begins) else toxic
    return pa.record_batch({"feature": pa.array(features[begins].view(np.int64)), "n_toxic": pa.array(hits),
                            "n_other": pa.array(np.diff(np.append(begins, len(features))) - hits)})


def _counts(known: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature number and count of the known features in a batch; words of each text."""
    texts, features, n_words = _features(batch)
    likely = np.zeros(1 << 18, bool)
    likely[known & np.uint64(len(likely) - 1)] = True
    maybe = np.flatnonzero(likely[features & np.uint64(len(likely) - 1)])
    texts, features = texts[maybe], features[maybe]
    at = np.minimum(np.searchsorted(known, features), max(len(known) - 1, 0))
    same = known[at] == features if len(known) else np.zeros(0, bool)
    keys, count = np.unique(texts[same] * len(known) + at[same], return_counts=True)
    return keys // max(len(known), 1), keys % max(len(known), 1), count, n_words


@dataclass(frozen=True)
class ToxicityModel:
    """``features`` are sorted hashes; ``weights`` has one for each, then those of the text length and the constant."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        texts, numbers, count, n_words = _counts(self.features, batch)
        total = np.bincount(texts, np.log1p(count) * self.weights[numbers], len(n_words)).astype(float)
        total += self.weights[-2] * np.log1p(n_words) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_weights(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, prior: float,
                weight: float = TOXIC_WEIGHT, steps: int = 600, rate: float = 0.05, decay: float = 2e-4) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled logistic risk of a sparse linear model.

    ``prior`` is the toxic share of the mixture; ``weight`` is how much of the risk the toxic class counts for.
    """
    size = int(columns.max()) + 1
    weights, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    missed = np.where(toxic, weight / max(toxic.sum(), 1), 0)
    clean = (np.where(toxic, -prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
             * (1 - weight) / max(1 - prior, 1e-6))
    for step in range(1, steps + 1):
        total = np.bincount(rows, values * weights[columns], len(toxic))
        called = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        clean_risk = clean @ np.logaddexp(0, total)
        slope = missed * (called - 1) + clean * called if clean_risk >= 0 else -clean * called
        gradient = np.bincount(columns, values * slope[rows], size) + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _sample_counts(known: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, numbers, count, n_words = _counts(known, batch)
    cuts = np.searchsorted(texts, np.arange(len(n_words) + 1)).astype(np.int32)
    return pa.record_batch({
        "toxic": batch.column("toxic"), "n_words": pa.array(n_words),
        "numbers": pa.ListArray.from_arrays(pa.array(cuts), pa.array(numbers, pa.int64())),
        "counts": pa.ListArray.from_arrays(pa.array(cuts), pa.array(count, pa.int64()))})


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
                 unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit a model on bounded samples of confirmed toxic rows and of all rows.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 is confirmed; null
    and 0 are not used as examples).  The unlabelled sample is drawn from all rows, confirmed
    ones too, so that it has the same share of toxic texts as they: that of the labelled rows.  Without a toxic example every text scores 0.5 at most.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known, hits = marked.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    total = docs.count()
    if not hits or not total:
        return ToxicityModel(np.zeros(0, np.uint64), np.array([0.0, -5.0]))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    confirmed = marked.where("toxic = 1").select("doc_id", F.lit(True).alias("confirmed"))
    # The ids first: they are few, so that no text needs to be shuffled to them.
    ids = cut_lineage(docs.select("doc_id", draw.alias("draw")).join(confirmed, "doc_id", "left")
                      .select("doc_id", F.explode(F.array_compact(F.array(
                          F.when(F.col("confirmed") & (F.col("draw") < toxic_rows / hits), True),
                          F.when(F.col("draw") < unlabelled_rows / total, False)))).alias("toxic")).distinct())
    chosen = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic"))
    n_toxic, n_other = chosen.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    rare = max(3, n_toxic // 500)
    gap = F.col("n_toxic") / max(n_toxic, 1) - F.col("n_other") / max(n_other, 1)
    noise = F.sqrt((F.col("n_toxic") + F.col("n_other")) / (n_toxic + n_other))
    best = (map_texts(chosen, _frequencies, "feature long, n_toxic long, n_other long")
            .groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
            .where((F.col("n_toxic") >= rare) & (gap > 0)).orderBy((gap / noise).desc(), "feature")
            .limit(MOST_FEATURES).toPandas())
    features = np.sort(best["feature"].to_numpy(np.int64).view(np.uint64))
    rows = map_texts(chosen, partial(_sample_counts, features),
                     "toxic boolean, n_words long, numbers array<long>, counts array<long>").toPandas()
    size, n = len(features), len(rows)
    which = np.repeat(np.arange(n), rows["numbers"].map(len))
    numbers = np.concatenate([*rows["numbers"], []]).astype(np.int64)
    values = np.log1p(np.concatenate([*rows["counts"], []]).astype(float))
    weights = fit_weights(
        np.concatenate((which, np.arange(n), np.arange(n))),
        np.concatenate((numbers, np.full(n, size), np.full(n, size + 1))),
        np.concatenate((values, np.log1p(rows["n_words"].to_numpy(float)), np.ones(n))),
        rows["toxic"].to_numpy(bool), hits / known)
    return ToxicityModel(features, weights)


def _scores(model: ToxicityModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(batch), pa.float64())})


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts get the score of a text without features."""
    return map_texts(docs.select("doc_id", "text"), partial(_scores, model), "doc_id long, score double")


def held_out(column: str = "doc_id"):
    """True for the third of the ids that no toxicity model is fitted on."""
    return remainder(column, 3) == 1
