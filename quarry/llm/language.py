"""Language identification by the rank order of character n-grams.

A profile lists a language's most frequent n-grams of one to three letters, with
word borders as letters.  A text's own most frequent n-grams are compared with
each profile: every n-gram counts how far its rank is out of place, or the whole
profile length where the profile lacks it; the nearest language is predicted.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts, remainder

PROFILE_LENGTH = 300
#: Labelled texts of each language that profiles are counted over, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 3_000
UNDETERMINED = "und"
SCHEMA = "doc_id long, lang_pred string, score double"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Marks the code points that are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters of a text, as integers; borders are 0 and never stand alone."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes[~letters()[codes]] = 0
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    return np.concatenate((codes[codes > 0], pairs, triples[codes[1:-1] > 0]))


def most_frequent(grams: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent values, in order; the smaller value first on ties."""
    values, count = np.unique(grams, return_counts=True)
    return values[np.argsort(-count, kind="stable")[:length]]


def _language_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    by_language: dict[str, list[np.ndarray]] = {}
    for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
        by_language.setdefault(lang, []).append(ngrams(text or ""))
    langs, grams, counts = [], [], []
    for lang, found in by_language.items():
        values, count = np.unique(np.concatenate(found), return_counts=True)
        langs += [lang] * len(values)
        grams.append(values)
        counts.append(count)
    return pa.record_batch({"lang": pa.array(langs, pa.string()), "gram": pa.array(np.concatenate(grams), pa.int64()),
                            "n": pa.array(np.concatenate(counts), pa.int64())})


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the place of n-gram ``grams[i]`` in language j, or the profile length."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and by which share it is nearer than the next one."""
        own = ngrams(text) if text else np.zeros(0, np.int64)
        if not len(own) or not own.max() or not self.languages:
            return UNDETERMINED, 0.0
        own = most_frequent(own, self.length)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.length)
        missing = places == self.length
        distance = np.where(missing, self.length, np.abs(places - np.arange(len(own))[:, None])).sum(0)
        best = int(distance.argmin())
        others = np.delete(distance, best)
        return self.languages[best], float(1 - distance[best] / max(others.min(), 1)) if len(others) else 1.0


def fit_profiles(docs: DataFrame, length: int = PROFILE_LENGTH,
                 texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Profiles of each non-null ``lang`` of ``docs`` (doc_id, text, lang).

    About ``texts_per_language`` texts of each are counted, or all of them if there are fewer.
    """
    named = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = named.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row a language, so that no text is shuffled by its language.
    chosen = named.join(F.broadcast(share), "lang").where(draw < F.col("share"))
    ranked = (map_texts(chosen.select("text", "lang"), _language_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
              .where(F.col("place") < length).toPandas())
    languages = tuple(sorted(ranked["lang"].unique()))
    grams = np.unique(ranked["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), length)
    ranks[np.searchsorted(grams, ranked["gram"]), np.searchsorted(languages, ranked["lang"])] = ranked["place"]
    return LanguageProfiles(languages, grams, ranks, length)


def _predict(profiles: LanguageProfiles, batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [profiles.predict(text) for text in batch.column("text").to_pylist()]
    return pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([x for x, _ in found], pa.string()),
                            "score": pa.array([x for _, x in found], pa.float64())})


def predict_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; texts without a letter, and null texts, are ``und`` with score 0."""
    return map_texts(docs.select("doc_id", "text"), partial(_predict, profiles), SCHEMA)


def held_out(column: str = "doc_id"):
    """True for the quarter of the ids that no profile is counted over."""
    return remainder(column, 4) == 2
