"""Quality rules learned from labelled documents, as ordered threshold conjunctions.

Statistics of every text are gathered in one pass.  Sequential covering learns
rules for poor documents from a labelled sample: a rule grows condition by
condition on two thirds of the rows, is pruned on the rest, and must be right
there; the rows that it covers are set aside and the next rule is learned.  The
result is a list of readable conditions that Spark evaluates as one CASE
expression, first match first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.batches import map_texts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STATISTICS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Shares and means that the rules may test; each is null-free, with 0 for texts without words.
MEASURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
#: Labelled rows that a list is learned from; they are chosen by a hash of their id.
TRAINING_ROWS = 100_000


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=running[1:])
    return np.diff(running[offsets])


def _keyed(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return W.mix(hashes + (texts.astype(np.uint64) + np.uint64(1)) * W.BASE)


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = W.column_bytes(batch.column("text"))
    size = len(offsets) - 1
    starts, ends, first = W.word_spans(raw, offsets)
    n_words = np.diff(first)
    ink = ~W.BLANK[raw]

    breaks = np.unique(np.concatenate((np.flatnonzero(raw == 10), offsets[1:] - 1))) if len(raw) else np.zeros(0, int)
    breaks = breaks[breaks >= 0]
    stops = np.where(raw[breaks] == 10, breaks, breaks + 1) if len(raw) else breaks
    begins = np.concatenate(([0], breaks[:-1] + 1)) if len(breaks) else breaks
    inked = np.concatenate(([0], np.cumsum(ink)))
    full = inked[stops] > inked[begins]
    begins, stops = begins[full], stops[full]
    of_line = np.searchsorted(offsets, begins, "right") - 1
    lines = _keyed(W.span_hashes(raw, begins, stops, lower=False), of_line)
    _, kept = np.unique(lines, return_index=True)
    n_dup = np.bincount(of_line, minlength=size) - np.bincount(of_line[kept], minlength=size)

    of_word = np.repeat(np.arange(size), n_words)
    hashes = W.span_hashes(raw, starts, ends, lower=False)
    repeated = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) > 2:
        inside = np.flatnonzero(of_word[2:] == of_word[:-2])
        triples = _keyed((hashes[inside] * W.BASE + hashes[inside + 1]) * W.BASE + hashes[inside + 2], of_word[inside])
        _, which, count = np.unique(triples, return_inverse=True, return_counts=True)
        again = inside[count[which] > 1]
        np.add.at(repeated, again, 1)
        np.add.at(repeated, np.minimum(again + 3, len(hashes)), -1)
    covered = np.cumsum(repeated)[:-1] > 0
    return pa.record_batch({
        "doc_id": batch.column("doc_id"),
        "n_words": pa.array(n_words),
        "word_chars": pa.array(_totals(ink & ((raw & 0xC0) != 0x80), offsets)),
        "n_symbols": pa.array(_totals(SYMBOLS[raw], offsets)),
        "n_dup_lines": pa.array(n_dup),
        "n_repeat_words": pa.array(np.bincount(of_word[covered], minlength=size))})


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, repeated-line and repeated-phrase counts of every row of ``docs`` (doc_id, text).

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` counts the words inside three-word runs that the text has
    twice or more.  Null and empty texts have zeros; repeated rows keep their rows.
    """
    return map_texts(docs.select("doc_id", "text"), _statistics, STATISTICS)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.measure]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure]).cast("double")
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(size, bool)


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, limit: int) -> Rule:
    """Add the condition with the highest information gain until the rule covers poor rows only."""
    rule: Rule = ()
    live = np.ones(len(poor), bool)
    while len(rule) < limit and poor[live].any() and not poor[live].all():
        now = np.log2(poor[live].mean())
        best, found = 1e-9, None
        for measure, column in values.items():
            for threshold in np.unique(np.quantile(column[live], np.linspace(0, 1, 65))):
                for above in (True, False):
                    held = live & (column > threshold if above else column <= threshold)
                    hits = np.count_nonzero(poor & held)
                    if hits and (gain := hits * (np.log2(hits / np.count_nonzero(held)) - now)) > best:
                        best, found = gain, Condition(measure, above, float(threshold))
        if found is None:
            break
        rule += (found,)
        live &= found.holds(values)
    return rule


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, in_growth: np.ndarray,
                precision: float = 0.9, least: int = 5, conditions: int = 4) -> list[Rule]:
    """Rules for ``poor`` rows by sequential covering; each has ``precision`` on at least ``least`` pruning rows."""
    rules: list[Rule] = []
    open_rows = np.ones(len(poor), bool)
    while (grown := open_rows & in_growth).any():
        rule = _grow({k: v[grown] for k, v in rows.items()}, poor[grown], conditions)
        held_back = open_rows & ~in_growth
        values, truth = {k: v[held_back] for k, v in rows.items()}, poor[held_back]

        def worth(length: int) -> float:
            covered = _covers(rule[:length], values, len(truth))
            return (2 * np.count_nonzero(truth[covered]) - np.count_nonzero(covered)) / max(1, np.count_nonzero(covered))

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]
        covered = _covers(rule, values, len(truth))
        if np.count_nonzero(covered) < least or truth[covered].mean() < precision:
            break
        rules.append(rule)
        open_rows &= ~_covers(rule, rows, len(poor))
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from the labelled rows of ``statistics``; ``labels`` has doc_id and quality (0 is poor).

    Null labels are left out, and no labelled row gives no rule.  At most
    ``training_rows`` rows reach the driver.
    """
    named = (statistics.join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")),
                             "doc_id")
             .select("doc_id", "quality", *(F.expr(v).cast("double").alias(f"_{k}") for k, v in MEASURES.items()))
             .orderBy(F.xxhash64("doc_id"), *(f"_{k}" for k in MEASURES)).limit(training_rows).toPandas())
    if named.empty:
        return []
    rows = {k: named[f"_{k}"].to_numpy() for k in MEASURES}
    return learn_rules(rows, named["quality"].to_numpy() == 0, np.arange(len(named)) % 3 > 0)


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that a row of statistics meets, from 1; 0 if none does."""
    decision = F.lit(0)
    for number in range(len(rules), 0, -1):
        met = F.lit(True)
        for condition in rules[number - 1]:
            met = met & condition.column()
        decision = F.when(met, F.lit(number)).otherwise(decision)
    return decision


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, rule and kept to each row of ``statistics``.

    The base test fails texts under 50 words and texts of which over half the words
    are in repeated three-word runs; rules judge the others.
    """
    return (statistics.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
