"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each
character; a Viterbi pass keeps the best score up to there and how many tokens
it took.  On equal scores the piece that starts first wins, as in the
sentencepiece library.  Scores are summed in double precision per segment, so
long texts do not suffer from the library's single-precision running sum.
"""

from __future__ import annotations

from functools import lru_cache, partial
from math import inf

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from quarry.llm.batches import Memo, map_texts
from quarry.llm.pieces import segments, ship

#: What an unknown character costs beyond the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens with the pieces and scores of a SentencePiece file, read as unigram scores."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(len(self.library))
        self.byte_fallback = any(self.library.is_byte(i) for i in every)
        plain = {self.library.id_to_piece(i): self.library.get_score(i) for i in every
                 if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.unknown = min(plain.values()) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in plain.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.find = segments(plain).findall
        self.memo = Memo(self._count)

    def _count(self, text: str) -> int:
        """Tokens on the best path through one segment."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.matches.iter(text):
            ending[end].append(piece)
        best, count, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ending):
            top, tokens, odd = -inf, 0, False
            for length, score in pieces:  # longest first, so on equal scores the first start stays
                total = best[end + 1 - length] + score
                if total > top:
                    top, tokens = total, count[end + 1 - length] + 1
            if not pieces or pieces[-1][0] > 1:
                total = best[end] + self.unknown
                if total > top:
                    cost = len(text[end].encode()) if self.byte_fallback else int(not unknown[end])
                    top, tokens, odd = total, count[end] + cost, True
            best.append(top)
            count.append(tokens)
            unknown.append(odd)
        return count[-1]

    def count(self, text: str) -> int:
        return sum(map(self.memo.__getitem__, self.find(self.library.normalize(text)))) if text else 0


@lru_cache(maxsize=2)
def counter(name: str) -> UnigramCounter:
    return UnigramCounter(SparkFiles.get(name))


def _counting(name: str):
    tokens = counter(name)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
            "n_tokens": pa.array([tokens.count(text or "") for text in texts], pa.int64())})

    return step


def unigram_token_counts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_chars, n_tokens) of every row of ``docs`` (doc_id, text).

    Null and empty texts have no tokens; repeated rows keep their rows; other
    columns are ignored.  An unknown character counts as its UTF-8 bytes where the
    vocabulary has byte pieces, else a run of them counts as one token.
    """
    return map_texts(docs.select("doc_id", "text"), None, "doc_id long, n_chars long, n_tokens long",
                     prepare=partial(_counting, ship(docs, model)))
