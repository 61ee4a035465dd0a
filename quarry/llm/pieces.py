"""Encode and decode whole texts with merge-type (BPE) SentencePiece vocabularies.

A text is normalised as its model asks, cut where no piece can reach across, and
every distinct segment is encoded once per worker: its characters start as
symbols, an agenda holds the adjacent pairs that form a piece, and the pair with
the best score (leftmost on ties) is joined until none is left.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from quarry.llm.batches import Memo, map_texts

SPACE = "▁"


def ship(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor and return its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


def segments(pieces) -> re.Pattern:
    """Pattern of the segments that can be encoded apart, as the vocabulary allows.

    No piece may reach from a character to a word border after it, so a border
    starts a segment; where no piece joins Latin letters with anything else but the
    borders before them, such letters are segments of their own.  Vocabularies whose
    pieces cross borders are encoded text by text.
    """
    inner = [piece.lstrip(SPACE) for piece in pieces]
    if any(SPACE in piece for piece in inner):
        return re.compile(r"[\s\S]+")
    mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]")
    if any(map(mixed.search, inner)):
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    return re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{SPACE}{LATIN}]+)|{SPACE}+")


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(len(self.library))
        names = [self.library.id_to_piece(i) for i in every]
        self.special = {i for i in every if self.library.is_control(i)}
        self.bytes = {int(names[i][3:5], 16): i for i in every if self.library.is_byte(i)}
        plain = [i for i in every if i not in self.special and not self.library.is_byte(i)
                 and not self.library.is_unknown(i)]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: self.library.get_score(i) for i in plain}
        self.surface = [names[i].encode() for i in every]
        for i in self.special:
            self.surface[i] = b""
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.surface[self.library.unk_id()] = " ⁇ ".encode()
        self.find = segments(self.ids).findall
        self.memo = Memo(self._segment)

    def _segment(self, text: str) -> bytes:
        """Little-endian ids of one segment."""
        symbols: list[str | None] = list(text)
        size, scores = len(symbols), self.scores
        agenda = [(-scores[pair], at, at + 1, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if pair in scores]
        if agenda:
            heapq.heapify(agenda)
            before, after = list(range(-1, size - 1)), list(range(1, size + 1))
            while agenda:
                _, left, right, joined = heapq.heappop(agenda)
                if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                    continue  # one of the two has been joined with another since
                symbols[left], symbols[right] = joined, None
                following = after[left] = after[right]
                if following < size:
                    before[following] = left
                    pair = joined + symbols[following]
                    if pair in scores:
                        heapq.heappush(agenda, (-scores[pair], left, following, pair))
                previous = before[left]
                if previous >= 0:
                    pair = symbols[previous] + joined
                    if pair in scores:
                        heapq.heappush(agenda, (-scores[pair], previous, left, pair))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif self.bytes:
                ids += [self.bytes[value] for value in symbol.encode()]
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return array("I", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, with the begin and end ids."""
        inner = b"".join(map(self.memo.__getitem__, self.find(self.library.normalize(text)))) if text else b""
        return np.concatenate(([self.library.bos_id()], np.frombuffer(inner, "<u4"),
                               [self.library.eos_id()])).astype("<u4")

    def decode(self, ids) -> str:
        """The text of a run of ids; the border that encoding puts in front is dropped."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(name))


def _encoder(name: str):
    pieces = codec(name)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids, agrees = [], []
        for text in texts:
            mine = pieces.encode(text)
            told = np.array(pieces.library.encode(text, add_bos=True, add_eos=True), "<u4")
            agrees.append(np.array_equal(mine, told))
            ids.append(told)
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "ids": pa.array([x.view("<i4") for x in ids], pa.list_(pa.int32())),
            "decoded": pa.array([pieces.decode(x.tolist()) for x in ids], pa.string()),
            "agrees": pa.array(agrees, pa.bool_())})

    return step


def encode_decode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded, agrees) of every row of ``docs`` (doc_id, text).

    ``model`` is a SentencePiece file of the BPE type.  A null text counts as
    empty and has the begin and end ids only; repeated ids keep their rows; other
    columns are ignored.  Every text is also encoded by the sentencepiece library:
    ``agrees`` says whether both gave the same ids, and where they did not, the
    library's are returned.
    """
    return map_texts(docs.select("doc_id", "text"), None,
                     "doc_id long, ids array<int>, decoded string, agrees boolean",
                     prepare=partial(_encoder, ship(docs, model)))


def _digest(batches):
    for batch in batches:
        rows = batch.column("ids")
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(x) for x in rows], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x.values.to_numpy().tobytes()).hexdigest() for x in rows]),
            "decoded_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest()
                                        for x in batch.column("decoded").to_pylist()]),
            "agrees": batch.column("agrees")})


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the rows of :func:`encode_decode`."""
    return encoded.mapInArrow(_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
                                       "agrees boolean")
