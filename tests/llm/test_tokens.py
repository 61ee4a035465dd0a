"""Token operators against the libraries whose vocabularies they use."""

from __future__ import annotations

import os
import sys
from math import inf

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
import texts as T

from quarry.llm import pieces, token_counts, token_files
from quarry.llm.batches import Memo

ODD = ["  two  spaces ", "▁▁ border ▁x", "ﬁne ① ＡＢ", "​­", "naïve café", "áë", "🙂🙂 ok", "<s> </s> <unk>",
       "<|endoftext|>", "don't we'll I'M", "12345 6,7", "\r\n\r\n  x\ty ", "क्षत्रिय नमस्ते", "ab" * 3000, "0x1F_foo(bar);"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = T.rows(7) + [(10_000 + i, text, 1, "en") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, T.SCHEMA).repartition(4)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.encode_decode(docs, _file("piece_bpe_32k.model")).collect():
        want = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert (r.ids, r.decoded) == (want, library.decode(want)), repr(texts[r.doc_id][:80])
        assert r.agrees


def _best_count(text, scores, unknown, longest):
    best, count = [0.0], [0]
    for end in range(1, len(text) + 1):
        top = (-inf, 0)
        for start in range(max(0, end - longest), end):
            if text[start:end] in scores and best[start] + scores[text[start:end]] > top[0]:
                top = best[start] + scores[text[start:end]], count[start] + 1
        if text[end - 1] not in scores and best[end - 1] + unknown > top[0]:
            top = best[end - 1] + unknown, count[end - 1] + len(text[end - 1].encode())
        best.append(top[0])
        count.append(top[1])
    return count[-1]


def test_unigram_counts_equal_a_plain_search(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    scores = {library.id_to_piece(i): library.get_score(i) for i in range(len(library))
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
    unknown, longest = min(scores.values()) - token_counts.UNKNOWN_PENALTY, max(map(len, scores))
    texts = {r.doc_id: r.text or "" for r in docs.collect() if len(r.text or "") < 3000}
    got = {r.doc_id: r.n_tokens for r in
           token_counts.unigram_token_counts(docs, _file("piece_bpe_32k.model")).collect()}
    for doc_id, text in texts.items():
        assert got[doc_id] == _best_count(library.normalize(text) if text else "", scores, unknown, longest), text[:80]


def test_token_files_round_trip(spark, docs, scratch):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    token_files.write_token_files(docs, _file("byte_bpe_50k.json"), f"{scratch}/ids")
    start = 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want), repr(texts[r.doc_id][:80])
        start += len(want)


def test_checksums_follow_the_ids(spark):
    import zlib
    rows = spark.createDataFrame([(1, 0, 2, [5, 2]), (2, 2, 1, [2])], "doc_id long, start long, n_tokens long, ids array<int>")
    assert [r.ids_crc32 for r in token_files.token_checksums(rows).orderBy("doc_id").collect()] == \
        [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ([5, 2], [2])]


def test_frequent_keys_are_computed_once_among_many_rare_ones():
    computed = []
    memo = Memo(lambda key: computed.append(key) or str(key), limit=100)
    for rare in range(1000):
        assert memo["frequent"] == "frequent" and memo[rare] == str(rare)
        assert len(memo) + len(memo.older) <= 100
    assert computed.count("frequent") == 1
