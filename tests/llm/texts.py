"""Invented texts for the tests of the text operators: families of near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, key long, lang string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abdeiklmnorstuvé") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(" ".join(words(rng, rng.randint(6, 14))).capitalize() + "." for _ in range(n))


def rows(seed: int = 1) -> list[tuple]:
    """Documents with copies, near copies and a shared passage; also null, blank, tiny, repetitive and long ones."""
    rng = random.Random(seed)
    passage = sentences(rng, 8)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "a b c d e", "x " * 400, "\x85\xa0é", "tail\n", "東京 大阪 ok",
                               "\n".join(["same line here"] * 9), " ".join(words(rng, 6000))]
    for _ in range(12):
        base = words(rng, rng.randint(20, 160))
        for edits in (0, 0, 1, 3, 8, 20):
            copy = list(base)
            for _ in range(edits if edits < len(copy) // 4 else 0):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    for _ in range(8):
        texts.append(f"{' '.join(words(rng, 30))} {passage} {sentences(rng, 6)}")
    texts += [sentences(rng, 12) for _ in range(8)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3 + 1, texts[at], 7, "en") for i, at in enumerate(order)]
