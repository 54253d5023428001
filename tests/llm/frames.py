"""Small documents made up for the tests: copies, edited copies, and rows with nulls or odd texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, text_key string"


def sentence(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words)]


def edited(words: list[str], *places: int) -> list[str]:
    return [f"new{n}" if n in places else word for n, word in enumerate(words)]


def documents(spark, empty: bool = False):
    """Documents with every odd case, and extra columns whose names the operators use themselves."""
    base, other, shared = sentence(1, 120), sentence(2, 90), sentence(3, 60)
    texts = [
        (1, " ".join(base)),
        (2, " ".join(base).upper()),
        (3, " ".join(edited(base, 50))),
        (4, " ".join(edited(base, 50, 90))),
        (5, " ".join(other)),
        (6, " ".join([*sentence(4, 40), *shared, *sentence(5, 30)])),
        (7, " ".join([*sentence(6, 35), *shared, *sentence(7, 45)])),
        (8, None),
        (9, ""),
        (10, " \n\t "),
        (11, "word"),
        (12, "Word"),
        (None, "a row without an id"),
        (13, "é😀 \x00 ▁ <|endoftext|>\r\n\r\n  12"),
        (13, "é😀 \x00 ▁ <|endoftext|>\r\n\r\n  12"),
        (13, "the same id with another text"),
        (14, "x" * 50_000),
        (15, " ".join(sentence(8, 9_000))),
    ]
    rows = [(doc_id, text, "en", None, len(text or ""), "clash", "clash") for doc_id, text in texts]
    return spark.createDataFrame([] if empty else rows, SCHEMA)
