"""Small rows for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, spread int, copied boolean"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and empty, blank, short, long and non-Latin texts."""
    base, shared = prose(1, 200), prose(2, 60)
    words = base.split()
    return {
        1: base, 2: base.upper(), 3: " ".join(words[:195] + ["changed", "at", "the", "end"]), 4: " ".join(words[:100]),
        5: prose(3, 50) + " " + shared + " " + prose(4, 50), 6: prose(5, 30) + "\n" + shared + "\n" + prose(6, 30),
        7: None, 8: "", 9: " \n\t ", 10: "one two", 11: "One  two", 12: "a b c d e", 13: prose(7, 30_000),
        14: "Ein Wörtchen, 日本語 テキスト 😀 " * 9, 15: "x" * 5000, 16: "same line\n" * 40, 17: base, 18: "é" * 49 + "z" + "é" * 49,
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with a null id and extra columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "src", len(t or ""), "x", 1, True) for i, t in odd_texts.items()]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
