"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from obsframe.llm import collocations

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    for lang, count in counts.items():
        often = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        inner = {phrase[i:i + n] for phrase, a in often.items() for n in range(2, len(phrase)) for i in range(len(phrase) - n + 1)
                 if 100 * a >= 100 * count[phrase[i:i + n]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in inner:
                score, cut = min((1000 * a * words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter() -> list[tuple[str | None, str | None]]:
    """Made-up texts of few words, so that phrases recur, some only in a few documents."""
    draw = random.Random(8)
    words = ["Red", "green", "blue", "é", "日本", "sun", "moon", "x.y", "a\tb", "end.", "half,", "way\n", "sun moon rise", "rare bird sings loud today"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choice(words) for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    return [*rows, ("en", None), ("en", ""), ("xx", "only once"), ("en", "late words come here " * 40), ("en", "z" * 3000 + " end " * 30)]


@pytest.mark.parametrize("sample", [0.125, 0.0])
def test_equals_a_plain_count(spark, chatter, monkeypatch, sample):
    """Also without a sample, where every phrase is found by going beyond the border."""
    monkeypatch.setattr(collocations, "SAMPLE", sample)
    docs = spark.createDataFrame(chatter, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, top=50).collect())
    assert got == plain(chatter, 12, 50) and len(got) > 50


def test_rare_phrases_of_frequent_words_are_not_spelled_out():
    """There are far more of them than of frequent ones, so only short hashes of them may go between tasks."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts = pa.array([" ".join(draw.choices(words, k=500)) for _ in range(20)])
    proposed = np.zeros(collocations.BITS // 8, np.uint8)
    places = collocations._places(collocations.joined(collocations.Words(pa.array(words)).hashes, 1))
    np.bitwise_or.at(proposed, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
    part = pa.RecordBatch.from_pydict({"text": texts, "lang": pa.array(["en"] * 20)})
    counted = [phrase for rows in collocations.phrase_counts(part, proposed) for phrase in rows["phrase"].to_pylist()]
    assert sorted(counted) == sorted(["", *words])
    assert sum(map(len, collocations.border_phrases(texts, proposed, None))) == 20 * 499


def test_odd_rows(odd_docs, no_docs):
    assert [r.phrase for r in collocations.collocations(odd_docs, least=30).where("lang = 'und'").collect()] == ["same line"]
    assert collocations.collocations(no_docs).count() == 0
