"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from obsframe.llm import search
from tests.llm.conftest import prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], top: int) -> list[tuple]:
    terms = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    terms = [(i, count) for i, count in terms if count]
    held, words = Counter(term for _, count in terms for term in count), sum(count.total() for _, count in terms)
    out = []
    for item, text in items:
        asked = TERM.findall((text or "").translate(LOWER))
        weight = {t: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * held[t] + 1))) for t in asked}
        scored = []
        for i, count in terms:
            relative = 75 + 25 * count.total() * len(terms) // words
            score = sum(weight[t] * (10 ** 9 * count[t] // (1000 * count[t] + 12 * relative)) for t in asked if count[t])
            scored += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark, monkeypatch):
    """Made-up texts with equal ones among them, and several turns of items."""
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 7)
    draw = random.Random(2)
    words = [prose(seed, 1) for seed in range(400)] + ["É", "é", "日本", "a1", "A-b_c"]
    docs = [(i, " ".join(draw.choice(words[:draw.choice([20, 400, 405])]) for _ in range(draw.choice([0, 3, 30, 900])))) for i in range(700)]
    docs += [(700 + i, docs[i][1]) for i in range(100)] + [(900, None), (901, "...")]
    items = [(i, " ".join(draw.choice(words) for _ in range(12))) for i in range(18)] + [(18, None), (19, "nowhereword"), (20, docs[5][1] * 2)]
    index = search.indexed(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    got = search.search(index, spark.createDataFrame(items, "item_id long, text string"), top=15)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, items, 15)


def test_blocks_stay_small(spark):
    """Tasks hold blocks whole, so their size must not follow that of a partition."""
    words = prose(9, 5000).split()
    docs = [(i, " ".join(random.Random(i).choices(words, k=400))) for i in range(2000)]
    index = search.indexed(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    assert index.selectExpr("max(octet_length(bitmaps) + octet_length(terms) + octet_length(counts))").first()[0] < 5 << 19


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    items = spark.createDataFrame([(1, odd_texts[5]), (2, "a row without an id")], "item_id long, text string")
    got = search.search(search.indexed(odd_docs), items).collect()
    assert min((r.rank, r.item_id, r.doc_id) for r in got) == (1, 1, 5) and None not in {r.doc_id for r in got}
    assert search.search(search.indexed(no_docs), items).count() == 0
    assert search.search(search.indexed(odd_docs), items.where("false")).count() == 0
