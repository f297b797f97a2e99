"""Duplicate detection against brute force over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from obsframe.llm import blocks
from obsframe.llm.components import components
from obsframe.llm.exact_dedup import exact_duplicates, packed, quotient_filters, repeated_fingerprints, unpacked
from obsframe.llm.near_duplicates import near_duplicates
from obsframe.llm.repeated_text import without_repeats

import numpy as np
import pytest


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(odd_docs, odd_texts):
    got = {r.doc_id: r for r in exact_duplicates(odd_docs).collect()}
    assert len(got) == len(odd_texts) + 1
    for i, text in odd_texts.items():
        same = [j for j, other in odd_texts.items() if _lower(other) == _lower(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(_lower(text)).hexdigest()
    assert got[None].kept


def test_quotient_filters_count_like_a_plain_count(spark):
    draw = random.Random(4)
    values = [draw.randrange(1 << 48) for _ in range(20_000)]
    values += draw.choices(values[:50], k=5_000) + [0] * 3 + [(1 << 48) - 1] * 2
    draw.shuffle(values)
    filters = quotient_filters(spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5)).cache()
    got = {r.fingerprint: r.copies for r in repeated_fingerprints(filters).collect()}
    assert got == {v: n for v, n in Counter(values).items() if n > 1}
    assert repeated_fingerprints(quotient_filters(spark.createDataFrame([], "fingerprint long"))).count() == 0


def test_a_quotient_filter_is_smaller_than_its_fingerprints():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 36, 5_000))
    counts = np.where(np.arange(len(values)) % 100, 1, 7)
    filled = packed(values, counts)
    assert sum(len(filled[c]) for c in ("quotients", "remainders", "repeated")) < 4 * len(values)
    again = unpacked(**filled)
    assert (again[0] == values).all() and (again[1] == counts).all()


def _shingles(text: str | None) -> set:
    words = [w for w in re.split(rb"[\x20\x09-\x0d]+", _lower(text)) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates(odd_docs, odd_texts):
    got = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    sets = {i: _shingles(t) for i, t in odd_texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
    assert {i: (got[i].n_shingles, got[i].component_id) for i in sets} == {i: (len(sets[i]), least[i]) for i in sets}


def test_components_follow_chains(spark):
    links = [(g, n) for g in range(40) for n in (g, g + 1)] + [(99, 70), (99, 80)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "group long, node long")).collect()}
    assert got == {n: 0 for n in range(41)} | {70: 70, 80: 70}


def test_repeated_strings(odd_docs, odd_texts):
    got = {r.doc_id: r for r in without_repeats(odd_docs).collect()}
    seen: dict[bytes, int] = {}
    for i in sorted(odd_texts):
        data = (odd_texts[i] or "").encode()
        removed = set()
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                removed.update(range(at, at + 50))
        assert bytes(got[i].kept_bytes) == bytes(b for at, b in enumerate(data) if at not in removed), i
        assert got[i].n_spans == len([at for at in removed if at - 1 not in removed])
        assert got[i].source == "src"


def test_long_runs_ask_once(spark, monkeypatch):
    sent, per_bucket = [], blocks.per_bucket
    monkeypatch.setattr(blocks, "per_bucket", lambda rows, *rest: sent.append(rows) or per_bucket(rows, *rest))
    docs = spark.createDataFrame([(i, " " * 3000 + "-=" * 500) for i in range(60)], "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: bytes(r.kept_bytes) for r in without_repeats(docs).collect()}
    assert len(kept.pop(0)) == 4000 and set(kept.values()) == {b""}
    # Four bytes for each phrase that meets others of its trigger.
    assert sent[0].selectExpr("sum(octet_length(trigger))").first()[0] < 4 * 300
