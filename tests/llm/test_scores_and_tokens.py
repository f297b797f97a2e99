"""Tokens against the public tokenizer libraries, packing by round trip, scores on held-out rows."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from obsframe.llm import bpe, language, packing, quality, toxicity
from obsframe.llm.token_counts import TokenTotals, deleted, inserted, revised, token_counts
from tests.llm.conftest import prose

ODD = ["", "   ", "a  b", "\n\n word \t x ", "it's  'll", "\x00a b", "\xa0x\x85y", "İΣ ΑΣ é", "aaaa" * 300, "x<|endoftext|>y", "ab. c!! 12"]


def _random_texts(letters: str) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choice(letters) for _ in range(50)) for _ in range(500)]


def test_byte_level_ids_equal_the_library():
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, bpe.load_ranks().splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + _random_texts(" \n\tab'sthe.,é1")
    codec = bpe.ByteBpe(ranks)
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == library.encode_ordinary(text) and codec.decode(ids) == text.encode()


def test_word_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library, texts = Tokenizer.from_file(path), ODD + _random_texts(" \n\tab'sth.,é1É-İΣ")
    with open(path, encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in own.encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoded_texts_decode_to_themselves(odd_docs, odd_texts):
    got = {r.doc_id: bytes(r.bytes) for r in bpe.decoded(bpe.encoded(odd_docs)).collect()}
    assert {i: got[i] for i in odd_texts} == {i: (t or "").encode() for i, t in odd_texts.items()}


def test_round_trip_digests(odd_docs, odd_texts):
    """Digests of the library's ids and of the text's own bytes."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, bpe.load_ranks().splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.round_trip(odd_docs).collect()}
    for i, text in odd_texts.items():
        ids = library.encode_ordinary(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_packing_keeps_every_token_once(odd_docs, odd_texts):
    rows = packing.pack_documents(odd_docs, with_ids=True).toPandas()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for doc, pieces in rows.sort_values("start").dropna(subset="doc_id").groupby("doc_id"):
        ids = [i for piece in pieces["ids"] for i in piece]
        assert ids == [*library.encode(odd_texts[int(doc)] or "", add_special_tokens=False).ids, packing.END]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        filled = pieces["length"].sum()
        assert filled <= packing.SEQUENCE and filled & (filled - 1) == 0
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]


def test_quality_measurements_and_policies(odd_docs, odd_texts):
    ledger = quality.rule_ledger(odd_docs)
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in odd_texts.items():
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)] if i != 13 else []
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].word_chars == sum(len(w.decode()) for w in words)
    assert {r.doc_id for r in quality.passing(odd_docs).collect()} >= {1, 5, 6, 13, 17}
    assert quality.passing(odd_docs).columns == odd_docs.columns
    only = {r.rule: r.only_by_rule for r in quality.ablation(ledger, "base-1").collect()}
    mask = quality.policy_mask("base-1")
    assert only["few_words"] == sum(r.failures & mask == 1 for r in got.values())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; toxic ones hold an invented insult."""
    rows = []
    for i in range(600):
        text = prose(i, 60) if i % 2 else prose(i, 60).translate(str.maketrans("abcdefghij", "éèàùôzyxqk"))
        toxic = i % 5 == 0
        rows.append((i, text + " grumblewort you grumblewort" * toxic, "aa" if i % 2 else "bb", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_on_held_out_rows(labelled, odd_docs, no_docs):
    model = language.learn(labelled)
    rows = language.predicted(labelled, model).join(labelled.where(language.held_out()), "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    got = {r.doc_id: r for r in language.predicted(odd_docs, model).collect()}
    assert [got[i].lang_pred for i in (7, 8, 9)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.predicted(odd_docs, language.learn(no_docs)).collect()} == {"und"}


def test_toxicity_on_held_out_rows(labelled, odd_docs, no_docs):
    model = toxicity.learn(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    rows = toxicity.scored(labelled, model).join(labelled.where(language.held_out()), "doc_id").collect()
    assert all(r.predicted == r.toxic for r in rows)
    assert all(0 <= r.score < 0.7 for r in toxicity.scored(odd_docs, model).collect())
    none = toxicity.learn(no_docs, labelled.select("doc_id", "toxic"))
    assert toxicity.scored(odd_docs, none).count() == odd_docs.count()


def test_nearest_examples_equal_plain_cosines():
    """Every word of 500 made-up texts counts, as in a plain cosine over dictionaries."""
    draw = random.Random(3)
    vocabulary = [(w, 1 / rank) for rank, w in enumerate(prose(8, 900).split(), 1)]
    texts = [" ".join(draw.choices(*zip(*vocabulary), k=draw.randint(1, 120))) for _ in range(500)]
    hashes, first = toxicity._words(pa.array(texts))
    counted = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    index = toxicity.Index([(i, int(i % 7 == 0), *words) for i, words in enumerate(counted)])
    plain = [dict(zip(words.tolist(), weights)) for words, weights in index.vectors(pa.array(texts))]
    assert [len(v) for v in plain] == [len(set(t.split())) for t in texts]
    for vector, (words, weights) in zip(plain[:60], index.vectors(pa.array(texts[:60]))):
        places, near = index.nearest(words, weights)
        every = [sum(w * other.get(word, 0) for word, w in vector.items()) for other in plain]
        best = sorted(every, reverse=True)[:toxicity.NEIGHBOURS]
        assert np.allclose(near, [c for c in best if c > 0], atol=1e-5)
        assert np.allclose(near, [every[i] for i in index.docs[places]], atol=1e-5)


def test_token_totals_follow_changes(spark, odd_docs, scratch_dir):
    store = TokenTotals(spark, f"{scratch_dir}/totals")
    counts = token_counts(odd_docs)
    assert store.commit(0, inserted(counts)) and not store.commit(0, inserted(counts))
    before, after = counts.where("doc_id = 1"), token_counts(odd_docs.where("doc_id = 1").selectExpr(
        "doc_id", "'two words' AS text", "lang", "source"))
    store.commit(1, revised(before, after))
    store.commit(2, deleted(counts.where("doc_id = 13")))
    expected = counts.where("doc_id IS NULL OR doc_id NOT IN (1, 13)").unionByName(after).groupBy("source", "lang").sum("tokens")
    assert ({(r.source, r.lang): r.tokens for r in store.totals().collect()}
            == {(r.source, r.lang): r["sum(tokens)"] for r in expected.collect()})
