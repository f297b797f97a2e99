"""The pipeline's stages on small rows: what each takes away, and that all columns stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsframe.sources.scratch import materialize
from tests.llm.conftest import prose


def test_stages_take_effect(spark, odd_docs):
    docs, left = odd_docs.withColumns({"n_words": F.lit(7), "n_spans": F.lit("x"), "meta.url": F.lit("u"), "tags": F.create_map(F.lit("a"), F.lit(1))}), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns
        assert {(r.n_words, r.n_spans, r["meta.url"], r.tags["a"]) for r in docs.collect()} == {(7, "x", "u", 1)}
        left.append({r.doc_id for r in docs.collect()})
    assert {1, 17} <= left[0] and not {2, 7, 8, 9, 10} & left[0]
    assert 17 in left[1] and 1 not in left[1]
    assert {3, 4} <= left[2] and 17 not in left[2]
    assert left[3] == left[2]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(left[3])


def test_an_empty_table_runs_through(spark, no_docs):
    docs = no_docs.drop("keep_id", "spread")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    assert docs.count() == 0


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    """Made-up rows: a file delivered twice, ids used for several texts, and rows without an id."""
    first, second, third, fourth = (prose(seed, 80) for seed in (31, 32, 33, 34))
    rows = [(1, first, "a"), (1, first, "a"), (1, first.upper(), "b"), (2, second, "a"), (2, second, "a"), (2, first, "a"),
            (None, second, "a"), (None, third, "a"), (None, third, "a"), (2, fourth, "a"), (2, fourth + " end", "a"),
            (None, third + " end", "a"), (3, "", "a"), (3, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    exact = materialize(corpus_pipeline.without_copies(spark, docs, ""))
    assert sorted((r.doc_id or 0, r.text or "") for r in exact.collect()) == sorted([
        (2, first), (2, second), (0, third), (2, fourth), (2, fourth + " end"), (0, third + " end"), (3, "")])
    near = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()[:80]) for r in near) == sorted([
        (1, first[:80]), (2, second[:80]), (0, third[:80]), (2, fourth[:80]), (3, "")])


def test_a_stopped_run_goes_on(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.drop("copied").write.parquet(str(tmp_path / "documents.parquet"))
    ran = []

    def stage(name, breaks=False):
        def run(spark, docs, sf_dir):
            ran.append(name)
            if breaks:
                raise RuntimeError("stopped")
            return docs
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two words"), stage("three", breaks=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two words"), stage("three")])
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).count() == odd_docs.count()
    assert ran == ["one", "two words", "three", "three"]
