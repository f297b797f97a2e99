"""Official spellings and gap filling on made-up rows."""

from __future__ import annotations

import re

import pytest

from obsframe.operators import repair
from obsframe.plans.repair import repair_reading_texts


def test_spellings(spark):
    official = spark.createDataFrame([("Oslo",), ("Oslo",), ("São  Tomé",), ("Ab",), ("AB",), (None,)], "City string")
    texts = {"oslo ": "Oslo", " OSLO　": "Oslo", "são tomé": "São  Tomé", "sao tome": "sao tome", "ab": "ab", "AB": "AB", "Os lo": "Os lo",
             "": "", "Oslo": "Oslo"}
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)] + [(None, "x")], "city string, datetime string")
    once = repair.restore_spelling(rows, "city", repair.spellings(official, "City"))
    assert {r.datetime: r.city for r in once.collect()} == {str(i): t for i, t in enumerate(texts.values())} | {"x": None}
    assert sorted(map(str, repair.restore_spelling(once, "city", repair.spellings(official, "City")).collect())) == sorted(map(str, once.collect()))


def test_repaired_files_keep_their_rows(spark, sf_odd):
    repaired = repair_reading_texts(spark, sf_odd)
    counts = {r.source: r["count"] for r in repaired.groupBy("source").count().collect()}
    assert counts == {t: spark.read.parquet(f"{sf_odd}/{t}.parquet").count() for t in counts} and len(counts) == 4


@pytest.mark.parametrize("stretch", [3, 1024])
def test_gaps_of_any_length(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rows = [("a", 10, 1.0, None), ("a", 13, None, 5.0), ("a", 14, None, 7.0), ("a", 30, 21.0, None), ("b", -5, None, 2.0)]
    got = repair.fill_hours(spark.createDataFrame(rows, "city string, hour long, x double, y double"), ["x", "y"])
    found = {(r.city, r.hour): (r.x, r.y, r.x_filled, r.y_filled) for r in got.collect()}
    assert sorted(found) == [("a", h) for h in range(10, 31)] + [("b", -5)]
    assert all(found["a", h][0] == pytest.approx(h - 9.0) and found["a", h][2] == (h not in (10, 30)) for h in range(10, 31))
    assert [found["a", h][1] for h in (12, 13, 14, 15)] == [None, 5.0, 7.0, None] and found["b", -5] == (None, 2.0, False, False)


def test_values_of_one_hour_count_as_their_mean(spark):
    rows = [("a", 1, 1.0), ("a", 1, 3.0), ("a", 1, None), ("a", 3, 6.0), ("a", 9, None), (None, 2, 5.0)]
    got = repair.fill_hours(spark.createDataFrame(rows, "city string, hour long, x double"), ["x"]).collect()
    assert sorted((r.city, r.hour, r.x, r.x_filled) for r in got) == [("a", 1, 2.0, False), ("a", 2, 4.0, True), ("a", 3, 6.0, False)]


def test_hours_without_a_key_or_number_are_left_out(spark):
    rows = [(None, 2, 5.0), ("a", None, 5.0), ("a", 4, 1.0), ("a", 4, 1.0), ("", 4, 2.0)]
    df = spark.createDataFrame(rows, "city string, hour long, x double")
    assert sorted((r.city, r.hour, r.x, r.x_filled) for r in repair.fill_hours(df, ["x"]).collect()) == [("", 4, 2.0, False), ("a", 4, 1.0, False)]
    assert repair.fill_hours(df.limit(0), ["x"]).isEmpty()


def test_hours_are_sorted_once(spark):
    """Also where the ends of the stretches are too many to broadcast; the other three sorts find and join those."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.createDataFrame([("a", 1, 1.0, None)], "city string, hour long, x double, y double")
        plan = repair.fill_hours(df, ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sorts = re.findall(r" Sort \[([^\]]*)\]", plan)
    assert len(sorts) == 4 and sum("hour" in keys for keys in sorts) == 1
