"""Edge cases of the operators, on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from obsframe.functions.timestamps import parse_reading_time, period_start
from obsframe.operators import conditions as cond
from obsframe.operators.cleaning import clean_observations, rejected_rows
from obsframe.operators.joins import combine_side_by_side
from obsframe.operators.quality import repeated_keys
from obsframe.operators.shape import normalize_names, unpivot_wide
from obsframe.operators.stats import merged_stats, period_stats, reading_sums
from obsframe.operators.temporal import filter_time_of_day, to_local_time

T = dt.datetime


def test_parse_reading_time_rejects_every_malformed_form(spark):
    texts = ["2017-03-01 10:00:00", "nope", "2017", "2017-02-30 00:00:00", "2016-13-01 05:00:00",
             "2016/05/04 10:00:00", "2016-05-04T10:00:00", "24:00:00", "2017-01-01 24:00:00",
             "2017-01-01 23:59:60", " 2017-03-01 10:00:00", "2017-03-01 10:00:00 ", "", "NULL", None,
             "2016-02-29 23:59:59", "2017-3-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "datetime string")
    got = dict(df.select("datetime", parse_reading_time("datetime").alias("ts")).collect())
    assert got["2017-03-01 10:00:00"] == T(2017, 3, 1, 10)
    assert got["2016-02-29 23:59:59"] == T(2016, 2, 29, 23, 59, 59)
    valid = {k for k, v in got.items() if v is not None}
    assert valid == {"2017-03-01 10:00:00", "2016-02-29 23:59:59"}


def test_clean_drops_bad_times_and_nulls_nan(spark):
    rows = [("nope", "A", 1.0), ("2017", "A", 2.0), ("2017-02-30 00:00:00", "A", 3.0),
            ("2017-01-01 00:00:00", "A", float("nan")), ("2017-01-01 01:00:00", "A", 1.5),
            ("2017-01-01 02:00:00", "A", None), (None, "A", 4.0)]
    df = spark.createDataFrame(rows, "datetime string, city string, temperature double")
    clean = clean_observations(df, ["temperature"]).orderBy("datetime").collect()
    assert [(r.datetime, r.temperature) for r in clean] == [
        (T(2017, 1, 1, 0), None), (T(2017, 1, 1, 1), 1.5), (T(2017, 1, 1, 2), None)]
    assert rejected_rows(df).count() + len(clean) == df.count()


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [("2017-03-12 02:30:00", "A", "America/New_York"), ("2017-03-12 07:00:00", "A", "America/New_York")]
    df = spark.createDataFrame(rows, "datetime string, city string, timezone string")
    prev = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            parsed = df.withColumn("datetime", parse_reading_time("datetime"))
            local = to_local_time(parsed)
            out.append(local.select("datetime", "local_datetime", period_start("datetime", "hour").alias("h"),
                                    period_start("datetime", "day").alias("d")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert out[0] == out[1] == out[2]
    assert out[0][0].datetime == T(2017, 3, 12, 2, 30)


@pytest.mark.parametrize("zone,utc,local", [
    ("America/New_York", T(2017, 3, 12, 6), T(2017, 3, 12, 1)),
    ("America/New_York", T(2017, 3, 12, 7), T(2017, 3, 12, 3)),
    ("America/New_York", T(2017, 11, 5, 5), T(2017, 11, 5, 1)),
    ("America/New_York", T(2017, 11, 5, 6), T(2017, 11, 5, 1)),
    ("Asia/Jerusalem", T(2016, 12, 31, 23), T(2017, 1, 1, 1)),
    ("Asia/Kathmandu", T(2017, 6, 1, 0), T(2017, 6, 1, 5, 45)),
    ("America/Phoenix", T(2017, 7, 1, 19), T(2017, 7, 1, 12)),
    (None, T(2017, 7, 1, 19), None),
])
def test_local_time_follows_zone_rules(spark, zone, utc, local):
    df = spark.createDataFrame([(utc, zone)], "datetime timestamp_ntz, timezone string")
    assert to_local_time(df).first().local_datetime == local


def test_clock_window_includes_both_ends(spark):
    times = [T(2017, 1, 1, 11, 59, 59), T(2017, 1, 1, 12), T(2017, 1, 1, 15), T(2017, 1, 1, 15, 0, 1), None]
    df = spark.createDataFrame([(t,) for t in times], "local_datetime timestamp_ntz")
    kept = [r[0] for r in filter_time_of_day(df).collect()]
    assert sorted(kept) == [T(2017, 1, 1, 12), T(2017, 1, 1, 15)]


def test_hour_buckets_do_not_collapse_to_days(spark):
    df = spark.createDataFrame([(T(2017, 1, 1, 10, 20),), (T(2017, 1, 1, 11, 5),)], "datetime timestamp_ntz")
    hours = {r[0] for r in df.select(period_start("datetime", "hour")).collect()}
    assert hours == {T(2017, 1, 1, 10), T(2017, 1, 1, 11)}
    with pytest.raises(ValueError):
        period_start("datetime", "week")


def test_classify_is_exact(spark):
    vocab = spark.createDataFrame([("rain and snow", "wintry_weather"), ("sky is clear", "clear_weather"),
                                   ("light intensity drizzle rain", "drizzle_weather")], "description string, category string")
    df = spark.createDataFrame([("rain and snow",), ("Sky Is Clear",), ("sky is clear ",), (None,),
                                ("light intensity drizzle rain",)], "weather_description string")
    got = {r[0]: r[1] for r in cond.classify_condition(df, vocab).collect()}
    assert got == {"rain and snow": "wintry_weather", "Sky Is Clear": None, "sky is clear ": None, None: None,
                   "light intensity drizzle rain": "drizzle_weather"}
    only = cond.filter_category(df, vocab, "wintry_weather").collect()
    assert [r[0] for r in only] == ["rain and snow"]


def test_filter_description_compares_the_text(spark):
    df = spark.createDataFrame([("mist",), ("fog",), ("Mist",)], "weather_description string")
    assert [r[0] for r in cond.filter_description(df, "mist").collect()] == ["mist"]


def _day(spark, clear, other, null):
    rows = [("2017-03-01", "A", "sky is clear")] * clear + [("2017-03-01", "A", "fog")] * other \
        + [("2017-03-01", "A", None)] * null
    return spark.createDataFrame(rows, "date string, city string, weather_description string") \
        .withColumn("date", F.to_date("date"))


@pytest.mark.parametrize("clear,other,null,flag", [(12, 12, 0, False), (1, 0, 23, True), (0, 0, 24, False),
                                                   (13, 11, 0, True)])
def test_clear_day_rule(spark, clear, other, null, flag):
    row = cond.clear_day_flags(_day(spark, clear, other, null)).first()
    assert (row.clear_weather_hours, row.not_clear_weather_hours, row.is_clear_day) == (clear, other, flag)


def _month_with_clear_days(month: int, clear_days: int, city: str = "A", year: int = 2017):
    return [(dt.date(year, month, d), city, "sky is clear" if d <= clear_days else "fog") for d in range(1, 29)]


def test_clear_months_threshold_is_at_least(spark):
    rows = _month_with_clear_days(3, 14) + _month_with_clear_days(4, 15) + _month_with_clear_days(5, 16)
    df = spark.createDataFrame(rows, "date date, city string, weather_description string")
    assert cond.clear_months(df, "spring", 15).count() == 2
    assert cond.clear_months(df, "spring", 16).count() == 1


def test_clear_seasons_need_every_month(spark):
    rows = _month_with_clear_days(3, 20) + _month_with_clear_days(4, 20)
    df = spark.createDataFrame(rows, "date date, city string, weather_description string")
    assert cond.clear_seasons(df, "spring", 15).count() == 0
    rows += _month_with_clear_days(5, 20)
    df = spark.createDataFrame(rows, "date date, city string, weather_description string")
    assert [tuple(r) for r in cond.clear_seasons(df, "spring", 15).collect()] == [(2017, "A")]


def test_clear_every_year_empty_when_a_year_has_no_passing_city(spark):
    rows = sum((_month_with_clear_days(m, 20) for m in (3, 4, 5)), []) + [(dt.date(2016, 4, 1), "A", "fog")]
    df = spark.createDataFrame(rows, "date date, city string, weather_description string")
    assert cond.clear_every_year(df, "spring", 15).count() == 0
    only_2017 = df.where(F.year("date") == 2017)
    assert [tuple(r) for r in cond.clear_every_year(only_2017, "spring", 15).collect()] == [("A", 1)]


def test_longest_streak_against_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = []
    for city in ("A", "B"):
        for d in range(730):
            day = dt.date(2016, 1, 1) + dt.timedelta(days=d)
            if rng.random() < 0.1:
                continue  # an unobserved day breaks a run
            clear = rng.random() < 0.7
            rows.append((day, city, 2 if clear else 0, 0 if clear else 1))
    df = spark.createDataFrame(rows, "date date, city string, clear_weather_hours long, not_clear_weather_hours long")
    got = {(r.city, r.year): (r.longest_streak, r.streak_start)
           for r in cond.longest_clear_streak(cond.clear_day_flag(df)).collect()}
    expected = {}
    for city in ("A", "B"):
        for year in (2016, 2017):
            days = sorted(r[0] for r in rows if r[1] == city and r[0].year == year and r[2] > r[3])
            best, start, run, run_start, prev = 0, None, 0, None, None
            for d in days:
                run, run_start = (run + 1, run_start) if prev and d - prev == dt.timedelta(days=1) else (1, d)
                if run > best:
                    best, start = run, run_start
                prev = d
            expected[(city, year)] = (best, start)
    assert got == expected


def test_combine_keeps_months_only_with_full(spark):
    h = spark.createDataFrame([("X", 1, 1.0)], "country string, month int, h double")
    p = spark.createDataFrame([("X", 1, 2.0), ("X", 2, 3.0), (None, 2, 4.0)], "country string, month int, p double")
    h2 = spark.createDataFrame([("X", 1, 1.0), (None, 2, 5.0)], "country string, month int, h double")
    assert combine_side_by_side([h, p], ["country", "month"], "left").count() == 1
    full = combine_side_by_side([h2, p], ["country", "month"], "full").collect()
    assert sorted((r.country or "", r.month, r.h, r.p) for r in full) == [
        ("", 2, 5.0, 4.0), ("X", 1, 1.0, 2.0), ("X", 2, None, 3.0)]


def test_period_stats_sample_stddev_and_null_groups(spark):
    rows = [("a", T(2017, 1, 1), 1.0), ("a", T(2017, 1, 2), 3.0), ("b", T(2017, 1, 1), 1.0), ("c", T(2017, 1, 1), None)]
    df = spark.createDataFrame(rows, "city string, datetime timestamp_ntz, v double")
    got = {r.city: r for r in period_stats(df, ["city"], "v", "month").collect()}
    assert len(got) == 3
    assert math.isclose(got["a"].stddev_v, math.sqrt(2), rel_tol=1e-9)
    assert got["b"].stddev_v is None and got["c"].mean_v is None and got["c"].stddev_v is None


def test_merged_sums_equal_pooled_readings(spark):
    rows = [("temperature", "A", 281.0), ("temperature", "A", 283.0), ("temperature", "B", 285.0), ("temperature", "B", None),
            ("humidity", "A", 0.1), ("humidity", "B", 0.1), ("humidity", "B", 0.1), ("pressure", "A", 1013.25)]
    df = spark.createDataFrame(rows, "measure string, city string, value double").withColumn("country", F.lit("X"))
    sums = reading_sums(df, ["country", "city"])
    got = merged_stats(sums, ["country"], ["temperature", "humidity", "pressure"]).first()
    assert (got.mean_temperature, got.min_temperature, got.max_temperature) == (283.0, 281.0, 285.0)
    assert math.isclose(got.stddev_temperature, 2.0, rel_tol=1e-12)
    assert math.isclose(got.mean_humidity, 0.1, rel_tol=1e-12) and got.stddev_humidity == 0.0
    assert got.mean_pressure == 1013.25 and got.stddev_pressure is None


def test_unpivot_keeps_headers_and_null_cells(spark):
    df = spark.createDataFrame([(1, 2, 2.5, None, 7)], "id int, `St. John's` int, `Ünïcode` double, `empty` string, `st. john's` int")
    long = unpivot_wide(df, ["id"], "city", "v").collect()
    assert [(r.city, r.v) for r in long] == [("St. John's", 2.0), ("Ünïcode", 2.5), ("empty", None), ("st. john's", 7.0)]


def test_normalize_names(spark):
    df = spark.createDataFrame([("Milan", 28.5, 5.2)], "`City Name` string, ` Hot Period ` double, `Cold-Period` double")
    once = normalize_names(df)
    assert once.columns == ["city_name", "hot_period", "cold-period"]
    assert normalize_names(once).columns == once.columns
    assert once.first() == ("Milan", 28.5, 5.2)
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`A b` int, a_b int"))


def test_repeated_keys_count_copies_and_different_values(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", None), (1, None, 5.0), (1, None, 6.0), (None, None, None), (None, None, None), (2, "a", 1.0), (1, "A", 1.0)]
    df = spark.createDataFrame(rows, "datetime int, city string, value double")
    got = {(r.datetime, r.city): (r.source, r.copies, r.distinct_values, r.conflicting) for r in repeated_keys(df, "value", "s").collect()}
    assert got == {(1, "a"): ("s", 3, 1, False), (1, None): ("s", 2, 2, True), (None, None): ("s", 2, 0, False)}
    assert repeated_keys(df.limit(0), "value", "s").isEmpty()
