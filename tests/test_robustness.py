"""Inputs that arrive late, in parts, empty or under other names. All rows are made up for the tests."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest

from obsframe.functions.timestamps import is_valid_reading_time
from obsframe.plans import clear_days, observations
from obsframe.sources.csv import read_csv_typed, reading_csv_schema
from obsframe.sources.tables import READING_FILES, read_table, reading_schema
from obsframe.streaming import jobs
from obsframe.streaming.changelog import ChangeLog

STREAMS = [getattr(jobs, name) for name in dir(jobs) if name.startswith("stream_")]


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def in_parts(spark, sf_small, scratch_dir):
    """The smallest tables with every reading table as a folder of three files."""
    target = f"{scratch_dir}/in-parts"
    os.makedirs(target)
    for name in ("city_attributes", "city_zones", "condition_categories"):
        shutil.copy(f"{sf_small}/{name}.parquet", target)
    for name in READING_FILES.values():
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("stream", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_folders_of_files(spark, sf_small, in_parts, stream):
    one, parts = stream(spark, sf_small), stream(spark, in_parts)
    assert one.count() == parts.count() > 0
    if "temperature" not in stream.__name__:  # means may differ in their last digit with the order of rows
        assert _rows(one) == _rows(parts)


def _descriptions(spark, folder: str, rows: list[tuple]) -> str:
    path = f"{folder}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, reading_schema("weather_description")).coalesce(1).write.parquet(
        f"{path}/description_readings.parquet")
    return path


def test_no_spring_readings_give_an_empty_stream_result(spark, scratch_dir):
    path = _descriptions(spark, scratch_dir, [("2017-12-01 10:00:00", "Nowhere", "sky is clear")])
    assert jobs.stream_clear_spring_months(spark, path).count() == 0


def test_a_second_call_sees_new_files(spark, scratch_dir):
    def month(city):
        return [(f"2017-03-{day:02d} 10:00:00", city, "sky is clear") for day in range(1, 21)]

    path = _descriptions(spark, scratch_dir, month("First"))
    assert clear_days.clear_spring_months(spark, path).count() == 1
    spark.createDataFrame(month("Second"), reading_schema("weather_description")).write.mode("append").parquet(
        f"{path}/description_readings.parquet")
    assert clear_days.clear_spring_months(spark, path).count() == 2


def test_a_broken_snapshot_is_not_trusted(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/broken-snapshot", ["k"], "k int, v int", snapshot_every=1)
    assert log.current(spark).count() == 0
    for batch in range(3):
        log.write(spark.createDataFrame([(batch, batch), (9, batch)], "k int, v int"), batch)
    os.remove(f"{log.snapshots_path}/upto=2/_SUCCESS")
    expected = {(0, 0), (1, 1), (2, 2), (9, 2)}
    assert {tuple(r) for r in log.current(spark).collect()} == expected
    log.write(spark.createDataFrame([(2, 2), (9, 2)], "k int, v int"), 2)
    assert {tuple(r) for r in log.current(spark).collect()} == expected


def test_a_time_with_a_newline_behind_it_is_no_time(spark):
    rows = spark.createDataFrame([("2017-01-01 10:00:00\n",), ("2017-01-01 10:00:00",)], "t string")
    assert rows.where(is_valid_reading_time("t")).count() == 1


def test_a_wrong_csv_header_fails_whatever_is_read(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("city,datetime,temperature\nNowhere,2017-01-01 10:00:00,280.5\n")
    with pytest.raises(Exception, match="header"):
        read_csv_typed(spark, path, reading_csv_schema("temperature")).select("temperature").collect()


def test_no_bad_readings_give_an_empty_quarantine(spark, scratch_dir):
    path = _descriptions(spark, scratch_dir, [("2017-12-01 10:00:00", "Nowhere", "sky is clear")])
    for measure in ("humidity", "pressure", "temperature"):
        spark.createDataFrame([("2017-12-01 10:00:00", "Nowhere", 1.0)], reading_schema(measure)).write.parquet(
            f"{path}/{READING_FILES[measure]}.parquet")
    assert observations.quarantine_bad_readings(spark, path).count() == 0


def test_a_renamed_column_is_an_error(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.createDataFrame([("2017-01-01 10:00:00", "Nowhere", 1.0)], "datetime string, city string, temp double").write.parquet(path)
    with pytest.raises(ValueError, match="temperature"):
        read_table(spark, path, reading_schema("temperature"))
