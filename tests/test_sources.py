"""CSV readers on small hand-written files (contents made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType

from obsframe.sources.csv import read_csv, read_csv_typed, read_wide_readings, reading_csv_schema
from obsframe.sources.tables import READING_FILES, read_raw_readings


def _write(path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_nulls_and_no_skipped_line(spark, tmp_path):
    p = _write(tmp_path / "h.csv", "datetime,city,humidity\n2017-01-01 00:00:00,Oslo ,NULL\n,Bergen,\nNULL,Tromsø,NaN\n")
    rows = read_csv(spark, p).collect()
    assert len(rows) == 3
    assert rows[0].city == "Oslo " and rows[0].humidity is None
    assert rows[1].datetime is None and rows[1].humidity is None
    assert rows[2].datetime is None and rows[2].humidity != rows[2].humidity  # NaN stays NaN


def test_typed_csv_keeps_malformed_lines(spark, tmp_path):
    text = ("datetime,city,temperature\n2017-01-01 00:00:00,Oslo,270.5\nnope,Oslo,271\n"
            "2017-02-30 00:00:00,Oslo,272\n,Oslo,\nNULL,Oslo,NaN\n")
    rows = read_csv_typed(spark, _write(tmp_path / "t.csv", text), reading_csv_schema("temperature")).collect()
    assert rows[0].datetime == dt.datetime(2017, 1, 1) and rows[0].corrupt_record is None
    assert rows[1].datetime is None and rows[1].corrupt_record == "nope,Oslo,271"
    assert rows[2].corrupt_record == "2017-02-30 00:00:00,Oslo,272"
    assert rows[3].datetime is None and rows[3].corrupt_record is None
    assert rows[4].corrupt_record is None


def test_typed_csv_rejects_reordered_header(spark, tmp_path):
    p = _write(tmp_path / "t.csv", "city,datetime,temperature\nOslo,2017-01-01 00:00:00,270.5\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, p, reading_csv_schema("temperature")).collect()


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "nothing-here.csv"))


@pytest.mark.parametrize("measure", list(READING_FILES))
def test_parquet_readers_declare_schema(spark, sf_small, measure):
    df = read_raw_readings(spark, sf_small, measure)
    assert df.columns == ["datetime", "city", measure]


def test_csv_times_stay_text(spark, tmp_path):
    rows = read_csv(spark, _write(tmp_path / "t.csv", "datetime,city,humidity,day\n2017-01-01 00:00:00,Oslo,7,2017-01-01\n"))
    assert rows.dtypes[0] == ("datetime", "string") and rows.first().datetime == "2017-01-01 00:00:00" and rows.first().day == "2017-01-01"


def test_wide_files_with_different_cities(spark, tmp_path):
    folder = tmp_path / "wide 1%"
    folder.mkdir()
    _write(folder / "a.csv", 'datetime,Aa,"B, b"\n2017-01-01 00:00:00,1,NULL\n')
    _write(folder / "b.csv", "Cc,datetime,aa\n3,2017-01-01 00:00:00,4\n,nope,5\n")
    rows = read_wide_readings(spark, str(folder), "humidity", DoubleType()).collect()
    assert sorted((r.datetime, r.city, r.humidity or 0) for r in rows) == [
        ("2017-01-01 00:00:00", "Aa", 1), ("2017-01-01 00:00:00", "B, b", 0), ("2017-01-01 00:00:00", "Cc", 3),
        ("2017-01-01 00:00:00", "aa", 4), ("nope", "Cc", 0), ("nope", "aa", 5)]
    _write(folder / "c.csv", "time,Dd\n2017-01-01 00:00:00,1\n")
    with pytest.raises(ValueError, match="no column datetime"):
        read_wide_readings(spark, str(folder), "humidity", DoubleType())


def test_wide_files_are_read_together(spark, tmp_path):
    for at in range(4):
        _write(tmp_path / f"{at}.csv", f"datetime,city {at}\n2017-01-01 00:00:00,{at}\n")
    rows = read_wide_readings(spark, str(tmp_path), "humidity", DoubleType())
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    assert sorted((r.city, r.humidity) for r in rows.collect()) == [(f"city {at}", at) for at in range(4)]
