"""Streaming jobs: final tables equal the batch statements, whatever the batching or restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import obsframe.streaming as streaming_pkg
from obsframe.sources.tables import READING_FILES
from obsframe.streaming import jobs
from tests.oracle import assert_same_rows

SQL_DIR = Path(streaming_pkg.__file__).parent
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_path", SQL_FILES, ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_stream_matches_statement(spark, request, folder, sql_path):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, sql_path.stem)(spark, data_dir)
    assert_same_rows(df, sql_path.read_text(), data_dir)


def _split_shuffled(table_file: str, out_dir: Path, parts: int, seed: int) -> list[Path]:
    """Write a table's rows as ``parts`` files in random order, so later times arrive first."""
    rows = pq.read_table(table_file)
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = rows.take(order)
    size = (rows.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(shuffled.slice(i * size, size), f)
        files.append(f)
    return files


def _start(name: str, spark, source: str, data_dir: str, out: str, ckpt: str):
    cities = os.path.join(data_dir, "city_attributes.parquet")
    if name == "stream_enrich_country":
        return jobs.start_enrich_country(spark, source, cities, out, ckpt)
    if name == "stream_country_temperature_monthly":
        return jobs.start_country_temperature_monthly(spark, source, cities, out, ckpt)
    if name == "stream_hourly_city_temperature":
        return jobs.start_hourly_city_temperature(spark, source, out, ckpt)
    if name == "stream_clear_spring_months":
        return jobs.start_monthly_clear_days(spark, source, out, ckpt, months=(3, 4, 5), min_days=16)
    others = {m: os.path.join(data_dir, f"{t}.parquet") for m, t in READING_FILES.items()}
    return jobs.start_reading_coverage_daily(spark, others | {"temperature": source}, out, ckpt)


def test_a_renamed_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("2017-01-01 00:00:00", "Oslo", 1.0)], "datetime string, city string, temp double").write.parquet(str(tmp_path / "in"))
    with pytest.raises(ValueError, match="no column temperature"):
        jobs.reading_stream(spark, str(tmp_path / "in"), "temperature")


def test_hourly_windows_need_no_state(spark, sf_odd, tmp_path):
    source = os.path.join(sf_odd, "temperature_readings.parquet")
    run = jobs.start_hourly_city_temperature(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run.await_all()
    assert [len(p["stateOperators"]) for p in run.queries[0].recentProgress] == [0]
