"""Every job's output columns and types, so a change to a job's shape is caught."""

from __future__ import annotations

import importlib

import pytest


STREAM_EXPECTED = {
    "stream_clean_readings": "struct<datetime:timestamp_ntz,city:string,temperature:double>",
    "stream_enrich_country": "struct<datetime:timestamp_ntz,city:string,humidity:double,country:string>",
    "stream_daily_condition_hours": "struct<date:date,city:string,clear_weather_hours:bigint,not_clear_weather_hours:bigint>",
    "stream_monthly_clear_days": "struct<month_id:date,city:string,clear_days:bigint>",
    "stream_clear_spring_months": "struct<month_id:date,city:string,clear_days:bigint>",
    "stream_country_temperature_monthly": "struct<country:string,month:date,mean_temperature:double,stddev_temperature:double,min_temperature:double,max_temperature:double,readings:bigint>",
    "stream_hourly_city_temperature": "struct<city:string,window_start:timestamp_ntz,mean_temperature:double,min_temperature:double,max_temperature:double,readings:bigint>",
    "stream_reading_coverage_daily": "struct<city:string,date:date,humidity_rows:bigint,pressure_rows:bigint,temperature_rows:bigint,description_rows:bigint>",
}


@pytest.mark.parametrize("job", sorted(STREAM_EXPECTED))
def test_stream_schema(spark, sf_small, job):
    from obsframe.streaming import jobs

    schema = getattr(jobs, job)(spark, sf_small).schema.simpleString()
    assert schema == STREAM_EXPECTED[job]
