"""Calendar and clock operators on readings with a parsed ``timestamp_ntz``.

UTC dates and buckets come straight from the wall-clock value; local time is
derived per row from the city's IANA zone, so daylight-saving changes and
half-hour or quarter-hour offsets are honoured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timestamps import (
    PERIOD_UNITS,
    clock_between,
    local_time,
    month_start,
    period_start,
    utc_date,
)
from obsframe.functions.weather import season_months
from obsframe.operators.joins import spread_lookup


def derive_date(df: DataFrame, ts_col: str = "datetime", date_col: str = "date") -> DataFrame:
    """Add (or replace) the UTC calendar date of ``ts_col``."""
    return df.withColumn(date_col, utc_date(ts_col))


def calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add integer ``year``, integer ``month`` and ``month_id`` (first day of the month)."""
    d = F.col(date_col)
    return df.withColumns(
        {"year": F.year(d), "month": F.month(d), "month_id": month_start(d)}
    )


def period_buckets(df: DataFrame, ts_col: str = "datetime", units=PERIOD_UNITS) -> DataFrame:
    """Add one column per unit, named after it, holding the start of that period.

    ``hour`` stays a ``timestamp_ntz``; ``day``, ``month`` and ``year`` are
    dates (a year is its January 1).
    """
    return df.withColumns({u: period_start(ts_col, u) for u in units})


def filter_months(df: DataFrame, season, date_col: str = "date") -> DataFrame:
    """Keep rows whose month is in the season (a name or month numbers), in any year."""
    months = season_months(season)
    return df.where(F.month(F.col(date_col)).isin(*months))


def attach_zone(df: DataFrame, zones: DataFrame, city_col: str = "city",
                zone_col: str = "timezone", how: str = "left", spread_by: str = "datetime") -> DataFrame:
    """Attach each row's zone by exact city text; ``zones`` has ``city, timezone``.

    A city may hold a large share of all rows, so they are spread over tasks;
    an aggregation that follows summarises the rows before it brings a city
    together.
    """
    return spread_lookup(df, df[city_col], zones.select("city", F.col("timezone").alias(zone_col)), how, spread_by)


def to_local_time(df: DataFrame, ts_col: str = "datetime", zone_col: str = "timezone",
                  local_col: str = "local_datetime") -> DataFrame:
    """Add the local wall-clock time of a UTC ``timestamp_ntz`` in the row's zone."""
    return df.withColumn(local_col, local_time(ts_col, zone_col))


def filter_time_of_day(df: DataFrame, ts_col: str = "local_datetime",
                       start: str = "12:00:00", end: str = "15:00:00") -> DataFrame:
    """Keep rows whose clock time lies in ``[start, end]``; null times are dropped."""
    return df.where(clock_between(ts_col, start, end))
