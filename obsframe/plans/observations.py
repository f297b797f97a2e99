"""Row-level jobs: typed and cleaned readings, calendar columns, lookups and filters.

These jobs keep one output row per valid input row (or per kept row for the
filters), so they run as map-only stages: the only joins are with
lookups, and no job here shuffles the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timestamps import utc_date
from obsframe.functions.weather import COLD_MONTHS, HOT_MONTHS, SPRING_MONTHS
from obsframe.operators import conditions as cond
from obsframe.operators import temporal
from obsframe.operators.cleaning import clean_observations as clean_rows
from obsframe.operators.cleaning import rejected_rows
from obsframe.operators.shape import normalize_names as normalize_columns
from obsframe.plans.common import union_all, weather_data
from obsframe.sources.scratch import fresh_work_dir
from obsframe.sources.tables import READING_FILES


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with a valid time; NaN becomes null, nothing else changes."""
    return weather_data(spark, data_dir).valid("temperature")


def rejected_readings(wd) -> DataFrame:
    """Rows of all four reading files whose time is missing or malformed: ``source, raw_datetime, city``."""
    parts = [
        rejected_rows(wd.raw(m)).select(
            F.lit(table).alias("source"), F.col("datetime").alias("raw_datetime"), "city"
        )
        for m, table in READING_FILES.items()
    ]
    return union_all(parts)


def quarantine_bad_readings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rows whose time is missing or malformed to a quarantine table and return it.

    The table goes to ``quarantine_dir`` (a new folder under the session's
    checkpoint folder when not given), partitioned by source file, so each
    file's rejects can be inspected or replayed on their own. Together with
    the valid rows these are exactly each file's rows.
    """
    wd = weather_data(spark, data_dir)
    target = quarantine_dir or fresh_work_dir(spark, "quarantine")
    rejected_readings(wd).write.mode("errorifexists").partitionBy("source").parquet(target)
    return spark.read.schema("raw_datetime string, city string, source string").parquet(target).select(
        "source", "raw_datetime", "city")


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure readings with their UTC calendar date."""
    return temporal.derive_date(weather_data(spark, data_dir).valid("pressure"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity readings with UTC date, integer year and month, and the month's first day."""
    df = temporal.derive_date(weather_data(spark, data_dir).valid("humidity"))
    return temporal.calendar_parts(df)


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with the start of their hour, day, month and year."""
    return temporal.period_buckets(weather_data(spark, data_dir).valid("temperature"))


def filter_spring_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description readings of UTC March-May, any year, with their UTC date."""
    df = temporal.derive_date(weather_data(spark, data_dir).valid("weather_description"))
    return temporal.filter_months(df, SPRING_MONTHS)


def filter_hot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings of UTC June-September, any year, with their UTC date."""
    df = temporal.derive_date(weather_data(spark, data_dir).valid("temperature"))
    return temporal.filter_months(df, HOT_MONTHS)


def filter_cold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure readings of UTC January-April, any year, with their UTC date."""
    df = temporal.derive_date(weather_data(spark, data_dir).valid("pressure"))
    return temporal.filter_months(df, COLD_MONTHS)


def filter_description(spark: SparkSession, data_dir: str, description: str = "light rain") -> DataFrame:
    """Description readings whose text equals ``description`` exactly."""
    return cond.filter_description(weather_data(spark, data_dir).valid("weather_description"), description)


def filter_category(spark: SparkSession, data_dir: str, category: str = "wintry_weather") -> DataFrame:
    """Description readings whose text the vocabulary lists under ``category``."""
    wd = weather_data(spark, data_dir)
    return cond.filter_category(wd.valid("weather_description"), wd.vocabulary, category)


def classify_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description readings labelled with their vocabulary category (null when unknown)."""
    wd = weather_data(spark, data_dir)
    return cond.classify_condition(wd.valid("weather_description"), wd.vocabulary)


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity readings with their city's country (null for unknown city texts)."""
    wd = weather_data(spark, data_dir)
    return wd.with_country(wd.valid("humidity"))


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with the city's zone and local wall-clock time."""
    wd = weather_data(spark, data_dir)
    return wd.with_local_time(wd.valid("temperature"), keep_zone=True, how="left").select(
        "datetime", "city", "temperature", "timezone", "local_datetime"
    )


def filter_time_of_day(spark: SparkSession, data_dir: str, start: str = "12:00:00",
                       end: str = "15:00:00") -> DataFrame:
    """Temperature readings taken between ``start`` and ``end`` local time, both included."""
    wd = weather_data(spark, data_dir)
    local = wd.with_local_time(wd.valid("temperature"))
    return temporal.filter_time_of_day(local, "local_datetime", start, end)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension as delivered, with normalised column names."""
    return normalize_columns(weather_data(spark, data_dir).city_attributes)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reading files as one long typed table with UTC dates and countries.

    Columns: ``measure, datetime, date, city, country, value,
    weather_description``. Each file is read with its declared schema, its
    time parsed as UTC wall-clock, and the country attached by a lookup.
    Nothing is deduplicated, imputed or corrected.
    """
    wd = weather_data(spark, data_dir)
    parts = []
    for m in READING_FILES:
        df = clean_rows(wd.raw(m), [m] if m != "weather_description" else [])
        numeric = m != "weather_description"
        parts.append(
            df.select(
                F.lit(m).alias("measure"),
                "datetime",
                utc_date("datetime").alias("date"),
                "city",
                (F.col(m) if numeric else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if numeric else F.col(m)).alias("weather_description"),
            )
        )
    long = wd.with_country(union_all(parts))
    return long.select("measure", "datetime", "date", "city", "country", "value", "weather_description")


def readings_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pressure readings of known cities with the city's coordinates.

    Readings whose city text matches no dimension row are left out.
    Columns: ``datetime, station, pressure, latitude, longitude``.
    """
    wd = weather_data(spark, data_dir)
    return wd.valid("pressure").join(wd.cities, "city").select(
        "datetime", F.col("city").alias("station"), "pressure", "latitude", "longitude")
