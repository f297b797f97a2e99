"""Readers for the weather tables stored as Parquet, one dataset per table.

A data folder holds ``<table>.parquet`` for each table below. Readers declare
the schema instead of inferring it, so a renamed or retyped column fails at
read time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Reading files and the name of their value column.
READING_FILES = {
    "humidity": "humidity_readings",
    "pressure": "pressure_readings",
    "temperature": "temperature_readings",
    "weather_description": "description_readings",
}

NUMERIC_MEASURES = ("humidity", "pressure", "temperature")

_READING_SCHEMAS = {
    measure: T.StructType(
        [
            T.StructField("datetime", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField(
                measure,
                T.StringType() if measure == "weather_description" else T.DoubleType(),
            ),
        ]
    )
    for measure in READING_FILES
}

CITY_ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)

CITY_ZONES_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("timezone", T.StringType())]
)

CONDITION_CATEGORIES_SCHEMA = T.StructType(
    [T.StructField("description", T.StringType()), T.StructField("category", T.StringType())]
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def reading_schema(measure: str) -> T.StructType:
    try:
        return _READING_SCHEMAS[measure]
    except KeyError:
        raise ValueError(f"unknown measure {measure!r}; expected one of {sorted(READING_FILES)}") from None


def read_raw_readings(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    """One reading file as stored: ``datetime`` text, ``city`` text and the raw value."""
    return read_table(spark, table_path(data_dir, READING_FILES[measure]), reading_schema(measure))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table with its declared schema; a column that the files lack is an error."""
    stored = spark.read.parquet(path).columns
    missing = [name for name in schema.names if name not in stored]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; it has {', '.join(stored)}")
    return spark.read.schema(schema).parquet(path)
