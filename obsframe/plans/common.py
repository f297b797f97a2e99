"""Shared inputs for the weather jobs: typed readings and lookups.

:class:`WeatherData` reads each table of a data folder once per job and
hands out the forms the jobs need: valid readings with a parsed UTC time and
NaN turned into null, the deduplicated city dimension, city zones and the
condition vocabulary.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsframe.functions.timestamps import month_start
from obsframe.operators.cleaning import clean_observations
from obsframe.operators.joins import city_dimension, enrich_country
from obsframe.operators.temporal import attach_zone, to_local_time
from obsframe.sources.csv import read_csv_typed, read_wide_readings
from obsframe.sources.scratch import materialize
from obsframe.sources.tables import (
    CITY_ATTRIBUTES_SCHEMA,
    CITY_ZONES_SCHEMA,
    CONDITION_CATEGORIES_SCHEMA,
    NUMERIC_MEASURES,
    READING_FILES,
    read_table,
    reading_schema,
    table_path,
)

log = logging.getLogger("obsframe")


class WeatherData:
    """The weather tables of one data folder, in the forms jobs consume.

    ``paths`` overrides the location of individual tables (by table name,
    such as ``temperature_readings``); the others are ``<data_dir>/<table>.parquet``.
    Tables in ``csv_paths`` are CSV files with a header, readings among them
    with one column per city.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 paths: dict[str, str] | None = None, csv_paths: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.paths = dict(paths or {})
        self.csv_paths = dict(csv_paths or {})
        self._wide: dict[str, DataFrame] = {}

    def table_file(self, table: str) -> str:
        if table in self.paths:
            return self.paths[table]
        if self.data_dir is None:
            raise ValueError(f"no location given for table {table!r}")
        return table_path(self.data_dir, table)

    # Readings -----------------------------------------------------------------

    def raw(self, measure: str) -> DataFrame:
        """A reading file as stored: ``datetime`` text, ``city``, raw value."""
        table, schema = READING_FILES[measure], reading_schema(measure)
        if table in self.csv_paths:
            # Kept, since there may be many files whose headers have to be read.
            if measure not in self._wide:
                self._wide[measure] = read_wide_readings(self.spark, self.csv_paths[table], measure, schema[measure].dataType)
            return self._wide[measure]
        return read_table(self.spark, self.table_file(table), schema)

    def valid(self, measure: str) -> DataFrame:
        """Rows with a real reading time: ``datetime`` (timestamp_ntz), ``city``, value.

        Numeric values have NaN turned into null; descriptions are unchanged.
        """
        numeric = [measure] if measure in NUMERIC_MEASURES else []
        return clean_observations(self.raw(measure), numeric)

    def raw_tagged(self, columns=("datetime", "city")) -> DataFrame:
        """All rows of the four reading files with a ``source`` column naming the file."""
        parts = [
            self.raw(m).select(F.lit(table).alias("source"), *columns)
            for m, table in READING_FILES.items()
        ]
        return union_all(parts)

    def valid_tagged(self, columns=("datetime", "city")) -> DataFrame:
        """Valid rows of the four reading files with a ``source`` column."""
        parts = [
            self.valid(m).select(F.lit(table).alias("source"), *columns)
            for m, table in READING_FILES.items()
        ]
        return union_all(parts)

    # Lookups ------------------------------------------------------------------

    def lookup(self, table: str, schema: StructType) -> DataFrame:
        if table in self.csv_paths:
            return read_csv_typed(self.spark, self.csv_paths[table], schema).select(*schema.names)
        return read_table(self.spark, self.table_file(table), schema)

    @cached_property
    def city_attributes(self) -> DataFrame:
        return self.lookup("city_attributes", CITY_ATTRIBUTES_SCHEMA)

    @cached_property
    def cities(self) -> DataFrame:
        """Deduplicated city dimension."""
        return city_dimension(self.city_attributes)

    @cached_property
    def zones(self) -> DataFrame:
        """``city, timezone``."""
        return self.lookup("city_zones", CITY_ZONES_SCHEMA)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """``description, category``."""
        return self.lookup("condition_categories", CONDITION_CATEGORIES_SCHEMA)

    # Derived forms ------------------------------------------------------------

    def with_country(self, df: DataFrame) -> DataFrame:
        """Attach each row's country by exact city text (null if unknown)."""
        return enrich_country(df, self.cities)

    def with_local_time(self, df: DataFrame, keep_zone: bool = False, how: str = "inner") -> DataFrame:
        """Attach the city's zone and the row's local wall-clock time.

        With ``how="inner"`` (the default) readings of cities without a zone
        row or with a null zone are dropped; with ``how="left"`` they stay,
        with a null zone and a null local time.
        """
        zones = self.zones
        if how == "inner":
            zones = zones.where(F.col("timezone").isNotNull())
        out = to_local_time(attach_zone(df, zones, how=how))
        return out if keep_zone else out.drop("timezone")


def weather_data(spark: SparkSession, data: str | WeatherData) -> WeatherData:
    """Accept either a data folder or an already configured :class:`WeatherData`."""
    return data if isinstance(data, WeatherData) else WeatherData(spark, data)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_city_month(df: DataFrame) -> DataFrame:
    """Readings dealt to tasks by city and ``month``, a column added from ``datetime``.

    Jobs that bring readings of the same time together group by ``month`` as
    well, and then need no further shuffle. A city with a large share of the
    readings is spread over its months.

    City and month come first: what readings share then lies side by side, and
    so does what differs, which compresses better in the shuffle.
    """
    others = [c for c in df.columns if c not in ("city", "datetime")]
    return df.select("city", month_start("datetime").alias("month"), "datetime", *others).repartition("city", "month")


def log_preview(df: DataFrame, order_by: list, n: int = 10, title: str = "") -> DataFrame:
    """Write ``df`` once, log its first ``n`` rows in a fixed order, and return what was written.

    The caller's own action then reads the result instead of computing it
    again. Nothing is cached, so a later call sees what the inputs hold then.
    """
    kept = materialize(df, "preview")
    rows = kept.orderBy(*order_by).take(n)
    header = " | ".join(kept.columns)
    lines = [" | ".join("" if v is None else str(v) for v in r) for r in rows]
    log.info("%s preview (first %d rows):\n%s\n%s", title, n, header, "\n".join(lines))
    return kept
