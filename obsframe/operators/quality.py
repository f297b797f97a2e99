"""Data-quality reports: unknown texts, unmatched cities, gaps, repeats and coverage.

Each report aggregates first and joins afterwards, so the large reading
tables are shuffled only as partial aggregates keyed by city (and time where
needed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsframe.functions.timestamps import parse_reading_time, utc_date


def unknown_descriptions(descriptions: DataFrame, vocabulary: DataFrame,
                         description_col: str = "weather_description") -> DataFrame:
    """Non-null description texts absent from the vocabulary, with counts.

    Columns: the description, ``readings`` (rows, repeats counted) and
    ``cities`` (distinct city texts among those rows).
    """
    v = vocabulary.select(F.col("description").alias("__vocab_text"))
    unknown = descriptions.where(F.col(description_col).isNotNull()).join(
        v, F.col(description_col) == v["__vocab_text"], "left_anti"
    )
    return unknown.groupBy(description_col).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("city").alias("cities")
    )


def readings_unknown_city(rows: DataFrame, cities: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """City texts of reading rows that match no dimension city exactly.

    ``rows`` has raw ``city`` and time text from any number of reading files.
    Columns: ``city``, ``readings``, ``first_datetime``, ``last_datetime``
    (earliest and latest valid time, null if none).
    """
    dim = cities.select(F.col("city").alias("__dim_city"))
    ts = parse_reading_time(ts_col)
    # Summarised first, so that a city's rows never meet in one task.
    found = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(ts).alias("first_datetime"),
        F.max(ts).alias("last_datetime"),
    )
    return found.join(dim, found["city"] == dim["__dim_city"], "left_anti")


def cities_without_readings(cities: DataFrame, reading_cities: DataFrame) -> DataFrame:
    """Dimension cities (``city, country``) whose text appears in no reading row.

    ``reading_cities`` has a ``city`` column; it is reduced to distinct texts
    before the anti-join.
    """
    seen = reading_cities.select("city").distinct().withColumnRenamed("city", "__seen_city")
    return cities.join(seen, cities["city"] == seen["__seen_city"], "left_anti").select("city", "country")


def reporting_cities(cities: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Dimension cities with at least one row in ``valid_rows``, each once."""
    seen = valid_rows.select(F.col("city").alias("__seen_city")).distinct()
    return cities.join(seen, cities["city"] == seen["__seen_city"], "left_semi").select(
        "city", "country", "latitude", "longitude"
    )


def city_match_report(reading_rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Match reading city texts and dimension cities both ways.

    One row per text from either side: ``in_readings``, ``in_dimension``,
    ``readings`` (0 if none) and the dimension's ``country``.
    """
    counts = reading_rows.groupBy(F.col("city").alias("__r_city")).agg(F.count(F.lit(1)).alias("__n"))
    dim = cities.select(F.col("city").alias("__d_city"), "country")
    joined = counts.join(dim, counts["__r_city"] == dim["__d_city"], "full")
    return joined.select(
        F.coalesce("__r_city", "__d_city").alias("city"),
        F.col("__r_city").isNotNull().alias("in_readings"),
        F.col("__d_city").isNotNull().alias("in_dimension"),
        F.coalesce("__n", F.lit(0)).cast("long").alias("readings"),
        F.col("country"),
    )


def missing_records(keys: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Per city and source: times other sources have that this source lacks.

    ``keys`` has ``source, city, datetime`` for valid rows of every source.
    Each key is reduced to a bit mask of the sources that have it, then masks
    are counted per city: two aggregations, both partial before the shuffle.
    Columns: ``city, source, expected, present, missing``.
    """
    sources = list(sources)
    bit = F.lit(0)
    for i, s in enumerate(sources):
        bit = F.when(F.col("source") == F.lit(s), F.lit(1 << i)).otherwise(bit)
    masks = keys.groupBy("city", "datetime").agg(F.bit_or(bit).alias("__mask"))
    per_city = masks.groupBy("city").agg(
        F.count(F.lit(1)).alias("expected"),
        *[
            F.count_if((F.col("__mask").bitwiseAND(F.lit(1 << i))) != 0).alias(f"__present_{i}")
            for i in range(len(sources))
        ],
    )
    stacked = per_city.select(
        "city",
        "expected",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("source"), F.col(f"__present_{i}").alias("present"))
                    for i, s in enumerate(sources)
                ]
            )
        ).alias("__p"),
    )
    return stacked.select(
        "city",
        F.col("__p.source").alias("source"),
        "expected",
        F.col("__p.present").alias("present"),
        (F.col("expected") - F.col("__p.present")).alias("missing"),
    )


def repeated_keys(rows: DataFrame, value_col: str, source: str,
                  keys: Sequence[str] = ("datetime", "city")) -> DataFrame:
    """Keys delivered more than once in one source, and whether the copies disagree.

    Columns: ``source``, the keys, ``copies``, ``distinct_values`` (distinct
    non-null values) and ``conflicting``.

    The rows are dealt once, all copies of a key to one task; ``rows`` dealt
    by some of the keys already stay where they are. Most keys come once, so
    those are left out before any values are compared.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    repeated = rows.select(*keys, F.col(value_col).alias("__value"), copies.alias("copies")).where(F.col("copies") > 1)
    grouped = repeated.groupBy(*keys, "copies").agg(F.count_distinct("__value").alias("distinct_values"))
    return grouped.select(
        F.lit(source).alias("source"),
        *keys,
        "copies",
        "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"),
    )


def reading_coverage(tagged: DataFrame, sources: Sequence[str], ts_col: str = "datetime") -> DataFrame:
    """Per city and UTC date: rows of each source (``<short>_rows``, 0 when none).

    ``tagged`` has ``source, city`` and a parsed time; ``sources`` maps the
    order of the output columns. Column names drop the ``_readings`` suffix.
    """
    return tagged.groupBy("city", utc_date(ts_col).alias("date")).agg(
        *[
            F.count_if(F.col("source") == F.lit(s)).alias(f"{s.removesuffix('_readings')}_rows")
            for s in sources
        ]
    )
