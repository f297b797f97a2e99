"""Joins: lookups in dimensions and side-by-side combination.

Facts (readings) are large and skewed by city; dimensions (cities, zones, the
condition vocabulary) are usually small. Spark broadcasts a dimension while it
is below the session's size limit and shuffles beyond that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def city_dimension(city_attributes: DataFrame) -> DataFrame:
    """One row per city: ``city, country, latitude, longitude``.

    The delivered dimension repeats some rows as exact copies; keeping one row
    per City makes every lookup on it preserve the row count of the facts.
    """
    return (
        city_attributes.select(
            F.col("City").alias("city"),
            F.col("Country").alias("country"),
            F.col("Latitude").alias("latitude"),
            F.col("Longitude").alias("longitude"),
        )
        .where(F.col("city").isNotNull())
        .dropDuplicates(["city"])
    )


def enrich_country(facts: DataFrame, cities: DataFrame, city_col: str = "city",
                   country_col: str = "country") -> DataFrame:
    """Left lookup of each fact's country by exact city text.

    ``cities`` is a deduplicated dimension (see :func:`city_dimension`). A city
    missing from the dimension keeps its rows, with a null country.
    """
    dim = cities.select(F.col("city").alias("__dim_city"), F.col("country").alias(country_col))
    joined = facts.join(dim, facts[city_col] == dim["__dim_city"], "left")
    return joined.drop("__dim_city")


#: Parts that the rows of one key are dealt into when they meet a lookup.
SPREAD_PARTS = 32


def spread_lookup(df: DataFrame, key: Column, lookup: DataFrame, how: str = "left", spread_by: str = "datetime") -> DataFrame:
    """Join a lookup (its first column is the key) to rows of which one key may hold a large share.

    Rows join on the key and a small number drawn from ``spread_by``, with
    each lookup row there once per number, so no task gets all rows of a key.
    The key column of the lookup is dropped.
    """
    name, *values = lookup.columns
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD_PARTS - 1)))
    spread = lookup.select(F.col(name).alias("__key"), *values, parts.alias("__part"))
    part = F.pmod(F.hash(df[spread_by]), F.lit(SPREAD_PARTS))
    return df.join(spread, (key == spread["__key"]) & (part == spread["__part"]), how).drop("__key", "__part")


def combine_side_by_side(frames: list[DataFrame], keys: list[str], how: str = "left") -> DataFrame:
    """Put results that share ``keys`` side by side.

    ``how="left"`` anchors on the first frame and uses plain equality, so a
    null key never matches. ``how="full"`` keeps keys found in any frame and
    lets null keys match each other.
    """
    if not frames:
        raise ValueError("nothing to combine")
    how = how.lower()
    if how not in {"left", "full", "inner"}:
        raise ValueError(f"unsupported combination {how!r}")
    result = frames[0]
    for nxt in frames[1:]:
        if how == "full":
            renamed = nxt.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                                 *[c for c in nxt.columns if c not in keys])
            cond: Column = reduce(
                lambda a, b: a & b,
                [result[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys],
            )
            joined = result.join(renamed, cond, "full")
            result = joined.select(
                *[F.coalesce(joined[k], joined[f"__r_{k}"]).alias(k) for k in keys],
                *[c for c in joined.columns if c not in keys and not c.startswith("__r_")],
            )
        else:
            result = result.join(nxt, keys, how)
    return result
