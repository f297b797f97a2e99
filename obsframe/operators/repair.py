"""Repairs: official spellings for misspelled texts, and values for missing hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.operators.joins import spread_lookup


def matching_form(text: Column) -> Column:
    """The form in which spellings are compared: lower case, single spaces, none outside.

    Every Unicode space counts as one, the no-break space too. Accents and
    punctuation stay.
    """
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


def spellings(official: DataFrame, column: str) -> DataFrame:
    """``form, official``: the official text of each matching form that has exactly one."""
    text = official.select(F.col(column).alias("text")).where("text IS NOT NULL")
    forms = text.groupBy(matching_form(F.col("text")).alias("form")).agg(F.min("text").alias("official"), F.max("text").alias("last"))
    return forms.where("official = last").drop("last")


def restore_spelling(df: DataFrame, column: str, known: DataFrame, spread_by: str = "datetime") -> DataFrame:
    """Replace texts of ``column`` by the official ones they match; ``known`` comes from :func:`spellings`.

    Texts that match nothing, or several official texts, stay as they are, so
    a second repair changes nothing. One text may hold a large share of the
    rows; they are spread over tasks.
    """
    found = spread_lookup(df, matching_form(df[column]), known, "left", spread_by)
    return found.withColumn(column, F.coalesce("official", column)).drop("official")


#: Hours of one city that are filled together.
STRETCH = 1024


def fill_hours(hourly: DataFrame, measures: Sequence[str], key: str = "city", hour: str = "hour") -> DataFrame:
    """Every hour from a key's first to its last, missing values on the line between their neighbours.

    ``hourly`` has the hour as a whole number; of several values in one hour,
    the mean counts, and hours without any value as missing. A value before a measure's first or after its last one stays null.
    ``<measure>_filled`` tells which values were filled.

    A key's hours are cut into stretches. Only each stretch's first and last
    values are brought together per key, to learn what lies beyond its ends,
    so gaps may be of any length and no task needs all hours of a key.
    """
    # Dealt to tasks once: the values' means, their order and the ends all need a stretch's rows together.
    rows = hourly.withColumn("stretch", F.floor(F.col(hour) / STRETCH)).where(F.col(key).isNotNull() & F.col("stretch").isNotNull())
    rows = rows.repartition(key, "stretch")
    rows = rows.groupBy(key, "stretch", hour).agg(*[F.avg(m).alias(m) for m in measures]).where(F.coalesce(*measures).isNotNull())
    known = [F.when(F.col(m).isNotNull(), F.struct(F.col(hour).alias("hour"), F.col(m).alias("value"))) for m in measures]
    ends = rows.groupBy(key, "stretch").agg(
        F.min(hour).alias("first_hour"), *[F.min(k).alias(f"first_{m}") for m, k in zip(measures, known)],
        *[F.max(k).alias(f"last_{m}") for m, k in zip(measures, known)])
    across = Window.partitionBy(key).orderBy("stretch")
    earlier, later = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    ends = ends.select(
        key, "stretch", F.lead("first_hour").over(across).alias("next_first"),
        *[F.last(f"last_{m}", ignorenulls=True).over(earlier).alias(f"earlier_{m}") for m in measures],
        *[F.first(f"first_{m}", ignorenulls=True).over(later).alias(f"later_{m}") for m in measures])

    # Sorted once, while rows are narrow; the neighbours within the stretch and the join keep to that order.
    rows = rows.sortWithinPartitions(key, "stretch", hour)
    within = Window.partitionBy(key, "stretch").orderBy(hour)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"known_{m}": k for m, k in zip(measures, known)}).withColumns(
        {"next_hour": F.lead(hour).over(within)}
        | {f"before_{m}": F.last(f"known_{m}", ignorenulls=True).over(so_far) for m in measures}
        | {f"after_{m}": F.expr(f"lead(`known_{m}`) IGNORE NULLS").over(within) for m in measures})
    rows = rows.join(ends, [key, "stretch"]).withColumns(
        {"next_hour": F.coalesce("next_hour", "next_first", F.col(hour) + 1)}
        | {f"before_{m}": F.coalesce(f"before_{m}", f"earlier_{m}") for m in measures}
        | {f"after_{m}": F.coalesce(f"after_{m}", f"later_{m}") for m in measures})
    every = rows.withColumn("at", F.explode(F.sequence(F.col(hour), F.col("next_hour") - 1)))

    values, filled = [], []
    for m in measures:
        before, after = F.col(f"before_{m}"), F.col(f"after_{m}")
        own = (F.col("at") == F.col(hour)) & F.col(m).isNotNull()
        share = (F.col("at") - before["hour"]) / (after["hour"] - before["hour"])
        line = before["value"] + (after["value"] - before["value"]) * share
        values.append(F.when(own, F.col(m)).otherwise(line).alias(m))
        filled.append((~own & before.isNotNull() & after.isNotNull()).alias(f"{m}_filled"))
    return every.select(key, F.col("at").alias(hour), *values, *filled)
