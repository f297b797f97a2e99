"""Condition operators: categorise descriptions, count clear hours, find clear days.

A reading is clear when its description is exactly ``sky is clear``, not
clear when it is any other non-null text (misspellings and junk included),
and neither when it is null. Counting uses ``count_if`` on each predicate, so
a null description lands in neither count instead of inflating "not clear".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsframe.functions.timestamps import month_start
from obsframe.functions.weather import is_clear, is_not_clear, season_months


def classify_condition(df: DataFrame, vocabulary: DataFrame, description_col: str = "weather_description",
                       category_col: str = "category") -> DataFrame:
    """Add the category whose vocabulary text equals the description exactly.

    Unknown and null descriptions get a null category. ``vocabulary`` has
    ``description, category`` with unique descriptions; it may already be
    marked for broadcast.
    """
    v = vocabulary.select(F.col("description").alias("__vocab_text"), F.col("category").alias(category_col))
    return df.join(v, df[description_col] == v["__vocab_text"], "left").drop("__vocab_text")


def filter_description(df: DataFrame, description: str, description_col: str = "weather_description") -> DataFrame:
    """Keep rows whose description equals ``description`` exactly."""
    return df.where(F.col(description_col) == F.lit(description))


def filter_category(df: DataFrame, vocabulary: DataFrame, category: str,
                    description_col: str = "weather_description") -> DataFrame:
    """Keep rows whose description is listed under ``category`` in the vocabulary."""
    texts = vocabulary.where(F.col("category") == F.lit(category)).select(
        F.col("description").alias("__vocab_text")
    )
    return df.join(texts, df[description_col] == texts["__vocab_text"], "left_semi")


def daily_condition_hours(df: DataFrame, date_col: str = "date", city_col: str = "city",
                          description_col: str = "weather_description") -> DataFrame:
    """Per date and city: ``clear_weather_hours`` and ``not_clear_weather_hours``.

    Rows are counted, so a repeated reading counts twice. A day whose rows are
    all null still appears, with both counts zero.
    """
    d = F.col(description_col)
    return df.groupBy(date_col, city_col).agg(
        F.count_if(is_clear(d)).alias("clear_weather_hours"),
        F.count_if(is_not_clear(d)).alias("not_clear_weather_hours"),
    )


def clear_day_flag(daily: DataFrame) -> DataFrame:
    """Add ``is_clear_day``: clear hours strictly outnumber the others.

    Ties and all-null days are not clear; one clear reading alone is enough.
    """
    return daily.withColumn(
        "is_clear_day", F.col("clear_weather_hours") > F.col("not_clear_weather_hours")
    )


def monthly_clear_days(flags: DataFrame, date_col: str = "date", city_col: str = "city") -> DataFrame:
    """Per ``month_id`` (first day of the month) and city: the number of clear days.

    A month observed without any clear day gives 0; an unobserved month gives
    no row.
    """
    return flags.groupBy(month_start(date_col).alias("month_id"), F.col(city_col)).agg(
        F.count_if(F.col("is_clear_day")).alias("clear_days")
    )


def clear_day_flags(df: DataFrame, date_col: str = "date", city_col: str = "city",
                    description_col: str = "weather_description") -> DataFrame:
    """Daily clear and not-clear counts with the clear-day flag, in one step."""
    return clear_day_flag(daily_condition_hours(df, date_col, city_col, description_col))


def clear_months(df: DataFrame, season, min_days: int = 15, date_col: str = "date",
                 city_col: str = "city", description_col: str = "weather_description") -> DataFrame:
    """City-months of the season whose clear days reach ``min_days``.

    The season filter runs on the readings, before any aggregation, so only
    in-season rows are shuffled.
    """
    months = season_months(season)
    in_season = df.where(F.month(F.col(date_col)).isin(*months))
    monthly = monthly_clear_days(clear_day_flags(in_season, date_col, city_col, description_col),
                                 date_col, city_col)
    return monthly.where(F.col("clear_days") >= F.lit(min_days))


def seasons_from_monthly(monthly: DataFrame, season, min_days: int = 15, city_col: str = "city") -> DataFrame:
    """(year, city) pairs whose every season month in ``monthly`` reaches ``min_days``.

    ``monthly`` is the output of :func:`monthly_clear_days` (one row per
    observed month and city); a month without a row fails.
    """
    months = season_months(season)
    in_season = monthly.where(F.month("month_id").isin(*months))
    return (
        in_season.where(F.col("clear_days") >= F.lit(min_days))
        .groupBy(F.year("month_id").alias("year"), F.col(city_col))
        .agg(F.count_distinct(F.month("month_id")).alias("__months"))
        .where(F.col("__months") == F.lit(len(set(months))))
        .drop("__months")
    )


def every_year_from_monthly(monthly: DataFrame, season, min_days: int = 15, city_col: str = "city") -> DataFrame:
    """Cities passing :func:`seasons_from_monthly` in every available year, with that count.

    A year is available when any city has an observed season month in it,
    whatever its clear days. ``monthly`` is read twice (the available years
    and the passing seasons), so callers working on large inputs should
    materialize it first.
    """
    months = season_months(season)
    observed = monthly.where(F.month("month_id").isin(*months))
    available = observed.select(F.count_distinct(F.year("month_id"))).scalar()
    passing = seasons_from_monthly(observed, months, min_days, city_col)
    per_city = passing.groupBy(city_col).agg(F.count(F.lit(1)).alias("years"))
    return per_city.where(F.col("years") == available)


def season_monthly_clear_days(df: DataFrame, season, date_col: str = "date", city_col: str = "city",
                              description_col: str = "weather_description") -> DataFrame:
    """Clear days per observed (month, city) of the season; the season filter runs on the readings."""
    months = season_months(season)
    in_season = df.where(F.month(F.col(date_col)).isin(*months))
    return monthly_clear_days(clear_day_flags(in_season, date_col, city_col, description_col), date_col, city_col)


def clear_seasons(df: DataFrame, season, min_days: int = 15, date_col: str = "date",
                  city_col: str = "city", description_col: str = "weather_description") -> DataFrame:
    """(year, city) pairs in which every month of the season reaches ``min_days``.

    A month without rows fails. Seasons group by calendar year.
    """
    monthly = season_monthly_clear_days(df, season, date_col, city_col, description_col)
    return seasons_from_monthly(monthly, season, min_days, city_col)


def clear_every_year(df: DataFrame, season, min_days: int = 15, date_col: str = "date",
                     city_col: str = "city", description_col: str = "weather_description") -> DataFrame:
    """Cities that pass :func:`clear_seasons` in every available year.

    A year is available when any city has an in-season row in it, whatever
    the description. Output: ``city, years`` (the number of available years).
    A year in which no city passes empties the result.
    """
    monthly = season_monthly_clear_days(df, season, date_col, city_col, description_col)
    return every_year_from_monthly(monthly, season, min_days, city_col)


def longest_clear_streak(flags: DataFrame, date_col: str = "date", city_col: str = "city") -> DataFrame:
    """Per city and calendar year: the longest run of consecutive clear days.

    ``flags`` has one row per observed (date, city) with ``is_clear_day``. A
    date without rows or not clear breaks a run and runs stop at January 1.
    A running count of clear days per city-year turns each run into a
    constant ``date - count`` label (gaps and islands); the window holds one
    row per observed day of one city-year, and everything after it is two
    partial aggregations. Columns: ``city, year, longest_streak`` (0 without
    clear days) and ``streak_start`` (earliest start among the longest runs,
    null for 0).
    """
    year = F.year(F.col(date_col))
    clear = F.col("is_clear_day")
    order = Window.partitionBy(city_col, year).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.sum(F.when(clear, 1).otherwise(0)).over(order).cast("int")
    labelled = flags.select(
        F.col(city_col), year.alias("year"), F.col(date_col), clear.alias("__clear"),
        F.when(clear, F.date_sub(F.col(date_col), seen)).alias("__run"),
    )
    runs = labelled.groupBy(city_col, "year", "__run").agg(
        F.count_if("__clear").alias("__len"), F.min(F.when(F.col("__clear"), F.col(date_col))).alias("__start")
    )
    # Longest first, then earliest: the largest (length, -start) pair.
    best = runs.groupBy(city_col, "year").agg(
        F.max(F.struct(F.col("__len"), F.negative(F.unix_date(F.col("__start"))).alias("__neg"),
                       F.col("__start"))).alias("__best")
    )
    return best.select(
        F.col(city_col),
        F.col("year").cast("int").alias("year"),
        F.col("__best.__len").cast("int").alias("longest_streak"),
        F.col("__best.__start").alias("streak_start"),
    )
