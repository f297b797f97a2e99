"""Clear-sky jobs over description readings (UTC dates).

Each job takes a Spark session and a data folder holding the weather tables
and returns a DataFrame; nothing runs until the caller acts on it, except the
bounded size checks of lookup tables and the logged previews noted below.

The chain is always: valid readings -> per (date, city) clear and not-clear
counts -> clear-day flag -> per (month, city) clear days. The first step
shrinks each city-day to one row before any later shuffle, so a city with a
dense sensor network costs no more downstream than any other city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.functions.timestamps import month_start, utc_date
from obsframe.functions.weather import SPRING_MONTHS, HOT_MONTHS
from obsframe.operators import conditions as cond
from obsframe.operators.ranking import top_k_per_group
from obsframe.plans.common import WeatherData, log_preview, weather_data
from obsframe.sources.scratch import materialize


def _descriptions(wd: WeatherData) -> DataFrame:
    return wd.valid("weather_description").withColumn("date", utc_date("datetime"))


def daily_condition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and city: clear and not-clear description readings."""
    return cond.daily_condition_hours(_descriptions(weather_data(spark, data_dir)))


def clear_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and city: the counts and whether the day counts as clear."""
    return cond.clear_day_flags(_descriptions(weather_data(spark, data_dir)))


def monthly_clear_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month and city: the number of clear days (0 when none)."""
    flags = cond.clear_day_flags(_descriptions(weather_data(spark, data_dir)))
    return cond.monthly_clear_days(flags)


def clear_spring_months(spark: SparkSession, data_dir: str, min_days: int = 16) -> DataFrame:
    """Spring city-months with more than 15 clear days (at least ``min_days``).

    Logs a preview of the first 10 rows.
    """
    wd = weather_data(spark, data_dir)
    result = cond.clear_months(_descriptions(wd), SPRING_MONTHS, min_days)
    return log_preview(result, ["month_id", "city"], 10, "clear spring months")


def clear_hot_months(spark: SparkSession, data_dir: str, min_days: int = 15) -> DataFrame:
    """Hot-season (June-September) city-months with at least ``min_days`` clear days."""
    return cond.clear_months(_descriptions(weather_data(spark, data_dir)), HOT_MONTHS, min_days)


def clear_spring_seasons(spark: SparkSession, data_dir: str, min_days: int = 15) -> DataFrame:
    """City-years in which March, April and May each have at least ``min_days`` clear days."""
    seasons = cond.clear_seasons(_descriptions(weather_data(spark, data_dir)), SPRING_MONTHS, min_days)
    return seasons.select(F.col("year").cast("int").alias("year"), "city")


def clear_hot_seasons(spark: SparkSession, data_dir: str, min_days: int = 15) -> DataFrame:
    """City-years in which June, July, August and September each have at least ``min_days`` clear days."""
    seasons = cond.clear_seasons(_descriptions(weather_data(spark, data_dir)), HOT_MONTHS, min_days)
    return seasons.select(F.col("year").cast("int").alias("year"), "city")


def clear_spring_every_year(spark: SparkSession, data_dir: str, min_days: int = 15) -> DataFrame:
    """Cities passing the spring test in every available year, with that number of years.

    The spring month counts (one row per observed city-month) are materialized
    once, because both the available years and the passing seasons read them.
    """
    wd = weather_data(spark, data_dir)
    monthly = materialize(cond.season_monthly_clear_days(_descriptions(wd), SPRING_MONTHS))
    return cond.every_year_from_monthly(monthly, SPRING_MONTHS, min_days)


def category_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, UTC month and condition category: the number of readings."""
    wd = weather_data(spark, data_dir)
    labelled = cond.classify_condition(wd.valid("weather_description"), wd.vocabulary)
    return (
        labelled.where(F.col("category").isNotNull())
        .groupBy("city", month_start("datetime").alias("month_id"), "category")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def condition_mix_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, UTC year and category: readings and their share of the country-year.

    Readings are counted per (city, year, category) first, then the few rows
    per city get their country; the share is a window over at most seven
    category rows per country-year.
    """
    wd = weather_data(spark, data_dir)
    labelled = cond.classify_condition(wd.valid("weather_description"), wd.vocabulary)
    per_city = (
        labelled.where(F.col("category").isNotNull())
        .groupBy("city", F.year("datetime").alias("year"), "category")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    per_country = (
        wd.with_country(per_city)
        .groupBy("country", "year", "category")
        .agg(F.sum("hours").alias("hours"))
    )
    total = F.sum("hours").over(Window.partitionBy("country", "year"))
    return per_country.select(
        "country", "year", "category", "hours", (F.col("hours") / total).alias("share")
    )


def clear_days_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC month: clear days summed over its cities and reporting cities."""
    wd = weather_data(spark, data_dir)
    monthly = cond.monthly_clear_days(cond.clear_day_flags(_descriptions(wd)))
    return (
        wd.with_country(monthly)
        .groupBy("country", "month_id")
        .agg(F.sum("clear_days").alias("clear_days"), F.count(F.lit(1)).alias("cities"))
    )


def longest_clear_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC year: the longest run of consecutive clear days and its first date."""
    flags = cond.clear_day_flags(_descriptions(weather_data(spark, data_dir)))
    return cond.longest_clear_streak(flags)


def clearest_cities_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per country and year: the ``k`` cities with the most clear spring days."""
    wd = weather_data(spark, data_dir)
    spring = _descriptions(wd).where(F.month("date").isin(*SPRING_MONTHS))
    flags = cond.clear_day_flags(spring)
    per_city = flags.groupBy("city", F.year("date").alias("year")).agg(
        F.count_if("is_clear_day").alias("spring_clear_days")
    )
    ranked = top_k_per_group(wd.with_country(per_city), ["country", "year"], "spring_clear_days", k)
    return ranked.select("country", "year", "rank", "city", "spring_clear_days")
