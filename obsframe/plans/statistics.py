"""Statistics jobs: mean, sample stddev, min and max per place and period.

Country statistics pool every reading of a country's cities (repeats
included); they are not averages of city averages. Readings are first summed
per city and period, and only these sums meet the cities' countries, so the
join handles few rows however many readings a city has. Jobs that put several
measures side by side union the three reading files into one long table and
aggregate once with conditional aggregates, instead of aggregating each file
and joining the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timestamps import month_start, period_start
from obsframe.operators.joins import spread_lookup
from obsframe.operators.shape import unpivot_wide
from obsframe.operators.stats import merged_stats, period_stats, pooled_stats, reading_sums
from obsframe.plans.common import WeatherData, log_preview, weather_data

STAT_MEASURES = ("humidity", "temperature", "pressure")


def _long_numeric(wd: WeatherData, measures=STAT_MEASURES) -> DataFrame:
    """Valid numeric readings of several files as ``measure, datetime, city, value``."""
    parts = [
        wd.valid(m).select(F.lit(m).alias("measure"), "datetime", "city", F.col(m).alias("value"))
        for m in measures
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_sums(spark: SparkSession, data_dir: str, unit: str, measures=STAT_MEASURES) -> DataFrame:
    """Readings summed per measure, city and period (``unit``), with the city's country."""
    wd = weather_data(spark, data_dir)
    long = _long_numeric(wd, measures).withColumn(unit, period_start("datetime", unit))
    return wd.with_country(reading_sums(long, ["city", unit]))


def country_stats(spark: SparkSession, data_dir: str, unit: str, anchor: str | None = "humidity") -> DataFrame:
    """Per country and period (``unit``): statistics of humidity, temperature and pressure.

    With the default anchor the rows are the humidity groups and the other
    measures attach by plain equality, so the null-country row carries
    humidity statistics only; ``anchor=None`` keeps every group of any
    measure and lets null countries match.
    """
    return merged_stats(country_sums(spark, data_dir, unit), ["country", unit], STAT_MEASURES, anchor=anchor)


def country_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC month (first day): the three measures' statistics. Logs a preview."""
    result = country_stats(spark, data_dir, "month")
    return log_preview(result, [F.col("country").asc_nulls_first(), "month"], 10, "monthly country statistics")


def country_statistics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly country statistics as rows: ``country, month, statistic, value``, nulls included."""
    return unpivot_wide(country_stats(spark, data_dir, "month"), ["country", "month"], "statistic", "value")


def country_stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC year (January 1): the three measures' statistics. Logs a preview."""
    result = country_stats(spark, data_dir, "year")
    return log_preview(result, [F.col("country").asc_nulls_first(), "year"], 10, "yearly country statistics")


def country_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC day: the three measures' statistics."""
    return country_stats(spark, data_dir, "day")


def combine_stats_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country statistics keeping every (country, month) any measure has."""
    return country_stats(spark, data_dir, "month", anchor=None)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` monthly country statistics rows, ordered by country (nulls first), month."""
    stats = country_stats(spark, data_dir, "month")
    return stats.orderBy(F.col("country").asc_nulls_first(), F.col("month").asc()).limit(n)


def country_stats_local_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and local month: statistics of the three measures in each city's own calendar.

    A reading's month is the first day of the month of its local time in the
    city's zone, so readings near midnight at a month's end land in the month
    the city itself was in. Readings of cities without a zone are left out;
    every (country, local month) that any measure has appears, null country
    as a group of its own.
    """
    wd = weather_data(spark, data_dir)
    local = wd.with_local_time(_long_numeric(wd)).withColumn("local_month", month_start("local_datetime"))
    sums = wd.with_country(reading_sums(local, ["city", "local_month"]))
    return merged_stats(sums, ["country", "local_month"], STAT_MEASURES)


def city_stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city text and UTC year: the three measures' statistics, any measure's groups kept."""
    wd = weather_data(spark, data_dir)
    long = _long_numeric(wd).withColumn("year", period_start("datetime", "year"))
    return pooled_stats(long, ["city", "year"], STAT_MEASURES, anchor=None)


def period_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC hour: humidity statistics.

    Most cities have one reading an hour, so sums per city would save nothing:
    the readings meet their countries first and are shuffled once.
    """
    wd = weather_data(spark, data_dir)
    readings = wd.valid("humidity")
    placed = spread_lookup(readings, readings["city"], wd.cities.select("city", "country"))
    return period_stats(placed, ["country"], "humidity", "hour")


def period_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day: temperature statistics."""
    wd = weather_data(spark, data_dir)
    return period_stats(wd.valid("temperature"), ["city"], "temperature", "day")


def period_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC month: pressure statistics (implausible values kept)."""
    wd = weather_data(spark, data_dir)
    return period_stats(wd.valid("pressure"), ["city"], "pressure", "month")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per country and UTC month: exact count, approximate median and 90th percentile.

    ``percentile_approx`` merges per-task summaries, so the hottest country is
    summarised in every task before the shuffle; rank error is at most
    ``1/accuracy`` of the group size (0.1 % by default), and each summary's
    size depends on ``accuracy``, not on the number of readings.
    """
    wd = weather_data(spark, data_dir)
    temps = wd.with_country(wd.valid("temperature").where(F.col("temperature").isNotNull()))
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    out = temps.groupBy("country", period_start("datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("__q")
    )
    return out.select(
        "country", "month", "readings",
        F.col("__q")[0].alias("median_temperature"), F.col("__q")[1].alias("p90_temperature"),
    )


def approx_reporting_cities(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per country and UTC day: HyperLogLog++ estimate of distinct reporting city texts.

    With ``rsd=0.02`` each group keeps 4,096 registers (about 3 KB) and the
    standard error is about 1.6 %, so an estimate is off by more than 5 % in
    roughly one group in 500; small counts are nearly exact.
    """
    wd = weather_data(spark, data_dir)
    city_days = wd.valid("temperature").select("city", period_start("datetime", "day").alias("date")).distinct()
    return wd.with_country(city_days).groupBy("country", "date").agg(
        F.approx_count_distinct("city", rsd).alias("approx_cities")
    )
