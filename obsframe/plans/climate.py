"""Climate jobs: heat waves, departures from a city's usual months, and measures by condition.

Readings are reduced to one row per city and day, month or category before
any window or lookup, so no task holds the readings of a whole city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.functions.timestamps import month_start
from obsframe.operators.conditions import classify_condition
from obsframe.plans.common import by_city_month, union_all, weather_data
from obsframe.sources.tables import NUMERIC_MEASURES


def temperature_anomalies_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC month: the mean temperature and how far it is from that city's usual one.

    The usual temperature is the mean of the city's means of the same calendar
    month, every year weighing the same.
    """
    temps = weather_data(spark, data_dir).valid("temperature").where(F.col("temperature").isNotNull())
    monthly = temps.groupBy("city", month_start("datetime").alias("month")).agg(
        F.avg("temperature").alias("mean_temperature"), F.count(F.lit(1)).alias("readings"))
    years = Window.partitionBy("city", F.month("month"))
    return (
        monthly.withColumn("normal_temperature", F.avg("mean_temperature").over(years))
        .withColumn("years", F.count(F.lit(1)).over(years))
        .withColumn("anomaly", F.col("mean_temperature") - F.col("normal_temperature"))
    )


def heat_waves(spark: SparkSession, data_dir: str, hotter_than: int = 95, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` consecutive hot local dates per city.

    A date is hot when its highest temperature exceeds that of at least
    ``hotter_than`` percent of all the city's dates. A date without readings
    ends a run; the end of a month or year doesn't.
    """
    wd = weather_data(spark, data_dir)
    local = wd.with_local_time(wd.valid("temperature").where(F.col("temperature").isNotNull()))
    daily = local.groupBy("city", F.col("local_datetime").cast("date").alias("date")).agg(
        F.max("temperature").alias("highest"))
    city = Window.partitionBy("city")
    cooler_dates = F.rank().over(city.orderBy("highest")) - 1
    hot = (
        daily.select("city", "date", "highest", cooler_dates.alias("cooler"), F.count(F.lit(1)).over(city).alias("dates"))
        .where(F.col("cooler") * 100 >= F.col("dates") * hotter_than)
    )
    # Consecutive dates less their place in order give the same date.
    run = F.date_sub("date", F.row_number().over(city.orderBy("date")))
    return (
        hot.withColumn("run", run).groupBy("city", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
             F.count(F.lit(1)).cast("int").alias("days"), F.max("highest").alias("max_temperature"))
        .where(F.col("days") >= least_days).drop("run")
    )


def measures_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and condition category: mean humidity, pressure and temperature while it was reported.

    Each description reading counts with the values that its city has for the
    same second, several values of one measure as their mean.
    """
    wd = weather_data(spark, data_dir)
    described = classify_condition(wd.valid("weather_description"), wd.vocabulary).where(F.col("category").isNotNull())
    none = {"category": F.lit(None).cast("string"), "measure": F.lit(None).cast("string"), "value": F.lit(None).cast("double")}
    rows = union_all([described.select("city", "datetime", "category", none["measure"].alias("measure"), none["value"].alias("value"))] + [
        wd.valid(m).select("city", "datetime", none["category"].alias("category"), F.lit(m).alias("measure"), F.col(m).alias("value"))
        for m in NUMERIC_MEASURES])
    same_time = Window.partitionBy("city", "month", "datetime")
    means_then = {m: F.avg(F.when(F.col("measure") == m, F.col("value"))).over(same_time) for m in NUMERIC_MEASURES}
    measured = by_city_month(rows).withColumns(means_then).where(F.col("category").isNotNull())
    per_city = measured.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(m).alias(f"sum_{m}") for m in NUMERIC_MEASURES], *[F.count(m).alias(f"count_{m}") for m in NUMERIC_MEASURES])
    means = [F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"mean_{m}") for m in ("humidity", "pressure", "temperature")]
    return wd.with_country(per_city).groupBy("country", "category").agg(F.sum("readings").alias("readings"), *means)
