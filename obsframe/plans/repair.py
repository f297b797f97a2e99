"""Jobs that repair what was delivered: official spellings, and hourly series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timestamps import from_hour_number, hour_number
from obsframe.operators.repair import fill_hours, restore_spelling, spellings
from obsframe.plans.common import union_all, weather_data
from obsframe.sources.tables import NUMERIC_MEASURES, READING_FILES


def repair_reading_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the four reading files, with cities and descriptions in their official spelling.

    Times stay text and values unchanged, bad ones included, so the result can
    stand in for the files in any other job.
    """
    wd = weather_data(spark, data_dir)
    none = {"value": F.lit(None).cast("double"), "weather_description": F.lit(None).cast("string")}
    rows = union_all([
        wd.raw(measure).select(F.lit(table).alias("source"), "datetime", "city", *[
            (F.col(measure) if (name == "value") == (measure in NUMERIC_MEASURES) else empty).alias(name) for name, empty in none.items()])
        for measure, table in READING_FILES.items()])
    named = restore_spelling(rows, "city", spellings(wd.city_attributes, "City"))
    return restore_spelling(named, "weather_description", spellings(wd.vocabulary, "description"))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known city's humidity, pressure and temperature for every hour, missing ones interpolated.

    An hour's value is the mean of its readings. The series runs from the
    city's first to its last hour with a value of any measure.
    """
    wd = weather_data(spark, data_dir)
    readings = union_all([
        wd.valid(measure).select("city", hour_number("datetime").alias("hour"), *[
            (F.col(name) if name == measure else F.lit(None).cast("double")).alias(name) for name in NUMERIC_MEASURES])
        for measure in NUMERIC_MEASURES])
    known = readings.where(F.coalesce(*NUMERIC_MEASURES).isNotNull()).join(wd.cities.select("city"), "city", "left_semi")
    return fill_hours(known, NUMERIC_MEASURES).withColumn("hour", from_hour_number("hour"))
