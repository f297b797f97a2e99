"""Structured Streaming versions of the incremental reports.

Readings arrive as new Parquet files in a folder, in any order and any
batches. No job uses a watermark, because a watermark would drop rows that
arrive later than it allows; state therefore grows with the number of keys
(cities times days or months), never with the number of readings.

Every job checkpoints to its own folder, so a restart after a stop resumes
from the last committed batch: stateless jobs write through Spark's
exactly-once file sink, and the others write each batch's updated keys to
a :class:`~obsframe.streaming.changelog.ChangeLog`, whose per-batch folders
are rewritten identically when a batch is replayed.

Each ``start_*`` function starts the streaming queries and returns them;
each ``run_*`` function runs one to completion over what is available and
returns the resulting table, which is how the reports are produced in batch
settings and tested.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from obsframe.functions.columns import nan_to_null
from obsframe.functions.timestamps import (
    is_valid_reading_time,
    month_start,
    reading_time_value,
    utc_date,
)
from obsframe.functions.weather import SPRING_MONTHS, is_clear, is_not_clear
from obsframe.operators.joins import city_dimension, enrich_country, spread_lookup
from obsframe.operators.stats import stat_columns
from obsframe.sources.scratch import fresh_work_dir
from obsframe.sources.tables import (
    CITY_ATTRIBUTES_SCHEMA,
    NUMERIC_MEASURES,
    READING_FILES,
    read_table,
    reading_schema,
    table_path,
)
from obsframe.streaming.changelog import ChangeLog


@dataclass
class StreamRun:
    """Started streaming queries and where their results go."""

    queries: list[StreamingQuery]
    outputs: dict[str, str]
    logs: dict[str, ChangeLog] = field(default_factory=dict)

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


# Sources ----------------------------------------------------------------------


def reading_stream(spark: SparkSession, source: str, measure: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw reading rows from a Parquet table that grows by new files.

    ``source`` is a folder of part files, a single file, or a pattern of such
    paths. A column that the files there at the start lack is an error.
    """
    try:
        read_table(spark, source, reading_schema(measure))
    except AnalysisException as error:
        # A stream may start before its first file arrives.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    reader = spark.readStream.schema(reading_schema(measure))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only from a pattern, so the path's last letter becomes one.
    path = source.rstrip("/")
    return reader.parquet(path if any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]")


def _valid(raw: DataFrame, measure: str) -> DataFrame:
    out = raw.where(is_valid_reading_time("datetime")).withColumn("datetime", reading_time_value("datetime"))
    if measure in NUMERIC_MEASURES:
        out = out.withColumn(measure, nan_to_null(measure))
    return out


def _writer(df: DataFrame, checkpoint: str, trigger: dict) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def _cities(spark: SparkSession, city_attributes_path: str) -> DataFrame:
    return city_dimension(read_table(spark, city_attributes_path, CITY_ATTRIBUTES_SCHEMA))


# Stateless jobs ---------------------------------------------------------------


def start_clean_readings(spark: SparkSession, source: str, clean_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamRun:
    """Validate arriving temperature readings: valid rows to ``clean_dir``, the rest to ``quarantine_dir``.

    Clean rows have ``datetime`` (parsed, UTC wall-clock), ``city`` and
    ``temperature`` (NaN as null). Quarantined rows keep ``raw_datetime``,
    ``city`` and the raw ``temperature``. Both outputs use the file sink,
    which commits each batch exactly once.
    """
    trigger = trigger or {"availableNow": True}
    raw = reading_stream(spark, source, "temperature", max_files_per_trigger)
    clean = _valid(raw, "temperature").select("datetime", "city", "temperature")
    bad = raw.where(~is_valid_reading_time("datetime")).select(
        F.col("datetime").alias("raw_datetime"), "city", "temperature"
    )
    q1 = _writer(clean, f"{checkpoint_dir}/clean", trigger).format("parquet").option("path", clean_dir) \
        .outputMode("append").start()
    q2 = _writer(bad, f"{checkpoint_dir}/quarantine", trigger).format("parquet").option("path", quarantine_dir) \
        .outputMode("append").start()
    return StreamRun([q1, q2], {"clean": clean_dir, "quarantine": quarantine_dir})


def start_enrich_country(spark: SparkSession, source: str, city_attributes_path: str, out_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamRun:
    """Attach each arriving humidity reading's country from the static city dimension.

    A stream-static join against the deduplicated dimension; output appended through the file sink.
    """
    trigger = trigger or {"availableNow": True}
    raw = reading_stream(spark, source, "humidity", max_files_per_trigger)
    rows = enrich_country(_valid(raw, "humidity"), _cities(spark, city_attributes_path))
    out = rows.select("datetime", "city", "humidity", "country")
    q = _writer(out, checkpoint_dir, trigger).format("parquet").option("path", out_dir) \
        .outputMode("append").start()
    return StreamRun([q], {"enriched": out_dir})


# Stateful jobs ----------------------------------------------------------------


def _daily_counts(valid: DataFrame) -> DataFrame:
    d = F.col("weather_description")
    return valid.groupBy(utc_date("datetime").alias("date"), "city").agg(
        F.count_if(is_clear(d)).alias("clear_weather_hours"),
        F.count_if(is_not_clear(d)).alias("not_clear_weather_hours"),
    )


def start_daily_condition_hours(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                                snapshot_every: int | None = 50) -> StreamRun:
    """Keep per (UTC date, city) clear and not-clear description counts current."""
    trigger = trigger or {"availableNow": True}
    valid = _valid(reading_stream(spark, source, "weather_description", max_files_per_trigger),
                   "weather_description")
    counts = _daily_counts(valid)
    log = ChangeLog(out_dir, ["date", "city"], counts.schema, snapshot_every=snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    q = _writer(counts, checkpoint_dir, trigger).outputMode("update").foreachBatch(sink).start()
    return StreamRun([q], {"daily": out_dir}, {"daily": log})


def start_monthly_clear_days(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None,
                             months: tuple[int, ...] | None = None, min_days: int | None = None,
                             snapshot_every: int | None = 50) -> StreamRun:
    """Keep per (UTC month, city) clear-day counts current as description readings arrive.

    Readings are first counted per (date, city) by Spark's stateful
    aggregation (partially aggregated before the shuffle). Each batch's
    changed days go to a daily change log partitioned by month; the months
    they touch are then recounted from the daily log, reading only those
    month partitions, and written to the monthly change log. A late row can
    therefore turn a day from clear to not clear and back.

    ``snapshot_every`` sets how often each change log writes a full snapshot
    that later reads start from. With ``months`` only readings of those UTC
    months count; with
    ``min_days`` a city-month belongs to the result only while its clear
    days reach that number, and leaves it when they no longer do.
    """
    trigger = trigger or {"availableNow": True}
    valid = _valid(reading_stream(spark, source, "weather_description", max_files_per_trigger),
                   "weather_description")
    if months:
        valid = valid.where(F.month("datetime").isin(*months))
    daily_log = ChangeLog(f"{out_dir}/daily", ["date", "city"], "date date, city string, clear_weather_hours long, "
                          "not_clear_weather_hours long, month_id date", partition_by=["month_id"],
                          snapshot_every=snapshot_every)
    monthly_log = ChangeLog(f"{out_dir}/monthly", ["month_id", "city"], "month_id date, city string, clear_days long",
                            snapshot_every=snapshot_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("month_id", month_start("date")).persist()
        try:
            daily_log.write(changed, batch_id)
            touched = [r[0] for r in changed.select("month_id").distinct().collect()]
            if not touched:
                return
            keys = changed.select("month_id", "city").distinct()
            days = daily_log.current(batch.sparkSession, F.col("month_id").isin(*touched), keys)
            recount = (
                days.groupBy("month_id", "city")
                .agg(F.count_if(F.col("clear_weather_hours") > F.col("not_clear_weather_hours")).alias("clear_days"))
            )
            present = None if min_days is None else F.col("clear_days") >= F.lit(min_days)
            monthly_log.write(recount, batch_id, present)
        finally:
            changed.unpersist()

    q = _writer(_daily_counts(valid), checkpoint_dir, trigger).outputMode("update").foreachBatch(sink).start()
    return StreamRun([q], {"monthly": f"{out_dir}/monthly"}, {"daily": daily_log, "monthly": monthly_log})


def start_country_temperature_monthly(spark: SparkSession, source: str, city_attributes_path: str,
                                      out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                                      max_files_per_trigger: int | None = None,
                                      snapshot_every: int | None = 50) -> StreamRun:
    """Keep monthly temperature statistics per country current as readings arrive."""
    trigger = trigger or {"availableNow": True}
    valid = _valid(reading_stream(spark, source, "temperature", max_files_per_trigger), "temperature")
    rows = spread_lookup(valid, valid["city"], _cities(spark, city_attributes_path).select("city", "country"))
    stats = rows.groupBy("country", month_start("datetime").alias("month")).agg(
        *stat_columns(F.col("temperature"), "temperature"), F.count("temperature").alias("readings")
    )
    log = ChangeLog(out_dir, ["country", "month"], stats.schema, snapshot_every=snapshot_every)
    q = _writer(stats, checkpoint_dir, trigger).outputMode("update") \
        .foreachBatch(lambda b, i: log.write(b, i)).start()
    return StreamRun([q], {"monthly": out_dir}, {"monthly": log})


def start_hourly_city_temperature(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None, max_files_per_trigger: int | None = None,
                                  snapshot_every: int | None = 50) -> StreamRun:
    """Per city and one-hour event-time window: temperature statistics, updated as readings arrive.

    There are nearly as many windows as readings, too many to keep in a
    stream's state. Each batch is summed by itself and logged, and readers of
    the log add up a window's sums.
    """
    trigger = trigger or {"availableNow": True}
    valid = _valid(reading_stream(spark, source, "temperature", max_files_per_trigger), "temperature")
    t = F.col("temperature")
    rows = valid.select("city", F.window("datetime", "1 hour")["start"].alias("window_start"), "temperature")
    log = ChangeLog(
        out_dir, ["city", "window_start"], "city string, window_start timestamp_ntz, total double, measured long, "
        "min_temperature double, max_temperature double, readings long", snapshot_every=snapshot_every,
        merge={"total": F.sum, "measured": F.sum, "min_temperature": F.min, "max_temperature": F.max, "readings": F.sum},
        results=[F.try_divide("total", "measured").alias("mean_temperature"), F.col("min_temperature"), F.col("max_temperature"),
                 F.col("readings")])

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("city", "window_start").agg(
            F.sum(t).alias("total"), F.count(t).alias("measured"), F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"), F.count(F.lit(1)).alias("readings")), batch_id)

    q = _writer(rows, checkpoint_dir, trigger).foreachBatch(sink).start()
    return StreamRun([q], {"hourly": out_dir}, {"hourly": log})


def start_reading_coverage_daily(spark: SparkSession, sources: dict[str, str], out_dir: str,
                                 checkpoint_dir: str, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None,
                                 snapshot_every: int | None = 50) -> StreamRun:
    """Per city and UTC day: rows received so far from each of the four reading files.

    ``sources`` maps each measure (humidity, pressure, temperature,
    weather_description) to the folder its files arrive in; the four streams
    are unioned and counted in one stateful aggregation.
    """
    trigger = trigger or {"availableNow": True}
    parts = []
    for measure, table in READING_FILES.items():
        raw = reading_stream(spark, sources[measure], measure, max_files_per_trigger)
        parts.append(_valid(raw, measure).select(F.lit(table).alias("source"), "datetime", "city"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("city", utc_date("datetime").alias("date")).agg(
        *[
            F.count_if(F.col("source") == F.lit(table)).alias(f"{table.removesuffix('_readings')}_rows")
            for table in READING_FILES.values()
        ]
    )
    log = ChangeLog(out_dir, ["city", "date"], counts.schema, snapshot_every=snapshot_every)
    q = _writer(counts, checkpoint_dir, trigger).outputMode("update") \
        .foreachBatch(lambda b, i: log.write(b, i)).start()
    return StreamRun([q], {"coverage": out_dir}, {"coverage": log})


# Run-to-completion jobs over a data folder -----------------------------------


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    work = fresh_work_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings validated as a stream; the clean table once all rows have arrived."""
    out, ckpt = _paths(spark, "stream_clean_readings")
    run = start_clean_readings(spark, table_path(data_dir, "temperature_readings"), f"{out}/clean",
                               f"{out}/quarantine", ckpt)
    run.await_all()
    return spark.read.parquet(run.outputs["clean"])


def stream_enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity readings enriched with their country as a stream; the appended table at the end."""
    out, ckpt = _paths(spark, "stream_enrich_country")
    run = start_enrich_country(spark, table_path(data_dir, "humidity_readings"),
                               table_path(data_dir, "city_attributes"), out, ckpt)
    run.await_all()
    return spark.read.parquet(out)


def stream_daily_condition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day clear and not-clear counts maintained from a description stream."""
    out, ckpt = _paths(spark, "stream_daily_condition_hours")
    run = start_daily_condition_hours(spark, table_path(data_dir, "description_readings"), out, ckpt)
    run.await_all()
    return run.logs["daily"].current(spark).select(
        "date", "city", "clear_weather_hours", "not_clear_weather_hours"
    )


def stream_monthly_clear_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month clear-day counts maintained from a description stream."""
    out, ckpt = _paths(spark, "stream_monthly_clear_days")
    run = start_monthly_clear_days(spark, table_path(data_dir, "description_readings"), out, ckpt)
    run.await_all()
    return run.logs["monthly"].current(spark).select("month_id", "city", "clear_days")


def stream_clear_spring_months(spark: SparkSession, data_dir: str, min_days: int = 16) -> DataFrame:
    """Spring city-months with at least ``min_days`` clear days, kept current from a description stream."""
    out, ckpt = _paths(spark, "stream_clear_spring_months")
    run = start_monthly_clear_days(spark, table_path(data_dir, "description_readings"), out, ckpt,
                                   months=SPRING_MONTHS, min_days=min_days)
    run.await_all()
    return run.logs["monthly"].current(spark).select("month_id", "city", "clear_days")


def stream_country_temperature_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country temperature statistics maintained from a temperature stream."""
    out, ckpt = _paths(spark, "stream_country_temperature_monthly")
    run = start_country_temperature_monthly(spark, table_path(data_dir, "temperature_readings"),
                                            table_path(data_dir, "city_attributes"), out, ckpt)
    run.await_all()
    return run.logs["monthly"].current(spark).select(
        "country", "month", "mean_temperature", "stddev_temperature", "min_temperature",
        "max_temperature", "readings",
    )


def stream_hourly_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-city temperature statistics maintained from a temperature stream."""
    out, ckpt = _paths(spark, "stream_hourly_city_temperature")
    run = start_hourly_city_temperature(spark, table_path(data_dir, "temperature_readings"), out, ckpt)
    run.await_all()
    return run.logs["hourly"].current(spark).select(
        "city", "window_start", "mean_temperature", "min_temperature", "max_temperature", "readings"
    )


def stream_reading_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-city row counts of the four files, maintained from four streams."""
    out, ckpt = _paths(spark, "stream_reading_coverage_daily")
    sources = {m: table_path(data_dir, t) for m, t in READING_FILES.items()}
    run = start_reading_coverage_daily(spark, sources, out, ckpt)
    run.await_all()
    return run.logs["coverage"].current(spark).select(
        "city", "date", "humidity_rows", "pressure_rows", "temperature_rows", "description_rows"
    )
