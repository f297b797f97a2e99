"""Statistics: per-period mean, sample stddev, min and max, and the seasonal range.

All aggregates are Spark built-ins with partial (map-side) aggregation, so a
city or country holding a large share of the readings never sends its raw
rows through one task: each task pre-aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timestamps import period_start
from obsframe.functions.weather import COLD_MONTHS, HOT_MONTHS

STAT_PREFIXES = ("mean", "stddev", "min", "max")


def stat_columns(value: Column, name: str) -> list[Column]:
    """``mean_<name>``, ``stddev_<name>`` (sample), ``min_<name>``, ``max_<name>``.

    Nulls are ignored; the sample stddev of a single value is null.
    """
    return [
        F.avg(value).alias(f"mean_{name}"),
        F.stddev_samp(value).alias(f"stddev_{name}"),
        F.min(value).alias(f"min_{name}"),
        F.max(value).alias(f"max_{name}"),
    ]


def period_stats(df: DataFrame, dimensions: Sequence[str], measure: str, unit: str,
                 ts_col: str = "datetime") -> DataFrame:
    """Statistics of ``measure`` per dimensions and period bucket.

    The bucket column is named after ``unit`` (hour, day, month or year) and
    comes right after the dimensions. An all-null group stays, with null
    statistics.
    """
    bucket = period_start(ts_col, unit).alias(unit.lower())
    dims = [d for d in dimensions if d != unit.lower()]
    return df.groupBy(*dims, bucket).agg(*stat_columns(F.col(measure), measure))


def _pooled_aggregates(measures: Sequence[str], measure_col: str, value_col: str) -> list[Column]:
    m = F.col(measure_col)
    v = F.col(value_col)
    aggs: list[Column] = []
    for name in measures:
        aggs.append(F.count_if(m == F.lit(name)).alias(f"__rows_{name}"))
        aggs.extend(stat_columns(F.when(m == F.lit(name), v), name))
    return aggs


def _anchored(grouped: DataFrame, keys: Sequence[str], measures: Sequence[str], anchor: str | None) -> DataFrame:
    if anchor is None:
        return grouped.drop(*[f"__rows_{n}" for n in measures])
    if anchor not in measures:
        raise ValueError(f"anchor {anchor!r} is not among the measures {list(measures)}")
    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()
    out = grouped.where(F.col(f"__rows_{anchor}") > 0)
    for name in measures:
        if name == anchor:
            continue
        out = out.withColumns(
            {f"{p}_{name}": F.when(~any_null_key, F.col(f"{p}_{name}")) for p in STAT_PREFIXES}
        )
    return out.drop(*[f"__rows_{n}" for n in measures])


def pooled_stats(long_df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 anchor: str | None = None, measure_col: str = "measure",
                 value_col: str = "value") -> DataFrame:
    """Statistics of several measures side by side from one long table, in one aggregation.

    ``long_df`` holds one row per reading with the measure's name in
    ``measure_col`` and its value in ``value_col``. Grouping once on ``keys``
    with conditional aggregates replaces one aggregation per measure plus the
    joins that would put them side by side.

    With ``anchor=None`` every key found for any measure appears and null keys
    form groups of their own. With an anchor measure the result has the
    anchor's groups only, and the other measures' statistics are null where a
    key is null, as a left join on plain equality would leave them.
    """
    m = F.col(measure_col)
    grouped = long_df.where(m.isin(*measures)).groupBy(*keys).agg(
        *_pooled_aggregates(measures, measure_col, value_col)
    )
    return _anchored(grouped, keys, measures, anchor)


#: A usual value of each measure. Deviations are summed around it, so that squares keep their digits.
USUAL_VALUES = {"humidity": 50.0, "temperature": 288.0, "pressure": 1013.0}


def reading_sums(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summaries per ``measure`` and keys that :func:`merged_stats` can put together for larger groups.

    ``long_df`` has ``measure`` and ``value``; null values count as rows only.
    """
    usual = F.coalesce(*[F.when(F.col("measure") == name, value) for name, value in USUAL_VALUES.items()], F.lit(0.0))
    off = F.col("value") - usual
    return long_df.groupBy("measure", *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("values"), F.sum(off).alias("off"),
        F.sum(off * off).alias("off_squared"), F.min("value").alias("lowest"), F.max("value").alias("highest"))


def merged_stats(sums: DataFrame, keys: Sequence[str], measures: Sequence[str], anchor: str | None = None) -> DataFrame:
    """:func:`pooled_stats` from the summaries of smaller groups.

    The result is that of pooling the readings themselves, so readings can be
    summed per city first and meet a city's attributes only afterwards.
    """
    aggs = []
    for name in measures:
        own = F.col("measure") == name
        aggs += [F.sum(F.when(own, F.col(c)).otherwise(0)).alias(f"__{c}_{name}") for c in ("rows", "values")]
        aggs += [F.sum(F.when(own, F.col(c))).alias(f"__{c}_{name}") for c in ("off", "off_squared")]
        aggs += [F.min(F.when(own, F.col("lowest"))).alias(f"min_{name}"),
                 F.max(F.when(own, F.col("highest"))).alias(f"max_{name}")]
    stats = []
    for name in measures:
        values, off, squared = (F.col(f"__{c}_{name}") for c in ("values", "off", "off_squared"))
        low, high = F.col(f"min_{name}"), F.col(f"max_{name}")
        spread = F.greatest(squared - off * off / values, F.lit(0.0))
        stats += [
            F.col(f"__rows_{name}"),
            F.when(values > 0, off / values + USUAL_VALUES.get(name, 0.0)).alias(f"mean_{name}"),
            F.when(values > 1, F.when(low == high, 0.0).otherwise(F.sqrt(spread / (values - 1)))).alias(f"stddev_{name}"),
            low, high]
    return _anchored(sums.groupBy(*keys).agg(*aggs).select(*keys, *stats), keys, measures, anchor)


def seasonal_range(df: DataFrame, keys: Sequence[str] = ("city",), value_col: str = "temperature",
                   local_col: str = "local_datetime", hot_months=HOT_MONTHS,
                   cold_months=COLD_MONTHS, window: Column | None = None) -> DataFrame:
    """Per local year and keys: ``hot_mean``, ``cold_mean`` and ``temperature_range``.

    The year and months come from the local time column. ``window`` is an
    optional row condition (for instance a clock window); it is applied inside
    the conditional averages rather than as a separate filter, so the local
    time is computed once per row and shared by the key, the months and the
    window. Rows with a null value are ignored by the means; a key-year
    lacking either season is dropped.
    """
    local = F.col(local_col)
    month = F.month(local)
    v = F.col(value_col)
    keep = F.lit(True) if window is None else window
    grouped = df.groupBy(F.year(local).alias("year"), *keys).agg(
        F.avg(F.when(keep & month.isin(*hot_months), v)).alias("hot_mean"),
        F.avg(F.when(keep & month.isin(*cold_months), v)).alias("cold_mean"),
    )
    return grouped.where(F.col("hot_mean").isNotNull() & F.col("cold_mean").isNotNull()).withColumn(
        "temperature_range", F.abs(F.col("hot_mean") - F.col("cold_mean"))
    )
