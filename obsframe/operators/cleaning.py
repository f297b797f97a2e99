"""Data-quality operators: validate reading times, null out NaN, split off bad rows.

Nothing here deduplicates, imputes or corrects a value: repeated rows, late
corrections and implausible measures pass through unchanged, so later
aggregates see exactly what was delivered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.columns import nan_to_null
from obsframe.functions.timestamps import (
    is_missing_time,
    is_valid_reading_time,
    reading_time_value,
)


def clean_observations(df: DataFrame, measures: Iterable[str] = (), ts_col: str = "datetime") -> DataFrame:
    """Keep rows whose time text is a real ``yyyy-MM-dd HH:mm:ss`` time.

    ``ts_col`` is replaced by the parsed ``timestamp_ntz`` (UTC wall-clock) and
    each numeric column in ``measures`` has NaN turned into null. Row order and
    all other columns are unchanged; the result has at most as many rows as the
    input and does not depend on the session time zone.
    """
    # Filter on the layout first and convert afterwards: the pattern match runs
    # once per row, and only the cheap cast is repeated in the projection.
    out = df.where(is_valid_reading_time(ts_col)).withColumn(ts_col, reading_time_value(ts_col))
    measures = list(measures)
    if measures:
        out = out.withColumns({m: nan_to_null(m) for m in measures})
    return out


def rejected_rows(df: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Rows whose time text is null or not a real ``yyyy-MM-dd HH:mm:ss`` time.

    Together with :func:`clean_observations` these are exactly the input rows.
    """
    return df.where(~is_valid_reading_time(ts_col))


def time_quality_counts(df: DataFrame, keys: list[str], ts_col: str = "datetime") -> DataFrame:
    """Per ``keys``: rows with a missing time, rows with a malformed time, and all rows.

    A missing time is null or empty text; any other invalid text, including
    ``NULL``, is malformed. Groups with no invalid row are dropped.
    """
    valid = is_valid_reading_time(ts_col)
    missing = is_missing_time(ts_col)
    counts = df.groupBy(*keys).agg(
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & ~valid).alias("malformed"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return counts.where((F.col("missing") + F.col("malformed")) > 0)
