"""Small helpers shared by column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null; other values, nulls included, pass through."""
    col = as_column(c)
    return F.nanvl(col, F.lit(None).cast("double"))
