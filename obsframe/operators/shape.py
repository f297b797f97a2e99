"""Reshaping: wide-to-long unpivot and column-name normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def unpivot_wide(df: DataFrame, ids: Sequence[str], name_col: str, value_col: str,
                 values: Sequence[str] | None = None, value_type: str | DataType | None = "double",
                 headers: str | None = None) -> DataFrame:
    """Wide to long: one (name, value) row per input row and value column.

    ``values`` defaults to every column not in ``ids``. Header text is kept
    exactly (spaces, quotes, apostrophes, case, Unicode) and null cells stay
    as rows. Columns are addressed by position, so headers that differ only
    in case (``Oslo`` and ``oslo``) or contain backticks stay distinct. Value
    columns are cast to ``value_type`` so a column that arrived as all-null
    text, or as integers beside doubles, still unpivots.

    A table with more columns than a row can well hold comes in parts, whose
    columns stand for something else in each. ``headers`` then names a column
    with the header texts of the row's value columns, in order; cells beyond
    the last header are left out.
    """
    names = list(df.columns)
    ids = list(ids)
    missing = [c for c in ids if c not in names]
    if missing:
        raise ValueError(f"id columns not found: {missing}")
    chosen = [c for c in names if c not in ids and c != headers] if values is None else list(values)
    absent = [c for c in chosen if c not in names]
    if absent:
        raise ValueError(f"value columns not found: {absent}")
    if not chosen:
        raise ValueError("no value columns to unpivot")
    positional = df.toDF(*[f"__col{i}" for i in range(len(names))])
    pos = {n: f"__col{i}" for i, n in enumerate(names)}
    if headers is not None:
        cells_of = F.slice(F.array(*[F.col(pos[c]).cast(value_type) if value_type else F.col(pos[c]) for c in chosen]),
                           F.lit(1), F.size(pos[headers]))
        pairs = positional.select(*[F.col(pos[c]).alias(f"__id{i}") for i, c in enumerate(ids)],
                                  F.col(pos[headers]).alias("__names"), cells_of.alias("__cells"))
        cells = F.inline(F.arrays_zip("__names", "__cells"))
        return pairs.select(*[f"__id{i}" for i in range(len(ids))], cells).toDF(*ids, name_col, value_col)
    cells = [
        F.struct(
            F.lit(c).alias(name_col),
            (F.col(pos[c]).cast(value_type) if value_type else F.col(pos[c])).alias(value_col),
        )
        for c in chosen
    ]
    exploded = positional.select(
        *[F.col(pos[c]).alias(c) for c in ids], F.explode(F.array(*cells)).alias("__cell")
    )
    return exploded.select(*ids, F.col(f"__cell.{name_col}").alias(name_col),
                           F.col(f"__cell.{value_col}").alias(value_col))


def normalized_name(name: str) -> str:
    """Trim outer white space, turn each space into ``_`` and lower-case."""
    return name.strip().replace(" ", "_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`; values and order stay.

    Two names that normalise to the same name raise ``ValueError``.
    """
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)
