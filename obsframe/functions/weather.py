"""Weather vocabulary: seasons, the clear-sky text and the condition taxonomy.

Descriptions are matched exactly, case, spaces and Unicode included, so a
substring rule would be wrong: ``rain and snow`` is wintry and
``light intensity drizzle rain`` is drizzle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsframe.functions.columns import as_column

# Month numbers of each season. Spring and cold overlap in March and April;
# October to December belong to none.
SPRING_MONTHS = (3, 4, 5)
HOT_MONTHS = (6, 7, 8, 9)
COLD_MONTHS = (1, 2, 3, 4)

SEASONS = {"spring": SPRING_MONTHS, "hot": HOT_MONTHS, "cold": COLD_MONTHS}

# The one description that means a clear sky.
CLEAR_SKY = "sky is clear"


def season_months(season: str | tuple[int, ...] | list[int]) -> tuple[int, ...]:
    """Resolve a season name or an explicit list of month numbers."""
    if isinstance(season, str):
        try:
            return SEASONS[season.lower()]
        except KeyError:
            raise ValueError(f"unknown season {season!r}; expected one of {sorted(SEASONS)}") from None
    months = tuple(int(m) for m in season)
    if not months or any(m < 1 or m > 12 for m in months):
        raise ValueError(f"months must be 1-12, got {months}")
    return months


def is_clear(description: Column | str) -> Column:
    """True for the clear-sky text, false for any other text, null for null."""
    return as_column(description) == F.lit(CLEAR_SKY)


def is_not_clear(description: Column | str) -> Column:
    """True for any non-null text other than the clear-sky text."""
    return as_column(description) != F.lit(CLEAR_SKY)
