"""Calendar arithmetic."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Budget multipliers by month number: a lull after New Year and a peak before the holidays.
SEASON_FACTORS = {1: "0.85", 2: "0.85", 10: "1.25", 11: "1.25", 12: "1.25"}


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def ascending_sequence(
    start: Column, stop: Column, step: Column | None = None
) -> Column:
    """Return the values from start to stop, inclusive. Null if start > stop, where ``sequence`` would descend."""
    return F.when(start <= stop, F.sequence(start, stop, step))


def season_factor(
    month_number: Column, factors: Mapping[int, str] = SEASON_FACTORS
) -> Column:
    """Return a month's budget multiplier as an exact decimal, defaulting to 1."""
    cases = [
        F.when(month_number == month, Decimal(factor))
        for month, factor in factors.items()
    ]
    return F.coalesce(*cases, F.lit(Decimal(1)))
