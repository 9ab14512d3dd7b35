"""Exact arithmetic on money and counts.

Sums and rounded ratios stay decimal, so they depend neither on row order nor on partitioning.
They are cast to double only in the last step of a report.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_MONEY_TYPE = "decimal(38,2)"
_LOW_CENTS = 10**6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_amounts(amount: Column | str) -> Column:
    """Sum order-level amounts, with the same result as ``sum`` in about two thirds of the time.

    A decimal sum exceeds 18 digits of precision, which costs an object allocation per row. Summing the high and
    low digits of the cents separately keeps each sum within 64 bits, even over trillions of rows.
    """
    cents = (_to_column(amount) * 100).cast("long")
    high_sum = F.sum(F.call_function("div", cents, F.lit(_LOW_CENTS)))
    low_sum = F.sum(cents % _LOW_CENTS)
    return (high_sum * Decimal(_LOW_CENTS // 100) + low_sum * Decimal("0.01")).cast(
        "decimal(28,2)"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null for a zero or null denominator."""
    return F.try_divide(_to_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide counts or amounts, rounding half away from zero to ``scale`` decimal places.

    Decimal division rounds at a fixed scale, which can turn a near tie into an exact tie. Counting the
    whole half-units in the quotient avoids this double rounding. Returns null for a zero denominator.
    """
    half_unit = Decimal(5).scaleb(-scale - 1)
    dividend = _to_column(numerator).cast(_WIDE_MONEY_TYPE) * int(1 / half_unit)
    divisor = _to_column(denominator).cast(_WIDE_MONEY_TYPE)
    half_units = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(half_units.cast("decimal(30,0)") * half_unit, scale)


def percent(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    return rounded_ratio(
        _to_column(numerator).cast(_WIDE_MONEY_TYPE) * 100, denominator, scale
    )


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns, typically measures after an outer join."""
    return df.withColumns({name: coalesce_zero(name) for name in columns})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that dashboards expect. Row order is preserved."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
