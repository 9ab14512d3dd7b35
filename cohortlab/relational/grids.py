"""Date spines and dense grids for reports that must include periods with no data.

Rows are exploded over dates, so the fan-out is bounded by the calendar regardless of table size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import ascending_sequence

# Generate days in blocks to cap array length, even if a mistyped year extends the range to 9999.
_BLOCK_DAYS = 2048


def cross_join_dates(df: DataFrame, dates_df: DataFrame, column: str) -> DataFrame:
    """Cross join ``df`` with the distinct dates in a column of ``dates_df``."""
    return df.withColumn(
        column, F.explode(dates_df.agg(F.collect_set(column)).scalar())
    )


def get_date_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum dates as scalar subquery expressions usable in any DataFrame."""
    bounds = df.agg(
        F.struct(F.min(column).alias("first"), F.max(column).alias("last"))
    ).scalar()
    return bounds["first"], bounds["last"]


def build_daily_calendar(df: DataFrame, column: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in a column."""
    bounds = df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    return build_daily_spine(bounds, F.col("first"), F.col("last"), column).select(
        column
    )


def build_daily_spine(
    df: DataFrame, start: date | Column, end: date | Column, column: str = "day"
) -> DataFrame:
    """Explode each row into one row per day from ``start`` to ``end``, inclusive."""
    start_day = F.unix_date(F.lit(start))
    end_day = F.unix_date(F.lit(end))
    return (
        df.withColumn(
            "_block",
            F.explode(ascending_sequence(start_day, end_day, F.lit(_BLOCK_DAYS))),
        )
        .withColumn(
            "_day",
            F.explode(
                F.sequence(
                    "_block", F.least(F.col("_block") + _BLOCK_DAYS - 1, end_day)
                )
            ),
        )
        .withColumn(column, F.date_from_unix_date("_day"))
        .drop("_block", "_day")
    )


def build_month_channel_grid(months: DataFrame, channels: DataFrame) -> DataFrame:
    """Cross join months and channels, keeping the columns of both."""
    return cross_join_dates(channels, months, "month_start").join(months, "month_start")
