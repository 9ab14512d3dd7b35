"""Build the month and channel dimensions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index, month_of, ascending_sequence
from cohortlab.relational.lookups import create_local_df
from cohortlab.sources.schemas import CHANNELS_SCHEMA, DATE, build_schema

# Seed channels for a new warehouse, as (id, name, code).
DEFAULT_CHANNELS = (
    (1, "Direct Mail", "direct_mail"),
    (2, "Paid Social", "paid_social"),
    (3, "Email", "email"),
    (4, "Organic", "organic"),
    (5, "Direct", "direct"),
)


def _explode_months(date_range: DataFrame) -> DataFrame:
    month_ids = ascending_sequence(
        F.lit(1), month_index("last_day") - month_index("first_day") + 1
    )
    month_start = F.add_months(month_of("first_day"), F.col("month_id") - 1)
    return (
        date_range.where("first_day <= last_day")
        .withColumn("month_id", F.explode(month_ids))
        .select(
            F.col("month_id").cast("long"),
            month_start.alias("month_start"),
            F.last_day(month_start).alias("month_end"),
            F.year(month_start).alias("calendar_year"),
            F.month(month_start).alias("month_number"),
            F.date_format(month_start, "yyyy-MM").alias("month_label"),
        )
    )


def month_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return every calendar month that overlaps the date range, numbered from 1. Empty if ``end < start``."""
    return _explode_months(
        create_local_df(
            spark, [(start, end)], build_schema(first_day=DATE, last_day=DATE)
        )
    )


def build_month_dimension_from_orders(orders: DataFrame) -> DataFrame:
    """Build the month dimension spanning the earliest to the latest order date."""
    date_range = orders.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    return _explode_months(date_range)


def build_channel_dimension(
    spark: SparkSession, channels: Iterable[tuple[int, str, str]] = DEFAULT_CHANNELS
) -> DataFrame:
    return create_local_df(spark, channels, CHANNELS_SCHEMA)


def map_channels(channels: DataFrame, stored_channels: DataFrame) -> DataFrame:
    """Left join channels to the stored dimension on ``channel_code``, adding the stored id and name."""
    stored_lookup = stored_channels.selectExpr(
        "channel_code",
        "channel_id AS stored_channel_id",
        "channel_name AS stored_channel_name",
    )
    joined = channels.join(stored_lookup, "channel_code", "left")
    return joined.select(
        *CHANNELS_SCHEMA.names, "stored_channel_id", "stored_channel_name"
    )
