"""Customer acquisition by channel and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero, fill_nulls_with_zero
from cohortlab.relational.grids import build_month_channel_grid
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.sequences import top_n_per_group


def with_acquisition_channel(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel name as ``acquisition_channel``, dropping customer rows with no matching channel."""
    channel_names = channels.selectExpr(
        "channel_id AS acquisition_channel_id", "channel_name AS acquisition_channel"
    )
    return customers.join(broadcast_if_small(channel_names), "acquisition_channel_id")


def channel_acquisition_summary(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's customer row count and first and last acquisition dates, by descending count."""
    acquisitions = customers.groupBy(
        F.col("acquisition_channel_id").alias("channel_id")
    ).agg(
        F.count("*").alias("customers_acquired"),
        F.min("first_order_date").alias("earliest_acquisition"),
        F.max("first_order_date").alias("latest_acquisition"),
    )
    summary = fill_nulls_with_zero(
        channels.join(acquisitions, "channel_id", "left"), "customers_acquired"
    )
    return summary.orderBy(F.desc("customers_acquired"), "channel_id")


def first_customers_per_channel(
    customers: DataFrame, channels: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` earliest customer rows per channel name. Null dates sort last."""
    detail_columns = ["acquisition_utm_campaign", "paid_social_subtype"]
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("first_order_date", "customer_id", *detail_columns)
    ]
    return (
        top_n_per_group(
            with_acquisition_channel(customers, channels),
            "acquisition_channel",
            sort_order,
            n,
            "place",
        )
        .orderBy("acquisition_channel", "place")
        .select(
            "acquisition_channel", "customer_id", "first_order_date", *detail_columns
        )
    )


def cohort_spine(
    customers: DataFrame, months: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count customer rows by stored acquisition month and channel, filling missing combinations with 0."""
    acquisitions = customers.groupBy(
        F.col("acquisition_month_id").alias("month_id"),
        F.col("acquisition_channel_id").alias("channel_id"),
    ).count()
    return (
        build_month_channel_grid(months, channels)
        .join(acquisitions, ["month_id", "channel_id"], "left")
        .withColumn("customers_acquired", coalesce_zero("count"))
        .select(
            "month_id",
            "month_label",
            "month_start",
            "channel_id",
            "channel_name",
            "customers_acquired",
        )
        .orderBy("month_start", "channel_id")
    )
