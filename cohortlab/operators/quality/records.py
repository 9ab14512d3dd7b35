"""Check customer records for consistency with orders, dimensions and their own fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import campaign_tag, null_if_empty
from cohortlab.operators import facts
from cohortlab.operators.prepare.customers import assign_cohort_month
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.settings import PAID_SOCIAL


def _is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def customer_record_audit(
    customers: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count inconsistent rows per customer id and ``finding``.

    A record should have the date and channel of the customer's first order and that channel's code.
    It should have a subtype if and only if the acquisition channel is paid social.
    """
    channel_codes = channels.selectExpr(
        "channel_id AS acquisition_channel_id", "channel_code"
    )
    is_stale = F.isnotnull("channel_code") & _is_distinct_from(
        "acquisition_channel_code", "channel_code"
    )
    has_subtype_mismatch = (F.col("channel_code") == PAID_SOCIAL) != null_if_empty(
        "paid_social_subtype"
    ).isNotNull()
    flagged_customers = customers.join(
        broadcast_if_small(channel_codes), "acquisition_channel_id", "left"
    ).select(
        "customer_id",
        "first_order_date",
        "acquisition_channel_id",
        is_stale.alias("is_stale"),
        has_subtype_mismatch.alias("is_mistyped"),
    )
    first_orders = facts.first_orders(
        orders.select("customer_id", "order_date", "order_id", "order_channel_id")
    )
    has_order = F.isnotnull("order_date")
    rules = {
        "no_dated_order": ~has_order,
        "first_date_mismatch": has_order
        & _is_distinct_from("order_date", "first_order_date"),
        "first_channel_mismatch": has_order
        & _is_distinct_from("order_channel_id", "acquisition_channel_id"),
        "stale_channel_code": F.col("is_stale"),
        "subtype_mismatch": F.col("is_mistyped"),
    }
    findings = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return (
        facts.count_copies(flagged_customers)
        .join(first_orders, "customer_id", "left")
        .withColumn("finding", F.explode(findings))
        .where(F.isnotnull("finding"))
        .groupBy("customer_id", "finding")
        .agg(F.sum("row_count").alias("row_count"))
    )


def campaign_tag_audit(customers: DataFrame) -> DataFrame:
    """Return customer rows whose stored campaign tag differs from the standard tag for their channel and month."""
    tags = customers.select(
        "customer_id",
        F.col("acquisition_utm_campaign").alias("stored_tag"),
        campaign_tag().alias("standard_tag"),
    )
    return tags.where(_is_distinct_from("stored_tag", "standard_tag"))


def find_cohort_month_mismatches(customers: DataFrame, months: DataFrame) -> DataFrame:
    """Return customer rows whose stored acquisition month does not match their first order date."""
    stored = customers.withColumnRenamed("acquisition_month_id", "stored_month_id")
    return (
        assign_cohort_month(stored, months)
        .withColumnRenamed("acquisition_month_id", "assigned_month_id")
        .select(
            "customer_id", "first_order_date", "stored_month_id", "assigned_month_id"
        )
        .where(_is_distinct_from("stored_month_id", "assigned_month_id"))
    )
