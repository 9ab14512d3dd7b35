"""Derive customer records: first touch, cohort month and campaign tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.text import campaign_tag
from cohortlab.operators import facts
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.settings import PAID_SOCIAL, SOCIAL_SUBTYPES


def build_first_touch_customers(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per buyer with the date and channel of their first order, even if it was an exchange."""
    first_orders = facts.first_orders(
        orders.select("customer_id", "order_date", "order_id", "order_channel_id")
    )
    channel_codes = channels.selectExpr(
        "channel_id AS order_channel_id", "channel_code"
    )
    return first_orders.join(
        broadcast_if_small(channel_codes), "order_channel_id", "left"
    ).selectExpr(
        "customer_id",
        "order_date AS first_order_date",
        "order_channel_id AS acquisition_channel_id",
        "channel_code AS acquisition_channel_code",
    )


def carry_over_subtypes(customers: DataFrame, earlier: DataFrame) -> DataFrame:
    """Populate paid-social customers' subtype from earlier records, since it cannot be derived from orders.

    If the records conflict, the subtype listed first in ``SOCIAL_SUBTYPES`` takes precedence.
    """
    subtype = F.col("paid_social_subtype")
    preferred_subtype = F.coalesce(
        *(F.when(F.bool_or(subtype == name), name) for name in SOCIAL_SUBTYPES)
    )
    earlier_by_customer = earlier.where(subtype.isin(*SOCIAL_SUBTYPES)).groupBy(
        "customer_id"
    )
    joined = customers.join(
        earlier_by_customer.agg(preferred_subtype.alias("paid_social_subtype")),
        "customer_id",
        "left",
    )
    is_paid_social = F.col("acquisition_channel_code") == PAID_SOCIAL
    return joined.withColumn("paid_social_subtype", F.when(is_paid_social, subtype))


def assign_cohort_month(customers: DataFrame, months: DataFrame) -> DataFrame:
    """Set ``acquisition_month_id`` from the first order date.

    Dates outside the month dimension yield null, which the quality report counts.
    """
    calendar = broadcast_if_small(
        months.selectExpr("month_start AS _month", "month_id AS _month_id")
    )
    return (
        customers.join(
            calendar, month_of("first_order_date") == F.col("_month"), "left"
        )
        .withColumn("acquisition_month_id", F.col("_month_id"))
        .drop("_month", "_month_id")
    )


def tag_campaigns(customers: DataFrame) -> DataFrame:
    """Set ``acquisition_utm_campaign`` to the standard tag."""
    return customers.withColumn("acquisition_utm_campaign", campaign_tag())
