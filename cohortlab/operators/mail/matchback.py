"""Matchback attribution of purchases and new customers to catalog drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import facts
from cohortlab.operators.mail.windows import (
    EXPOSURE_KEYS,
    MAILED,
    get_purchases_in_windows,
    responses,
    build_window_calendar,
)
from cohortlab.operators.prepare.customers import assign_cohort_month
from cohortlab.relational.skew import HotKeys
from cohortlab.settings import DIRECT_MAIL, PROSPECT, RESPONSE_DAYS
from cohortlab.sources.schemas import CUSTOMERS_SCHEMA


def mail_matchback(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Attribute each purchase in a response window to the latest mailing, breaking ties by lowest drop id."""
    mailed = assignments.where(F.col("is_mailed") == MAILED)
    exposures = mailed.select(*EXPOSURE_KEYS, "drop_id").distinct()
    purchases_in_window = get_purchases_in_windows(
        orders, build_window_calendar(mailed, window_days)
    ).select(*EXPOSURE_KEYS, "order_id", "gross_revenue", "days_after_drop")
    purchase_cols = ["order_id", "customer_id", "gross_revenue"]
    return (
        HotKeys.find(orders, "customer_id")
        .join(purchases_in_window, exposures, also_on=["drop_date"])
        .groupBy(*purchase_cols)
        .agg(
            F.min(F.struct("days_after_drop", "drop_id")).alias("latest"),
            F.count("*").alias("candidate_drops"),
        )
        .select(
            *purchase_cols,
            "latest.drop_id",
            "latest.days_after_drop",
            "candidate_drops"
        )
    )


def get_converted_prospects(
    customers: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    months: DataFrame,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Build customer rows for mailed prospects who responded and are not yet in ``customers``.

    Each is recorded as a direct-mail acquisition on their first response date, tagged with the earliest matching drop.
    """
    mailed = assignments.where(
        (F.col("audience_type") == PROSPECT) & (F.col("is_mailed") == MAILED)
    )
    response_date = F.date_add("drop_date", "response_day").alias("order_date")
    new_customers = (
        mailed.select(*EXPOSURE_KEYS, "drop_id")
        .groupBy(*EXPOSURE_KEYS)
        .agg(F.min("drop_id").alias("drop_id"))
        .join(responses(mailed, orders, window_days), EXPOSURE_KEYS)
        .groupBy("customer_id")
        .agg(F.min(F.struct(response_date, "drop_date", "drop_id")).alias("first"))
        .join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
        .select(
            "customer_id",
            F.col("first.order_date").alias("first_order_date"),
            facts.lookup_channel_id(channels, DIRECT_MAIL)
            .scalar()
            .alias("acquisition_channel_id"),
            F.lit(DIRECT_MAIL).alias("acquisition_channel_code"),
            F.lit(None).cast("string").alias("paid_social_subtype"),
            F.col("first.drop_id").alias("acquisition_utm_campaign"),
        )
    )
    return assign_cohort_month(new_customers, months).select(CUSTOMERS_SCHEMA.names)
