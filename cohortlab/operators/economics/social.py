"""Paid social: platform-reported metrics compared with booked spend and warehouse orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import ascending_sequence
from cohortlab.functions.money import (
    sum_amounts,
    percent,
    safe_divide,
    rounded_ratio,
    total,
    fill_nulls_with_zero,
)
from cohortlab.functions.orders import is_sale
from cohortlab.functions.text import normalize_key
from cohortlab.operators import facts
from cohortlab.relational.grids import build_daily_spine, get_date_bounds
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import HotKeys
from cohortlab.settings import PAID_SOCIAL, SOCIAL_SUBTYPES


def campaign_spend(social_spend: DataFrame) -> DataFrame:
    """Sum reported spend per campaign type, without normalizing the platform's type names."""
    return social_spend.groupBy(F.col("campaign_type").alias("meta_bucket")).agg(
        F.sum("spend").alias("spend")
    )


def daily_spend_spine(social_spend: DataFrame) -> DataFrame:
    """Join platform metrics to a date spine per campaign type; ``source_rows`` is 0 for gaps, 2+ for duplicates."""
    join_keys = ["spend_date", "campaign_type"]
    measures = ["spend", "platform_reported_purchases"]
    daily_totals = social_spend.groupBy(*join_keys).agg(
        F.count("*").alias("source_rows"),
        *(F.sum(name).alias(name) for name in measures)
    )
    campaign_types = social_spend.select("campaign_type").dropna().distinct()
    spine = build_daily_spine(
        campaign_types, *get_date_bounds(social_spend, "spend_date"), "spend_date"
    )
    return fill_nulls_with_zero(
        spine.join(daily_totals, join_keys, "left"), "source_rows", *measures
    )


def paid_social_audit(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    social_spend: DataFrame,
    channel_code: str = PAID_SOCIAL,
    subtypes: Sequence[str] = SOCIAL_SUBTYPES,
) -> DataFrame:
    """Compute first sales, repeat sales and ROAS for the customers acquired by each campaign subtype.

    Includes those customers' sales on all order channels.
    """
    channel_id = facts.lookup_channel_id(channels, channel_code).scalar()
    acquired_customers = customers.withColumnRenamed(
        "paid_social_subtype", "meta_bucket"
    ).where(
        (F.col("acquisition_channel_id") == channel_id)
        & F.col("meta_bucket").isin(*subtypes)
    )
    customer_row_counts = facts.count_copies(
        acquired_customers.select("customer_id", "meta_bucket", "first_order_date")
    )
    sales = orders.where(is_sale()).select("customer_id", "order_date", "gross_revenue")
    # Pre-aggregate hot keys to one row per day before the join; for other keys this would only add a shuffle.
    regular_sales, hot_sales = HotKeys.find(sales, "customer_id").split(sales)
    hot_daily_sales = hot_sales.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("sales"), sum_amounts("gross_revenue").alias("gross_revenue")
    )
    weighted_sales = F.col("sales") * F.col("row_count")
    tenure_days = F.datediff("order_date", "first_order_date")
    subtype_totals = (
        union_by_name([regular_sales.withColumn("sales", F.lit(1)), hot_daily_sales])
        .join(customer_row_counts, "customer_id")
        .groupBy("meta_bucket")
        .agg(
            F.sum(weighted_sales).alias("orders"),
            total(F.when(tenure_days == 0, weighted_sales)).alias(
                "first_purchase_orders"
            ),
            total(F.when(tenure_days > 0, weighted_sales)).alias(
                "existing_customer_orders"
            ),
            F.sum(F.col("gross_revenue") * F.col("row_count")).alias("revenue"),
        )
    )
    return (
        campaign_spend(social_spend)
        .join(subtype_totals, "meta_bucket", "right")
        .withColumn("roas", rounded_ratio("revenue", "spend", 2))
        .withColumn(
            "pct_orders_from_existing_customers",
            percent("existing_customer_orders", "orders", 1),
        )
        .orderBy("meta_bucket")
    )


def campaign_roas(
    customers: DataFrame, orders: DataFrame, social_spend: DataFrame
) -> DataFrame:
    """Compute spend, customers, CAC and ROAS per campaign, matched on the normalized UTM tag.

    Each customer is attributed to the campaign on their earliest tagged row. Campaigns in only one source are kept.
    """
    first_touch = F.min(
        F.struct(F.isnull("first_order_date"), "first_order_date", "campaign")
    )
    acquired_customers = (
        customers.withColumn("campaign", normalize_key("acquisition_utm_campaign"))
        .where(F.trim("acquisition_utm_campaign") != "")
        .groupBy("customer_id")
        .agg(first_touch["campaign"].alias("campaign"))
        .join(facts.lifetime_revenue(orders), "customer_id", "left")
    )
    tagged_spend = social_spend.select(
        normalize_key("utm_campaign").alias("campaign"), "spend"
    ).dropna(subset="campaign")
    return (
        union_by_name([acquired_customers, tagged_spend])
        .groupBy("campaign")
        .agg(
            F.sum("spend").alias("spend"),
            F.count("customer_id").alias("customers"),
            total("lifetime_revenue").alias("revenue"),
        )
        .withColumns(
            {
                "cac": safe_divide("spend", "customers"),
                "roas": safe_divide("revenue", "spend"),
            }
        )
    )


def social_spend_reconciliation(
    social_spend: DataFrame,
    monthly_spend: DataFrame,
    orders: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    tolerance_pct: int = 1,
) -> DataFrame:
    """Reconcile platform-reported spend and purchases with booked spend and warehouse sales by month."""
    channel_id = facts.lookup_channel_id(channels, PAID_SOCIAL).scalar()
    sales = facts.deduplicate_by_key(
        orders.where(is_sale() & (F.col("order_channel_id") == channel_id)), "order_id"
    )
    daily_sales = sales.groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("warehouse_orders")
    )
    platform_metrics = social_spend.selectExpr(
        "spend_date AS day",
        "spend AS platform_spend",
        "platform_reported_purchases AS platform_purchases",
    )
    date_spine = months.select(
        "month_id",
        F.explode(ascending_sequence(F.col("month_start"), F.col("month_end"))).alias(
            "day"
        ),
    )
    booked_spend = monthly_spend.where(F.col("channel_id") == channel_id).selectExpr(
        "month_id", "spend AS booked_spend"
    )
    measures = [
        "platform_spend",
        "booked_spend",
        "platform_purchases",
        "warehouse_orders",
    ]
    monthly_totals = (
        union_by_name(
            [
                union_by_name([daily_sales, platform_metrics]).join(date_spine, "day"),
                booked_spend,
            ]
        )
        .groupBy("month_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    spend_gap = F.col("platform_spend") - F.col("booked_spend")
    is_within_tolerance = (
        F.abs(spend_gap) * 100 <= F.abs("booked_spend") * tolerance_pct
    )
    return fill_nulls_with_zero(
        months.join(monthly_totals, "month_id", "left"), *measures
    ).select(
        "month_id",
        "month_label",
        "platform_spend",
        "booked_spend",
        spend_gap.alias("spend_gap"),
        F.when(is_within_tolerance, "match")
        .otherwise("mismatch")
        .alias("spend_status"),
        "platform_purchases",
        "warehouse_orders",
        safe_divide("platform_purchases", "warehouse_orders").alias("claim_ratio"),
    )
