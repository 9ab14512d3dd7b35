"""Shared aggregations over orders, customers and spend.

Skewed keys, such as a high-volume customer or a heavily duplicated row, go through a map-side combine
that reduces them to one row per group and task before the shuffle. Catalyst prunes the measures that a
caller does not use.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import sum_amounts
from cohortlab.functions.orders import (
    sale_amount_or_zero,
    is_purchase,
    is_sale,
    has_customer_and_date,
    margin,
    revenue,
)
from cohortlab.relational.skew import aggregate_by_key

COHORT_KEY = ["cohort_month", "channel_id"]


def deduplicate_by_key(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Unlike ``distinct``, this lets Catalyst prune unused columns. Only filters on the key are pushed down past it.
    """
    return rows.groupBy(*key_cols).agg(
        *(F.max(name).alias(name) for name in rows.columns if name not in key_cols)
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in ``row_count``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("row_count"))


def filter_purchases(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Filter to sales with a customer id and a date, optionally on or before ``end_date``. Keeps duplicates."""
    purchase_rows = orders.where(is_purchase())
    return (
        purchase_rows
        if end_date is None
        else purchase_rows.where(F.col("order_date") <= end_date)
    )


def aggregate_per_buyer(
    orders: DataFrame,
    agg_func: Callable[[DataFrame], DataFrame],
    end_date: date | None = None,
) -> DataFrame:
    """Deduplicate purchases and apply ``agg_func``, whose groups must not span multiple buyers.

    For large tables, deduplication and aggregation share a single shuffle for buyers that are not hot keys.
    """

    def deduplicate_and_aggregate(rows: DataFrame) -> DataFrame:
        return agg_func(
            deduplicate_by_key(
                filter_purchases(rows, end_date), "order_id", "customer_id"
            )
        )

    return aggregate_by_key(orders, "customer_id", deduplicate_and_aggregate)


def purchases(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return deduplicated sales that have a customer id and a date."""
    return aggregate_per_buyer(orders, lambda rows: rows, end_date)


def purchase_days(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return the distinct purchase dates for each buyer."""
    purchase_dates = filter_purchases(orders, end_date).select(
        "customer_id", "order_date"
    )
    return aggregate_by_key(purchase_dates, "customer_id", lambda rows: rows.distinct())


def buyer_months(orders: DataFrame) -> DataFrame:
    """Sum revenue and margin per buyer and ``order_month``."""
    month = month_of("order_date").alias("order_month")
    agg_exprs = [
        sum_amounts(revenue()).alias("revenue"),
        sum_amounts(margin()).alias("margin"),
    ]
    return aggregate_per_buyer(
        orders, lambda rows: rows.groupBy("customer_id", month).agg(*agg_exprs)
    )


def buyer_totals(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Compute purchase count, revenue, margin and last purchase date per buyer."""
    agg_exprs = [
        F.max("order_date").alias("last_purchase_date"),
        F.count("*").alias("purchases"),
        sum_amounts(revenue()).alias("revenue"),
        sum_amounts(margin()).alias("margin"),
    ]
    return aggregate_per_buyer(
        orders, lambda rows: rows.groupBy("customer_id").agg(*agg_exprs), end_date
    )


def buyer_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) as of the given date."""
    recency = F.datediff(F.lit(as_of), "last_purchase_date").alias("recency_days")
    return buyer_totals(orders, as_of).select(
        "customer_id", recency, "purchases", "revenue"
    )


def lifetime_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue per customer id over deduplicated sales, including those with a null order date."""
    sales = deduplicate_by_key(
        orders.where(is_sale() & F.isnotnull("customer_id")), "order_id"
    )
    return sales.groupBy("customer_id").agg(
        sum_amounts(revenue()).alias("lifetime_revenue")
    )


def order_totals(orders: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate order rows per customer id without deduplicating them.

    Exchanges add 0 to the amounts. Null amounts are skipped, so a total of only nulls is null.
    """
    gross = F.col("gross_revenue")
    cogs = F.col("cogs")
    return (
        orders.where(F.isnotnull("customer_id"))
        .groupBy("customer_id", *extra_group_cols)
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(is_sale()).alias("sales"),
            sum_amounts(sale_amount_or_zero(gross)).alias("revenue"),
            sum_amounts(sale_amount_or_zero(cogs)).alias("cogs"),
            sum_amounts(sale_amount_or_zero(gross - cogs)).alias("margin"),
            F.max(F.when(is_sale(), F.col("order_date"))).alias("last_sale_date"),
        )
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's earliest dated order, including exchanges. The lowest order id breaks ties."""
    sort_cols = ["order_date", "order_id"]
    other_cols = [
        name for name in orders.columns if name not in (*sort_cols, "customer_id")
    ]
    first_order = F.min(F.struct(*sort_cols, *other_cols)).alias("first")
    return (
        orders.where(has_customer_and_date())
        .groupBy("customer_id")
        .agg(first_order)
        .select("customer_id", "first.*")
    )


def first_order_dates(customers: DataFrame) -> DataFrame:
    """Return the earliest ``first_order_date`` per customer id, or null if all its values are null."""
    return customers.groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date")
    )


def cohort_members(customers: DataFrame) -> DataFrame:
    """Assign each customer a cohort from their earliest row with a date and channel; lowest channel id breaks ties."""
    first_acquisition = F.min(
        F.struct(
            "first_order_date", F.col("acquisition_channel_id").alias("channel_id")
        )
    )
    return (
        customers.where(
            F.isnotnull("first_order_date") & F.isnotnull("acquisition_channel_id")
        )
        .groupBy("customer_id")
        .agg(first_acquisition.alias("origin"))
        .select("customer_id", "origin.*")
        .withColumn("cohort_month", month_of("first_order_date"))
    )


def cohort_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy(*COHORT_KEY).agg(F.count("*").alias("customers"))


def count_rows_by_customer_cohort(customers: DataFrame) -> DataFrame:
    """Count rows per customer id and stored acquisition ``month_id`` and ``channel_id``."""
    return customers.groupBy(
        "customer_id",
        F.col("acquisition_month_id").alias("month_id"),
        F.col("acquisition_channel_id").alias("channel_id"),
    ).agg(
        F.count("*").alias("row_count"),
        F.min("first_order_date").alias("first_order_date"),
    )


def booked_spend(monthly_spend: DataFrame) -> DataFrame:
    """Sum invoiced spend per month and channel; the total is null if all amounts are null."""
    return monthly_spend.groupBy("month_id", "channel_id").agg(
        F.sum("spend").alias("spend")
    )


def lookup_channel_id(channels: DataFrame, channel_code: str) -> DataFrame:
    """Look up the ``channel_id`` for a channel code, returning one row or none."""
    return channels.where(F.col("channel_code") == channel_code).select("channel_id")
