"""Match orders to the response windows of mail drops.

Joining members to all their orders and then filtering by date would shuffle every order and cause skew
on the largest accounts. Instead, orders are joined to a calendar of window dates. This filters out orders
outside all windows before any shuffle, and the rest can be matched with an equi-join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import ascending_sequence
from cohortlab.functions.money import sum_amounts, fill_nulls_with_zero
from cohortlab.functions.orders import margin, revenue
from cohortlab.operators import facts
from cohortlab.relational.lookups import create_local_df
from cohortlab.relational.partitions import sort_merge_join, estimate_partition_count
from cohortlab.relational.skew import aggregate_by_key
from cohortlab.settings import BROADCAST_ROWS

TEST_KEYS = ["drop_id", "drop_date", "audience_type"]
EXPOSURE_KEYS = ["customer_id", "drop_date"]
MAILED, HOLDOUT = 1, 0


def when_in_arm(arm: int, value: Column | str = "is_mailed") -> Column:
    """Return ``value`` for rows in the given arm and null otherwise, for conditional aggregation."""
    return F.when(
        F.col("is_mailed") == arm, F.col(value) if isinstance(value, str) else value
    )


def members(assignments: DataFrame) -> DataFrame:
    """Return the distinct assignments with a valid arm. A person assigned to both arms is counted in both."""
    has_arm = F.col("is_mailed").isin(MAILED, HOLDOUT)
    return aggregate_by_key(
        assignments, "customer_id", lambda df: df.where(has_arm).distinct()
    )


def build_window_calendar(
    assignments: DataFrame, last_day: int, first_day: int = 0
) -> DataFrame:
    """Explode each drop date into every ``order_date`` in its inclusive window, with its ``days_after_drop``."""
    spark = assignments.sparkSession
    drop_dates = assignments.select("drop_date").distinct()
    max_broadcast_dates = BROADCAST_ROWS.get(spark) // max(last_day - first_day + 1, 1)
    collected_dates = drop_dates.take(max_broadcast_dates + 1)
    can_broadcast = len(collected_dates) <= max_broadcast_dates
    day_offsets = (
        create_local_df(spark, collected_dates, drop_dates.schema)
        if can_broadcast
        else drop_dates
    ).withColumn(
        "days_after_drop",
        F.explode(ascending_sequence(F.lit(first_day), F.lit(last_day))),
    )
    calendar = day_offsets.withColumn(
        "order_date", F.date_add("drop_date", "days_after_drop")
    )
    return F.broadcast(calendar) if can_broadcast else calendar


def get_purchases_in_windows(
    orders: DataFrame,
    calendar: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per distinct purchase and drop date whose window contains it, optionally aggregated per buyer."""
    orders_in_window = orders.join(calendar, "order_date", "left_semi")
    return facts.aggregate_per_buyer(
        orders_in_window,
        lambda purchases: aggregate_fn(purchases.join(calendar, "order_date")),
    )


def responses(assignments: DataFrame, orders: DataFrame, window_days: int) -> DataFrame:
    """Return the first ``response_day`` and total revenue per buyer and drop date, without deduplicating orders."""
    return (
        facts.filter_purchases(orders)
        .join(build_window_calendar(assignments, window_days), "order_date")
        .groupBy(*EXPOSURE_KEYS)
        .agg(
            F.min("days_after_drop").alias("response_day"),
            sum_amounts(revenue()).alias("revenue"),
        )
    )


def compute_member_outcomes(
    assignments: DataFrame, orders: DataFrame, window_days: int, prior_days: int = 0
) -> DataFrame:
    """Compute each member's post-drop conversion, revenue and margin, and pre-drop revenue, from distinct purchases."""
    is_post_drop = F.col("days_after_drop") >= 0
    agg_exprs = [
        F.max(is_post_drop.cast("int")).alias("converted"),
        sum_amounts(F.when(is_post_drop, F.col("gross_revenue"))).alias("revenue"),
        sum_amounts(F.when(is_post_drop, margin())).alias("margin"),
        sum_amounts(F.when(~is_post_drop, F.col("gross_revenue"))).alias(
            "prior_revenue"
        ),
    ]
    calendar = build_window_calendar(assignments, window_days, -prior_days)
    outcomes = get_purchases_in_windows(
        orders, calendar, lambda df: df.groupBy(*EXPOSURE_KEYS).agg(*agg_exprs)
    )
    joined = sort_merge_join(
        members(assignments),
        outcomes,
        EXPOSURE_KEYS,
        "left",
        estimate_partition_count(assignments, orders),
    )
    return fill_nulls_with_zero(
        joined, "converted", "revenue", "margin", "prior_revenue"
    )
