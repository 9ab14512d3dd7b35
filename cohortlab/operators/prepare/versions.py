"""Order versioning. Each update is a full order snapshot; the latest change wins regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import total
from cohortlab.functions.orders import is_sale, revenue
from cohortlab.operators import facts
from cohortlab.relational.sequences import RunningWindowSpec
from cohortlab.relational.skew import HotKeys
from cohortlab.sources.schemas import MONEY

VERSION_ORDER = ["changed_at", "update_id"]


def is_not_cancelled() -> Column:
    return F.col("is_cancelled") != 1


def latest_version(updates: DataFrame) -> Column:
    """Return an aggregate that selects an order's latest version as a struct of all columns except the order id."""
    value_cols = [
        name for name in updates.columns if name not in (*VERSION_ORDER, "order_id")
    ]
    return F.max(F.struct(*VERSION_ORDER, *value_cols))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, including cancellations."""
    return (
        updates.groupBy("order_id")
        .agg(latest_version(updates).alias("latest"))
        .select("order_id", "latest.*")
    )


def order_version_history(updates: DataFrame) -> DataFrame:
    """Return each order version with its validity interval (SCD Type 2) and its change in net revenue."""
    net_revenue = (
        F.when(is_not_cancelled() & is_sale(), revenue()).otherwise(0).cast(MONEY)
    )
    versions = facts.deduplicate_by_key(updates, "update_id", "order_id").select(
        "order_id", *VERSION_ORDER, "is_cancelled", net_revenue.alias("net_revenue")
    )
    window = RunningWindowSpec(
        VERSION_ORDER,
        previous={"before": "net_revenue"},
        following={"valid_to": "changed_at"},
    )
    return window.per_key(versions, HotKeys.find(updates, "order_id")).select(
        "update_id",
        "order_id",
        F.col("position").cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "is_cancelled",
        "net_revenue",
        F.expr("net_revenue - coalesce(before, 0)").cast(MONEY).alias("revenue_change"),
    )


def revenue_restatement(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile stored and updated revenue per month and channel, split into added, cancelled and corrected.

    An order that moves to another month or channel counts as a correction in both the old and new group.
    """
    group_cols = [month_of("order_date").alias("order_month"), "order_channel_id"]
    booking = F.struct(*group_cols, F.when(is_sale(), revenue()).alias("amount"))
    existing = facts.deduplicate_by_key(orders, "order_id").select(
        "order_id", booking.alias("before")
    )
    changes = get_latest_versions(updates).select(
        "order_id", "update_id", F.when(is_not_cancelled(), booking).alias("updated")
    )
    after = F.when(F.isnull("update_id"), F.col("before")).otherwise(F.col("updated"))
    entries = (
        existing.join(changes, "order_id", "full")
        .select("before", after.alias("after"))
        .select(
            (F.isnotnull("before") & F.isnotnull("after")).alias("in_both"),
            F.posexplode(F.array("before", "after")).alias("state", "booking"),
        )
        .select("in_both", (F.col("state") == 1).alias("is_after"), "booking.*")
        .where(F.isnotnull("amount"))
    )
    amount = F.col("amount")
    in_both = F.col("in_both")
    is_after = F.col("is_after")
    return entries.groupBy("order_month", "order_channel_id").agg(
        total(F.when(~is_after, amount)).alias("revenue_before"),
        total(F.when(is_after & ~in_both, amount)).alias("added_revenue"),
        total(F.when(~is_after & ~in_both, amount)).alias("cancelled_revenue"),
        total(F.when(in_both, F.when(is_after, amount).otherwise(-amount))).alias(
            "corrected_revenue"
        ),
        total(F.when(is_after, amount)).alias("revenue_after"),
    )
