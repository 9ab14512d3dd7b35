"""Comparison of channel revenue across attribution models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import sum_amounts, safe_divide, total
from cohortlab.functions.orders import revenue
from cohortlab.operators import facts
from cohortlab.relational.skew import HotKeys


def _purchase_sort_key() -> Column:
    """Return the key that sorts a customer's purchases by date, then order id."""
    return F.struct("order_date", "order_id")


def _build_attribution_stages(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each customer's history into ``[since, until)`` stages, each with the channels ``touched`` so far.

    A stage starts at the first purchase on a channel, so stages per customer are bounded by the number of channels.
    """
    acquisition_channels = facts.cohort_members(customers).selectExpr(
        "customer_id", "channel_id AS acquisition_channel_id"
    )
    stage_window = Window.partitionBy("customer_id").orderBy("since")
    channels_to_date = F.collect_list("order_channel_id").over(
        stage_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        facts.filter_purchases(orders)
        .groupBy("customer_id", "order_channel_id")
        .agg(F.min(_purchase_sort_key()).alias("since"))
        .join(acquisition_channels, "customer_id")
        .select(
            *acquisition_channels.columns,
            "since",
            F.lead("since").over(stage_window).alias("until"),
            F.sort_array(
                F.array_union(F.array("acquisition_channel_id"), channels_to_date)
            ).alias("touched"),
        )
    )


def attribution_comparison(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue per channel under three attribution models that allocate the same total.

    First-touch credits the acquisition channel, and order-channel credits the channel of the order. The linear
    (shared) model splits an order evenly across all channels the customer has touched so far. Those channels
    come from joining each purchase to its attribution stage, which avoids sorting purchases per customer.
    """
    orders_with_channel = orders.where(F.isnotnull("order_channel_id"))

    def sum_attributed_revenue(channel_col: str) -> Column:
        return total(
            F.when(F.col("channel_id") == F.col(channel_col), F.col("revenue"))
        )

    return (
        HotKeys.find(orders, "customer_id")
        .join(
            facts.purchases(orders_with_channel),
            _build_attribution_stages(customers, orders_with_channel),
        )
        .where(
            (_purchase_sort_key() >= F.col("since"))
            & (F.isnull("until") | (_purchase_sort_key() < F.col("until")))
        )
        .groupBy("acquisition_channel_id", "order_channel_id", "touched")
        .agg(sum_amounts(revenue()).alias("revenue"))
        .withColumn("channel_id", F.explode("touched"))
        .groupBy("channel_id")
        .agg(
            sum_attributed_revenue("acquisition_channel_id").alias(
                "first_touch_revenue"
            ),
            sum_attributed_revenue("order_channel_id").alias("order_channel_revenue"),
            F.sum(safe_divide("revenue", F.size("touched"))).alias("shared_revenue"),
        )
    )
