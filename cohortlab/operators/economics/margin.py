"""Gross margin attributed to each customer's acquisition channel and compared with channel spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index, month_of
from cohortlab.functions.money import (
    sum_amounts,
    percent,
    safe_divide,
    rounded_ratio,
    total,
    fill_nulls_with_zero,
)
from cohortlab.functions.orders import margin, revenue
from cohortlab.operators import facts
from cohortlab.operators.cohorts.acquisition import with_acquisition_channel
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.relational.grids import build_month_channel_grid
from cohortlab.relational.partitions import (
    repartition_by_key,
    sort_merge_join,
    estimate_partition_count,
)

DISPLAY_HEADINGS = {
    "loss_at_acquisition_per_customer": "Loss at Acquisition per Customer"
}


def channel_margin(
    customers: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute revenue, COGS and margin per acquisition channel name, sorted by margin descending.

    Exchanges count as orders but add zero to the amounts. An order with null COGS adds revenue but no margin.
    Orders are counted once per matching customer row, including duplicates.
    """
    members = facts.count_copies(
        with_acquisition_channel(customers, channels).select(
            "customer_id", "acquisition_channel"
        )
    )

    def weighted_sum(measure: str) -> Column:
        return F.sum(F.col(measure) * F.col("row_count"))

    return (
        members.join(facts.order_totals(orders), "customer_id")
        .groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("customers"),
            weighted_sum("order_rows").alias("orders"),
            weighted_sum("revenue").alias("gross_revenue"),
            weighted_sum("cogs").alias("cogs"),
            weighted_sum("margin").alias("gross_margin_dollars"),
        )
        .withColumn(
            "gross_margin_pct", percent("gross_margin_dollars", "gross_revenue", 1)
        )
        .orderBy(F.desc_nulls_last("gross_margin_dollars"), "acquisition_channel")
    )


def acquisition_economics(
    customers: DataFrame,
    orders: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
) -> DataFrame:
    """Compute margin to date per customer, CAC and their difference for every month and channel.

    A negative difference is a loss. Each month and channel has one row per invoice, or one zero-spend row if none.
    """
    join_keys = ["month_id", "channel_id"]
    cohort_margin = (
        facts.count_rows_by_customer_cohort(customers)
        .join(facts.order_totals(orders), "customer_id", "left")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("customers_acquired"),
            F.sum(F.expr("margin * row_count")).alias("margin"),
        )
    )
    cohort_metrics = (
        build_month_channel_grid(months, channels)
        .join(cohort_margin, join_keys, "left")
        .join(monthly_spend.select(*join_keys, "spend"), join_keys, "left")
    )

    def average_per_customer(amount: Column | str) -> Column:
        return rounded_ratio(amount, "customers_acquired", 2)

    return (
        fill_nulls_with_zero(cohort_metrics, "customers_acquired", "margin", "spend")
        .orderBy(*join_keys, "spend")
        .select(
            "month_label",
            "channel_name",
            "customers_acquired",
            average_per_customer("margin").alias("margin_per_customer"),
            F.col("spend").alias("marketing_spend"),
            average_per_customer("spend").alias("cac"),
            average_per_customer(F.col("margin") - F.col("spend")).alias(
                "loss_at_acquisition_per_customer"
            ),
        )
    )


def cac_payback(
    customers: DataFrame,
    orders: DataFrame,
    months: DataFrame,
    monthly_spend: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute first-day margin net of CAC and the payback period in months for each cohort with positive spend."""
    members = facts.cohort_members(customers)
    spend = (
        facts.booked_spend(monthly_spend)
        .join(months, "month_id")
        .where(F.col("spend") > 0)
    )
    paid_cohorts = facts.cohort_sizes(members).join(
        spend.selectExpr("month_start AS cohort_month", "channel_id", "spend"),
        COHORT_KEY,
    )
    by_customer_day = facts.purchases(orders, as_of).groupBy(
        "customer_id", "order_date"
    )
    order_date = F.col("order_date")
    first_order_date = F.col("first_order_date")
    margin_by_age = (
        by_customer_day.agg(sum_amounts(margin()).alias("margin"))
        .join(members, "customer_id")
        .where(order_date >= first_order_date)
        .groupBy(
            *COHORT_KEY,
            (month_index(order_date) - month_index(first_order_date)).alias(
                "age_months"
            )
        )
        .agg(
            F.sum("margin").alias("margin"),
            F.sum(F.when(order_date == first_order_date, F.col("margin"))).alias(
                "first_day_margin"
            ),
        )
    )
    cumulative_window = Window.partitionBy(*COHORT_KEY).orderBy("age_months")
    return (
        paid_cohorts.join(margin_by_age, COHORT_KEY, "left")
        .withColumn(
            "is_repaid", F.sum("margin").over(cumulative_window) >= F.col("spend")
        )
        .groupBy(*COHORT_KEY, "customers", "spend")
        .agg(
            safe_divide("spend", "customers").alias("cac"),
            safe_divide(total("first_day_margin") - F.col("spend"), "customers").alias(
                "first_day_net_per_customer"
            ),
            safe_divide(total("margin"), "spend").alias("margin_to_spend"),
            F.min(F.when(F.col("is_repaid"), F.col("age_months"))).alias(
                "payback_months"
            ),
        )
    )


def margin_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a cube of purchases, exact distinct buyers, revenue and margin by month, acquisition and order channel.

    ``total_level`` is the grouping id, which distinguishes subtotals from null dimension values: it adds 4
    when the month is rolled up, 2 for the acquisition channel and 1 for the order channel.

    A distinct count under ``cube`` would shuffle every buyer eight times. Instead, each buyer's first row
    is flagged per month, per channel and overall. The flags are additive, so only pre-aggregated totals are cubed.
    """
    dimensions = ["order_month", "acquisition_channel_id", "order_channel_id"]
    acquisition_channels = facts.cohort_members(customers).selectExpr(
        "customer_id", "channel_id AS acquisition_channel_id"
    )

    def aggregate_purchases(purchases: DataFrame) -> DataFrame:
        return purchases.groupBy(
            "customer_id",
            month_of("order_date").alias("order_month"),
            "order_channel_id",
        ).agg(
            F.count("*").alias("purchases"),
            sum_amounts(revenue()).alias("revenue"),
            sum_amounts(margin()).alias("margin"),
        )

    num_partitions = estimate_partition_count(orders, customers)
    buyer_aggregates = repartition_by_key(
        facts.aggregate_per_buyer(orders, aggregate_purchases),
        ["customer_id"],
        num_partitions,
    )

    def flag_first_row(*partition_cols: str) -> Column:
        buyer_window = Window.partitionBy("customer_id", *partition_cols).orderBy(
            "order_month", "order_channel_id"
        )
        return (F.row_number().over(buyer_window) == 1).cast("long")

    buyer_flags = {
        "overall": flag_first_row(),
        "in_month": flag_first_row("order_month"),
        "in_channel": flag_first_row("order_channel_id"),
        "in_cell": F.lit(1),
    }
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("purchases", "revenue", "margin", *buyer_flags)
    ]
    is_month_rollup = F.grouping("order_month") == 1
    is_channel_rollup = F.grouping("order_channel_id") == 1
    buyers = (
        F.when(is_month_rollup & is_channel_rollup, F.sum("overall"))
        .when(is_month_rollup, F.sum("in_channel"))
        .when(is_channel_rollup, F.sum("in_month"))
        .otherwise(F.sum("in_cell"))
    )
    return (
        sort_merge_join(
            buyer_aggregates.withColumns(buyer_flags),
            acquisition_channels,
            ["customer_id"],
            "left",
            num_partitions,
        )
        .groupBy(*dimensions)
        .agg(*agg_exprs)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            buyers.alias("buyers"),
            *agg_exprs
        )
        .select("total_level", *dimensions, "purchases", "buyers", "revenue", "margin")
    )
