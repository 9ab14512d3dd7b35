"""Lifetime value (LTV) of customers and cohorts.

The LTV reports do not deduplicate their inputs: every order row matches every customer row with the
same id, so duplicates cause join fan-out, which the data quality checks measure. The fan-out is
computed from row counts and never materialized.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index, ascending_sequence
from cohortlab.functions.money import (
    coalesce_zero,
    percent,
    safe_divide,
    rounded_ratio,
    total,
    fill_nulls_with_zero,
)
from cohortlab.operators import facts
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.relational.lookups import union_by_name


def customer_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lifetime revenue, sale count and rebuy count for each customer with orders.

    A rebuy is a sale strictly after the stored first order date. Customer rows and daily order totals are unioned,
    and a running sum per id counts the customer rows whose first order date precedes each day. Each window
    partition has at most two rows per calendar day, regardless of the customer's order volume.
    """
    customer_row_counts = customers.groupBy(
        "customer_id", F.col("first_order_date").alias("order_date")
    ).agg(
        F.count("*").alias("customer_rows"),
        F.count("first_order_date").alias("dated_rows"),
    )
    daily_totals = facts.order_totals(orders, "order_date").select(
        "customer_id", "order_date", "sales", "revenue"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )
    prior_row_count = coalesce_zero(
        F.sum("dated_rows").over(
            customer_window.rangeBetween(Window.unboundedPreceding, -1)
        )
    )
    customer_rows = F.sum("customer_rows")
    return (
        union_by_name([customer_row_counts, daily_totals])
        .withColumn("begun_before", prior_row_count)
        .groupBy("customer_id")
        .agg(
            (F.sum("revenue") * customer_rows).alias("ltv_revenue"),
            (F.sum("sales") * customer_rows).alias("order_count"),
            F.sum(F.col("sales") * F.col("begun_before")).alias("rebuy_orders"),
        )
        .where(F.isnotnull("order_count"))
    )


def channel_cohort_ltv(
    customers: DataFrame, orders: DataFrame, months: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute cohort size, average LTV, average orders and rebuy rate per acquisition month and channel name.

    Customers without orders count toward the size and the rebuy rate but are excluded from both averages.
    """
    customer_window = Window.partitionBy("customer_id")
    customer_cohorts = facts.count_rows_by_customer_cohort(customers).withColumns(
        {
            "id_rows": F.sum("row_count").over(customer_window),
            "id_began": F.min("first_order_date").over(customer_window),
        }
    )
    row_count = F.col("row_count")
    # Fan-out applies twice: a customer's value is scaled by its total row count, then by its row count in the cohort.
    weight = row_count.cast("decimal(18,0)") * F.col("id_rows").cast("decimal(18,0)")
    cohort_totals = (
        customer_cohorts.join(facts.order_totals(orders), "customer_id", "left")
        .groupBy("month_id", "channel_id")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.col("revenue") * weight).alias("revenue"),
            F.sum(F.when(F.isnotnull("revenue"), row_count)).alias("rows_with_revenue"),
            F.sum(F.col("sales") * weight).alias("sales"),
            F.sum(F.when(F.isnotnull("sales"), row_count)).alias("rows_with_orders"),
            total(F.when(F.col("last_sale_date") > F.col("id_began"), row_count)).alias(
                "rebuyer_rows"
            ),
        )
    )
    return (
        cohort_totals.join(months, "month_id")
        .join(channels, "channel_id")
        .withColumnsRenamed(
            {"month_label": "cohort_month", "channel_name": "acquisition_channel"}
        )
        .groupBy("cohort_month", "month_start", "acquisition_channel")
        .agg(
            F.sum(row_count).alias("customers"),
            rounded_ratio(F.sum("revenue"), F.sum("rows_with_revenue"), 2).alias(
                "avg_ltv"
            ),
            rounded_ratio(F.sum("sales"), F.sum("rows_with_orders"), 2).alias(
                "avg_orders"
            ),
            percent(F.sum("rebuyer_rows"), F.sum(row_count), 1).alias("pct_rebuy"),
        )
        .orderBy("month_start", F.desc_nulls_last("avg_ltv"), "acquisition_channel")
    )


def cohort_triangle(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Return each cohort's size with its ``active_customers``, ``revenue`` and ``margin`` by age in months.

    Includes a row for every age up to the month of ``as_of``, even if there were no purchases.
    """
    members = facts.cohort_members(customers)
    age = month_index("order_month") - month_index("cohort_month")
    activity = (
        facts.buyer_months(orders)
        .join(members, "customer_id")
        .groupBy(*COHORT_KEY, age.alias("age_months"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
        )
    )
    ages = ascending_sequence(
        F.lit(0), month_index(F.lit(as_of)) - month_index("cohort_month")
    )
    triangle = (
        facts.cohort_sizes(members)
        .withColumn("age_months", F.explode(ages))
        .join(activity, [*COHORT_KEY, "age_months"], "left")
    )
    return fill_nulls_with_zero(triangle, "active_customers", "revenue", "margin")


def cohort_value_curve(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute retention and cumulative revenue and margin per customer for each age a cohort has reached."""
    cumulative_window = Window.partitionBy(*COHORT_KEY).orderBy("age_months")
    return cohort_triangle(customers, orders, as_of).select(
        *COHORT_KEY,
        "age_months",
        "customers",
        "active_customers",
        safe_divide("active_customers", "customers").alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cumulative_window), "customers").alias(
            "cumulative_revenue_per_customer"
        ),
        safe_divide(F.sum("margin").over(cumulative_window), "customers").alias(
            "cumulative_margin_per_customer"
        ),
    )
