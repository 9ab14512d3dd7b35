"""Per-buyer purchase sequences and the monthly buyer file rollforward."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index
from cohortlab.functions.money import coalesce_zero, total, fill_nulls_with_zero
from cohortlab.functions.orders import revenue
from cohortlab.operators import facts
from cohortlab.relational.sequences import RunningWindowSpec
from cohortlab.relational.skew import HotKeys

PURCHASE_SORT_KEY = ["order_date", "order_id"]


def customer_order_sequence(orders: DataFrame, trailing_days: int = 90) -> DataFrame:
    """Return each purchase's sequence number, days since the last, previous channel, and running and trailing revenue.

    Regular buyers use a single window. To handle skew, hot keys are numbered in slices and get their
    trailing revenue from daily totals.
    """
    hot_keys = HotKeys.find(orders, "customer_id")
    purchases = facts.purchases(orders).select(
        "customer_id",
        *PURCHASE_SORT_KEY,
        "order_channel_id",
        revenue().alias("revenue"),
    )
    sequence_spec = RunningWindowSpec(
        PURCHASE_SORT_KEY,
        number="purchase_no",
        totals={"running_revenue": "revenue"},
        previous={
            "previous_date": "order_date",
            "previous_channel_id": "order_channel_id",
        },
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )
    # Subtracting two cumulative sums takes linear time; a sliding frame would re-aggregate its rows for every day.
    prior_revenue, revenue_before_window = (
        coalesce_zero(
            F.sum("revenue").over(
                customer_window.rangeBetween(Window.unboundedPreceding, -days)
            )
        )
        for days in (1, trailing_days + 1)
    )
    regular_purchases, hot_purchases = hot_keys.split(purchases)
    sequenced = sequence_spec.windowed(regular_purchases, "customer_id").withColumn(
        "trailing", prior_revenue - revenue_before_window
    )
    if hot_keys:
        hot_sequenced = sequence_spec.sliced(hot_purchases, "customer_id")
        daily_revenue = hot_sequenced.groupBy("customer_id", "order_date").agg(
            F.sum("revenue").alias("revenue")
        )
        trailing_revenue = daily_revenue.select(
            "customer_id",
            "order_date",
            (prior_revenue - revenue_before_window).alias("trailing"),
        )
        sequenced = sequenced.unionByName(
            hot_keys.join(hot_sequenced, trailing_revenue, also_on=["order_date"])
        )
    return sequenced.select(
        "order_id",
        "customer_id",
        "order_date",
        "purchase_no",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        "previous_channel_id",
        "running_revenue",
        F.col("trailing").alias(f"revenue_prior_{trailing_days}d"),
    )


def buyer_file_rollforward(
    orders: DataFrame, months: DataFrame, active_months: int = 12
) -> DataFrame:
    """Compute the monthly rollforward of active buyers: opening + new + reactivated - lapsed = closing.

    A purchase keeps its buyer active for ``active_months``, including the purchase month. Each purchase
    month starts an interval that ends at the next one or when the buyer lapses. Identical intervals are
    aggregated before being exploded into calendar months.
    """
    purchase_months = (
        facts.filter_purchases(orders)
        .select("customer_id", month_index("order_date").alias("start"))
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    start = F.col("start")
    months_since_last = start - F.lag(start).over(customer_window)
    months_until_next = F.lead(start).over(customer_window) - start
    intervals = facts.count_copies(
        purchase_months.select(
            start,
            (start + F.least(months_until_next, F.lit(active_months))).alias("stop"),
            months_since_last.isNull().alias("is_new"),
            (months_since_last > active_months).alias("is_return"),
            (months_until_next.isNull() | (months_until_next > active_months)).alias(
                "lapses"
            ),
        )
    )
    month, stop = F.col("month"), F.col("stop")

    def count_buyers(condition: Column) -> Column:
        return total(F.when(condition, F.col("row_count")))

    buyer_counts = {
        "opening_buyers": count_buyers(month > start),
        "new_buyers": count_buyers((month == start) & F.col("is_new")),
        "reactivated_buyers": count_buyers((month == start) & F.col("is_return")),
        "lapsed_buyers": count_buyers((month == stop) & F.col("lapses")),
        "closing_buyers": count_buyers(month < stop),
    }
    by_month = (
        intervals.withColumn("month", F.explode(F.sequence(start, stop)))
        .groupBy(month)
        .agg(*(count.alias(name) for name, count in buyer_counts.items()))
    )
    calendar = months.select("month_start", month_index("month_start").alias("month"))
    return fill_nulls_with_zero(
        calendar.join(by_month, "month", "left").drop("month"), *buyer_counts
    )
