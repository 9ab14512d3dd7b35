"""Repeat purchase metrics. A rebuy is a sale dated strictly after the customer's stored first order date."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import (
    percent,
    safe_divide,
    rounded_ratio,
    fill_nulls_with_zero,
)
from cohortlab.functions.orders import is_sale
from cohortlab.operators import facts
from cohortlab.operators.cohorts.acquisition import with_acquisition_channel
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.skew import join_lookup
from cohortlab.sources.scratch import materialize, materialized

NAMED_COHORT_KEY = ["cohort_month", "acquisition_channel"]
LAGGING_FLAG = "needs_reactivation"


def _get_rebuy_status(
    customers: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return one row per customer id, first-order month and channel name, with a ``rebought`` flag."""
    members = (
        with_acquisition_channel(customers, channels)
        .withColumn("cohort_month", month_of("first_order_date"))
        .groupBy("customer_id", *NAMED_COHORT_KEY)
        .agg(F.min("first_order_date").alias("first_order_date"))
    )
    has_rebought = F.coalesce(
        F.col("last_sale_date") > F.col("first_order_date"), F.lit(False)
    )
    joined = members.join(facts.order_totals(orders), "customer_id", "left")
    return joined.select(*members.columns, has_rebought.alias("rebought"))


def _compute_rebuy_rates(rebuy_status: DataFrame) -> DataFrame:
    counts = rebuy_status.groupBy(*NAMED_COHORT_KEY).agg(
        F.count("*").alias("customers"), F.count_if("rebought").alias("rebuyers")
    )
    return counts.withColumn("rebuy_rate_pct", percent("rebuyers", "customers", 1))


def _benchmark_column_name(lookback: int) -> str:
    return f"prior_{lookback}_cohort_avg_rebuy_pct"


def cohort_rebuy_rate(
    customers: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return distinct customer and rebuyer counts and the rebuy rate per first-order month and channel name."""
    return _compute_rebuy_rates(_get_rebuy_status(customers, orders, channels))


def flag_lagging_cohorts(
    rates: DataFrame, lookback: int = 3, threshold_pp: float = 5
) -> DataFrame:
    """Flag cohorts whose rate lags the unweighted mean of their channel's preceding cohorts.

    Months without a cohort are skipped. Rates are compared as exact decimals rounded to one place, so a
    gap of exactly ``threshold_pp`` is never flagged.
    """
    channel_window = Window.partitionBy("acquisition_channel").orderBy(
        F.asc_nulls_last("cohort_month")
    )
    lookback_window = channel_window.rowsBetween(-lookback, -1)
    rate = F.col("rebuy_rate_pct")
    benchmark = _benchmark_column_name(lookback)
    is_lagging = F.col("gap_pp") > Decimal(str(threshold_pp))
    return (
        rates.withColumn(
            benchmark,
            rounded_ratio(
                F.sum(rate).over(lookback_window),
                F.count(rate).over(lookback_window),
                1,
            ),
        )
        .withColumn("gap_pp", F.col(benchmark) - rate)
        .withColumn("health_flag", F.when(is_lagging, LAGGING_FLAG).otherwise("ok"))
    )


def buyer_file_health(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    lookback: int = 3,
    threshold_pp: float = 5,
) -> DataFrame:
    """Return each cohort's rebuy rate, benchmark and health flag, newest first."""
    return (
        flag_lagging_cohorts(
            cohort_rebuy_rate(customers, orders, channels), lookback, threshold_pp
        )
        .select(
            *NAMED_COHORT_KEY,
            "customers",
            "rebuy_rate_pct",
            _benchmark_column_name(lookback),
            "health_flag",
        )
        .orderBy(F.desc_nulls_last("cohort_month"), "acquisition_channel")
    )


def reactivation_audience(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    lookback: int = 3,
    threshold_pp: float = 5,
) -> DataFrame:
    """Return customers in lagging cohorts who never rebought, with lifetime revenue. Null cohort months are excluded."""
    with materialized(
        orders.sparkSession, _get_rebuy_status(customers, orders, channels)
    ) as rebuy_status:
        lagging_cohorts = flag_lagging_cohorts(
            _compute_rebuy_rates(rebuy_status), lookback, threshold_pp
        ).where(F.col("health_flag") == LAGGING_FLAG)
        non_rebuyers = rebuy_status.where(~F.col("rebought")).join(
            broadcast_if_small(lagging_cohorts), NAMED_COHORT_KEY
        )
        audience = materialize(
            non_rebuyers.select(
                *NAMED_COHORT_KEY, "customer_id", "first_order_date", "gap_pp"
            )
        )
    sales = orders.where(is_sale()).select(
        "order_id", "customer_id", "gross_revenue", "is_size_exchange"
    )
    audience_sales = join_lookup(
        sales, audience.select("customer_id"), "customer_id", "left_semi"
    )
    with_revenue = audience.join(
        facts.lifetime_revenue(audience_sales), "customer_id", "left"
    )
    return fill_nulls_with_zero(
        with_revenue.select(*audience.columns, "lifetime_revenue"), "lifetime_revenue"
    )


def _compute_days_to_rebuy(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return days observed and days to first rebuy (null if none) for each customer acquired by ``as_of``."""
    members = facts.cohort_members(customers).where(F.col("first_order_date") <= as_of)
    elapsed_days = F.datediff("order_date", "first_order_date")
    return (
        members.join(facts.purchase_days(orders, as_of), "customer_id", "left")
        .groupBy("customer_id", *COHORT_KEY, "first_order_date")
        .agg(F.min(F.when(elapsed_days > 0, elapsed_days)).alias("rebuy_day"))
        .withColumn("observed_days", F.datediff(F.lit(as_of), "first_order_date"))
    )


def age_adjusted_rebuy(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    horizons: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Compute rebuy rates within fixed horizons, counting only customers observed for the full horizon.

    Lifetime rates are biased towards older cohorts; fixed horizons make cohorts of any age comparable.
    """
    horizon = F.col("horizon_days")
    return (
        _compute_days_to_rebuy(customers, orders, as_of)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .where(F.col("observed_days") >= horizon)
        .groupBy(*COHORT_KEY, horizon)
        .agg(
            F.count("*").alias("mature_customers"),
            F.count_if(F.col("rebuy_day") <= horizon).alias("rebuyers"),
        )
        .withColumn("rebuy_rate", safe_divide("rebuyers", "mature_customers"))
    )


def rebuy_survival_curve(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute each channel's Kaplan-Meier estimate of the share yet to rebuy, by days since the first order.

    Customers without a rebuy are right-censored at ``as_of``.
    """
    durations = (
        _compute_days_to_rebuy(customers, orders, as_of)
        .groupBy(
            "channel_id",
            F.coalesce("rebuy_day", "observed_days").alias("days_since_first"),
        )
        .agg(F.count("*").alias("leaving"), F.count("rebuy_day").alias("rebuys"))
    )
    channel_window = Window.partitionBy("channel_id")
    survival = F.product(1 - safe_divide("rebuys", "at_risk")).over(
        channel_window.orderBy("days_since_first")
    )
    return (
        durations.withColumn(
            "at_risk",
            F.sum("leaving").over(channel_window.orderBy(F.desc("days_since_first"))),
        )
        .where(F.col("rebuys") > 0)
        .select(
            "channel_id",
            "days_since_first",
            "at_risk",
            "rebuys",
            survival.alias("not_yet_rebought"),
        )
    )
