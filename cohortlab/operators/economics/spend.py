"""Booked marketing spend, seasonal spend plans and budget pacing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import SEASON_FACTORS, month_of, season_factor
from cohortlab.functions.money import coalesce_zero, safe_divide, rounded_ratio
from cohortlab.operators import facts
from cohortlab.relational.grids import build_month_channel_grid


def monthly_spend(invoices: DataFrame) -> DataFrame:
    """Return the unaggregated booked spend rows, sorted by month and channel."""
    return invoices.orderBy("month_id", "channel_id", "spend").select(
        "month_label", "channel_name", "spend"
    )


def paid_monthly_spend(invoices: DataFrame) -> DataFrame:
    """Return the spend rows with a positive amount."""
    return monthly_spend(invoices.where(F.col("spend") > 0))


def spend_plan(
    months: DataFrame,
    channels: DataFrame,
    budgets: DataFrame,
    factors: Mapping[int, str] = SEASON_FACTORS,
) -> DataFrame:
    """Compute seasonal ``planned_spend`` for every month and channel; null for channels without a budget."""
    return (
        build_month_channel_grid(months, channels)
        .join(budgets, "channel_code", "left")
        .withColumn("season_factor", season_factor(F.col("month_number"), factors))
        .withColumn(
            "planned_spend",
            F.round(F.col("season_factor") * F.col("monthly_budget"), 2),
        )
    )


def compare_plan_to_actual(plan: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare planned and booked spend; a negative ``overspend`` means spend is under budget."""
    actual_spend = coalesce_zero("spend")
    return plan.join(
        facts.booked_spend(invoices), ["month_id", "channel_id"], "left"
    ).select(
        "month_id",
        "month_label",
        "channel_id",
        "channel_code",
        "season_factor",
        "planned_spend",
        actual_spend.alias("actual_spend"),
        (actual_spend - F.col("planned_spend")).alias("overspend"),
    )


def spend_pacing(
    daily_spend: DataFrame, budgets: DataFrame, channel_code: str
) -> DataFrame:
    """Compare month-to-date spend with a channel's seasonal budget, prorated by day. A pace above 1 is overspend.

    ``daily_spend`` must have one ``day_spend`` per ``spend_date``.
    """
    spend_date = F.col("spend_date")
    budget = (
        budgets.where(F.col("channel_code") == channel_code)
        .select("monthly_budget")
        .scalar()
    )
    proration_numerator = (
        budget * season_factor(F.month(spend_date)) * F.dayofmonth(spend_date)
    )
    # The seasonal budget has four decimal places; scale both operands to preserve them in the division.
    planned_to_date = rounded_ratio(
        proration_numerator * 100, F.dayofmonth(F.last_day(spend_date)) * 100, 2
    )
    month_window = Window.partitionBy(month_of(spend_date)).orderBy(spend_date)
    return daily_spend.withColumns(
        {
            "month_to_date_spend": F.sum("day_spend").over(month_window),
            "planned_to_date": planned_to_date,
        }
    ).withColumn("pace", safe_divide("month_to_date_spend", "planned_to_date"))
