"""Entry points that run the spend and margin analyses against a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.economics import (
    attribution,
    incrementality,
    margin,
    social,
    spend,
)
from cohortlab.settings import AS_OF
from cohortlab.sources.warehouse import Warehouse


def channel_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, COGS and gross margin per acquisition channel."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        margin.channel_margin(wh.customers, wh.orders, wh.channels)
    )


def acquisition_economics(
    spark: SparkSession, data_dir: str, display_headings: bool = False
) -> DataFrame:
    """Return CAC, margin per customer and their difference by acquisition month and channel."""
    wh = Warehouse(spark, data_dir)
    report = cast_decimals_to_double(
        margin.acquisition_economics(
            wh.customers, wh.orders, wh.months, wh.channels, wh.monthly_spend
        )
    )
    return (
        report.withColumnsRenamed(margin.DISPLAY_HEADINGS)
        if display_headings
        else report
    )


def cac_payback(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the CAC payback period in months for each paid cohort."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        margin.cac_payback(wh.customers, wh.orders, wh.months, wh.monthly_spend, as_of)
    )


def margin_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard extract of buyers, revenue and margin, including all subtotals."""
    wh = Warehouse(spark, data_dir)
    cube = cast_decimals_to_double(margin.margin_cube(wh.customers, wh.orders))
    return Warehouse.for_output(spark, out_dir, "extracts").save("margin_cube", cube)


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per channel under first-touch, order-channel and linear attribution."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        attribution.attribution_comparison(wh.customers, wh.orders)
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked spend by month and channel, including unpaid channels."""
    return cast_decimals_to_double(
        spend.monthly_spend(Warehouse(spark, data_dir).monthly_spend)
    )


def paid_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked spend by month and channel, filtered to positive amounts."""
    return cast_decimals_to_double(
        spend.paid_monthly_spend(Warehouse(spark, data_dir).monthly_spend)
    )


def seasonal_spend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seasonal budget with actual spend for every month and channel."""
    wh = Warehouse(spark, data_dir)
    plan = spend.spend_plan(wh.months, wh.channels, wh.budgets)
    return cast_decimals_to_double(spend.compare_plan_to_actual(plan, wh.monthly_spend))


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid social spend per campaign type."""
    return cast_decimals_to_double(
        social.campaign_spend(Warehouse(spark, data_dir).social_spend)
    )


def daily_spend_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid social spend for every date and campaign type, exposing missing and duplicate rows."""
    return cast_decimals_to_double(
        social.daily_spend_spine(Warehouse(spark, data_dir).social_spend)
    )


def paid_social_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyer-file and acquisition campaigns on first orders, repeat orders and return on ad spend (ROAS)."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        social.paid_social_audit(wh.customers, wh.orders, wh.channels, wh.social_spend)
    )


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CAC and ROAS per UTM campaign."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        social.campaign_roas(wh.customers, wh.orders, wh.social_spend)
    )


def social_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile platform-reported paid social metrics with booked spend and warehouse orders."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        social.social_spend_reconciliation(
            wh.social_spend, wh.monthly_spend, wh.orders, wh.months, wh.channels
        )
    )


def channel_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental customers and their share of exposed conversions for each tested channel."""
    wh = Warehouse(spark, data_dir)
    return incrementality.channel_incrementality(
        wh.channel_tests, wh.test_assignments, wh.assignments, wh.orders, wh.channels
    )
