"""Entry points that run the cohort analyses against a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.cohorts import acquisition, projection, rebuy, value
from cohortlab.settings import AS_OF
from cohortlab.sources.warehouse import Warehouse


def channel_acquisition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's customer count and first and last acquisition dates."""
    wh = Warehouse(spark, data_dir)
    return acquisition.channel_acquisition_summary(wh.customers, wh.channels)


def first_customers_per_channel(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the earliest customers of each acquisition channel."""
    wh = Warehouse(spark, data_dir)
    return acquisition.first_customers_per_channel(wh.customers, wh.channels, n)


def cohort_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acquisition counts for every month and channel, including zero counts."""
    wh = Warehouse(spark, data_dir)
    return acquisition.cohort_spine(wh.customers, wh.months, wh.channels)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue, orders and rebuys for each customer."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(value.customer_value(wh.customers, wh.orders))


def channel_cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average customer lifetime value to date by acquisition month and channel."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        value.channel_cohort_ltv(wh.customers, wh.orders, wh.months, wh.channels)
    )


def cohort_value_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each cohort's retention, revenue and margin by month."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        value.cohort_value_curve(wh.customers, wh.orders, as_of)
    )


def cohort_rebuy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each cohort that has made a repeat purchase."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        rebuy.cohort_rebuy_rate(wh.customers, wh.orders, wh.channels)
    )


def buyer_file_health(
    spark: SparkSession, data_dir: str, lookback: int = 3, threshold_pp: float = 5.0
) -> DataFrame:
    """Flag cohorts whose rebuy rate lags their channel's preceding cohorts by more than the threshold."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        rebuy.buyer_file_health(
            wh.customers, wh.orders, wh.channels, lookback, threshold_pp
        )
    )


def reactivation_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the win-back list of one-time buyers in lagging cohorts."""
    wh = Warehouse(spark, data_dir)
    audience = cast_decimals_to_double(
        rebuy.reactivation_audience(wh.customers, wh.orders, wh.channels)
    )
    return Warehouse.for_output(spark, out_dir, "reactivation").save(
        "reactivation_audience", audience
    )


def age_adjusted_rebuy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return rebuy rates within 30, 90, 180 and 365 days, so cohorts of different ages are comparable."""
    wh = Warehouse(spark, data_dir)
    return rebuy.age_adjusted_rebuy(wh.customers, wh.orders, as_of)


def rebuy_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the survival curve of time to first rebuy for each channel."""
    wh = Warehouse(spark, data_dir)
    return rebuy.rebuy_survival_curve(wh.customers, wh.orders, as_of)


def cohort_margin_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each cohort's margin per customer to the age of the oldest cohort."""
    wh = Warehouse(spark, data_dir)
    return projection.cohort_margin_projection(wh.customers, wh.orders, as_of)
