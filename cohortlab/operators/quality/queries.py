"""Entry points that run the data quality checks on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.quality import checks, records, trends
from cohortlab.settings import SHOP_PROSPECT_FLOOR
from cohortlab.sources.warehouse import Warehouse


def data_quality_report(
    spark: SparkSession, data_dir: str, prospect_floor: int = SHOP_PROSPECT_FLOOR
) -> DataFrame:
    """Run the six data quality checks. Review the results before relying on channel metrics."""
    wh = Warehouse(spark, data_dir)
    return checks.data_quality_report(
        wh.customers, wh.orders, wh.channels, wh.months, prospect_floor
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids and the revenue they overcount."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(checks.duplicate_customers(wh.customers, wh.orders))


def orphan_orders(
    spark: SparkSession, data_dir: str, prospect_floor: int = SHOP_PROSPECT_FLOOR
) -> DataFrame:
    """Return orders with no matching customer, classified as orphan, prospect or anonymous."""
    wh = Warehouse(spark, data_dir)
    return checks.orphan_orders(wh.orders, wh.customers, prospect_floor)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate purchases resubmitted under a new order id."""
    return cast_decimals_to_double(
        checks.double_submitted_orders(Warehouse(spark, data_dir).orders)
    )


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and orders with no match in the channel or month dimension."""
    wh = Warehouse(spark, data_dir)
    return checks.missing_dimension_keys(
        wh.customers, wh.orders, wh.channels, wh.months
    )


def customer_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records that are inconsistent with their first order or channel."""
    wh = Warehouse(spark, data_dir)
    return records.customer_record_audit(wh.customers, wh.orders, wh.channels)


def campaign_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a non-standard campaign tag."""
    return records.campaign_tag_audit(Warehouse(spark, data_dir).customers)


def size_exchange_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and cost of size exchanges by month and channel."""
    return cast_decimals_to_double(
        trends.size_exchange_share(Warehouse(spark, data_dir).orders)
    )


def daily_order_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Flag spikes and drops in each channel's daily order count against a trailing four-week baseline."""
    wh = Warehouse(spark, data_dir)
    return trends.daily_order_anomalies(wh.orders, wh.channels, threshold=threshold)
