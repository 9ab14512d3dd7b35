"""Entry points that compute sketch-based estimates from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.sketches import distinct_buyers, distributions, overlap
from cohortlab.sources.warehouse import Warehouse


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per month and channel, and roll them up to quarters, years and all time."""
    sketches = distinct_buyers.monthly_buyer_sketches(Warehouse(spark, data_dir).orders)
    saved_sketches = Warehouse.for_output(spark, out_dir, "sketches").save(
        "monthly_buyer_sketches", sketches
    )
    return distinct_buyers.roll_up_buyers(saved_sketches)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 30, 90 and 365 days for every day."""
    return distinct_buyers.rolling_buyers(Warehouse(spark, data_dir).orders)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of lifetime revenue per cohort."""
    wh = Warehouse(spark, data_dir)
    return distributions.ltv_quantiles(wh.customers, wh.orders)


def approx_heavy_buyers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find buyers with enough orders to skew averages, such as marketplace and wholesale accounts."""
    return distributions.heavy_buyers(Warehouse(spark, data_dir).orders, min_share)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined reach and overlap of each pair of mail drops."""
    return overlap.audience_overlap(Warehouse(spark, data_dir).assignments)
