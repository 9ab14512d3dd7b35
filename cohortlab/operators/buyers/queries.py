"""Entry points that run the buyer analyses against a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.buyers import history, ranking
from cohortlab.settings import AS_OF
from cohortlab.sources.warehouse import Warehouse


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its sequence number and the buyer's purchase history metrics."""
    return cast_decimals_to_double(
        history.customer_order_sequence(Warehouse(spark, data_dir).orders)
    )


def buyer_file_rollforward(
    spark: SparkSession, data_dir: str, active_months: int = 12
) -> DataFrame:
    """Return monthly counts of opening, new, reactivated, lapsed and closing buyers."""
    wh = Warehouse(spark, data_dir)
    return history.buyer_file_rollforward(wh.orders, wh.months, active_months)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each buyer's recency, frequency and revenue (RFM) scores for mail targeting."""
    return cast_decimals_to_double(
        ranking.rfm_scores(Warehouse(spark, data_dir).orders, as_of)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin by buyer percentile."""
    return cast_decimals_to_double(
        ranking.revenue_concentration(Warehouse(spark, data_dir).orders)
    )
