"""Entry points that run the data preparation steps on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.prepare import costs, dimensions, versions
from cohortlab.sources.warehouse import Warehouse


def month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a month dimension covering the date range of all orders."""
    return dimensions.build_month_dimension_from_orders(
        Warehouse(spark, data_dir).orders
    )


def default_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five built-in channels mapped to this warehouse's channel ids and names."""
    return dimensions.map_channels(
        dimensions.build_channel_dimension(spark), Warehouse(spark, data_dir).channels
    )


def estimate_cogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of goods sold for each order, as a fallback where the actual cost is missing."""
    return costs.estimate_cogs(Warehouse(spark, data_dir).orders)


def order_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all versions of updated orders with their validity intervals, so past reports can be audited."""
    history = versions.order_version_history(Warehouse(spark, data_dir).order_updates)
    return Warehouse.for_output(spark, out_dir, "history").save(
        "order_version_history", history
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of pending order updates on monthly revenue."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        versions.revenue_restatement(wh.orders, wh.order_updates)
    )
