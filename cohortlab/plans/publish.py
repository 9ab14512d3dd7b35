"""Publish valid customer and order rows and quarantine the rest."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero
from cohortlab.operators.quality import verdicts
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import aggregate_by_key
from cohortlab.session import run_concurrently
from cohortlab.settings import SHOP_PROSPECT_FLOOR
from cohortlab.sources.scratch import materialized
from cohortlab.sources.warehouse import Warehouse


def _publish(
    validated: DataFrame,
    target: Warehouse,
    table_name: str,
    id_column: str,
    revenue: Column,
) -> DataFrame:
    """Write a table's clean and quarantined rows, and summarise the written rows by verdict."""
    with materialized(target.spark, validated) as df:
        writes = [
            partial(
                target.below("clean").save, table_name, verdicts.get_valid_rows(df)
            ),
            partial(
                target.below("quarantine").save,
                table_name,
                verdicts.get_rejected_rows(df),
            ),
        ]
        clean, quarantined = run_concurrently(target.spark, writes)
    saved_df = union_by_name(
        [clean.withColumn("verdict", F.lit(verdicts.PUBLISHED)), quarantined]
    )
    agg_exprs = [F.count("*").alias("row_count"), F.sum(revenue).alias("revenue")]
    return (
        aggregate_by_key(
            saved_df,
            id_column,
            lambda subset: subset.groupBy(id_column, "verdict").agg(*agg_exprs),
        )
        .groupBy(F.lit(table_name).alias("table_name"), "verdict")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(id_column).alias("distinct_ids"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def quality_quarantine_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
) -> DataFrame:
    """Split customers and orders into clean and quarantined rows, and return counts by verdict.

    Each input row is written exactly once, to either ``<out_dir>/clean`` or ``<out_dir>/quarantine``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "published")
    for subdir in ("clean", "quarantine"):
        source.require_apart_from(target.below(subdir))

    def publish_customers() -> DataFrame:
        validated = verdicts.validate_customers(
            source.customers, source.channels, source.months
        )
        return _publish(validated, target, "shop_customers", "customer_id", F.lit(None))

    def publish_orders() -> DataFrame:
        validated = verdicts.validate_orders(
            source.orders, source.customers, source.channels, prospect_floor
        )
        return _publish(
            validated, target, "shop_orders", "order_id", coalesce_zero("gross_revenue")
        )

    return union_by_name(run_concurrently(spark, [publish_customers, publish_orders]))
