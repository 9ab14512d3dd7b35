"""Customer value distributions: quantiles per cohort and the heavy hitters that skew averages."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.operators import facts
from cohortlab.operators.facts import COHORT_KEY

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def ltv_quantiles(
    customers: DataFrame,
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute the exact buyer count and approximate lifetime revenue percentiles per cohort."""
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        facts.buyer_totals(orders)
        .join(facts.cohort_members(customers), "customer_id")
        .groupBy(*COHORT_KEY)
        .agg(F.count("*").alias("buyers"), quantiles.alias("quantiles"))
        .select(
            *COHORT_KEY,
            "buyers",
            *(
                F.get("quantiles", i).alias(f"ltv_p{p}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def heavy_buyers(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find accounts with at least ``min_share`` of all order rows. Accounts below half that are never returned.

    A single scan builds a frequent-items sketch per partition without shuffling orders. With
    16 / ``min_share`` counters, the count error is less than a quarter of the threshold.
    """
    num_counters = F.lit(ceil(16 / min_share))
    top_k = F.lit(ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        orders.where(F.isnotnull("customer_id"))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("orders"))
        # A constant key returns no rows on empty input; a global aggregate would fail with no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("orders").alias("total_orders"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_orders",
        )
        .toDF("customer_id", "approx_orders", "total_orders")
        .withColumn("order_share", safe_divide("approx_orders", "total_orders"))
        .where(F.col("order_share") >= 0.75 * min_share)
    )
