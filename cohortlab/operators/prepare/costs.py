"""Impute missing cost of goods sold (COGS), without which an order contributes no margin."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import facts
from cohortlab.sources.schemas import MONEY

# Cost of goods as a share of revenue, by exchange flag.
COST_RATES = {0: "0.465", 1: "0.65"}


def estimate_cogs(
    orders: DataFrame, cost_rates: Mapping[int, str | float] = COST_RATES
) -> DataFrame:
    """Estimate each order's COGS, rounded to the cent, and use the estimate where the actual cost is null."""
    exchange_flag = F.col("is_size_exchange")
    rate = F.coalesce(
        *(
            F.when(exchange_flag == value, Decimal(str(share)))
            for value, share in cost_rates.items()
        )
    )
    return (
        facts.deduplicate_by_key(orders, "order_id")
        .withColumn(
            "estimated_cogs", F.round(F.col("gross_revenue") * rate, 2).cast(MONEY)
        )
        .select(
            "order_id",
            "estimated_cogs",
            F.coalesce("cogs", "estimated_cogs").alias("filled_cogs"),
            (F.isnull("cogs") & F.isnotnull("estimated_cogs")).alias("is_estimated"),
        )
    )
