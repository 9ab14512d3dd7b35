"""Row-level data quality validation that splits the input into valid and rejected rows.

Exact duplicates are validated once per group, with the group size in ``row_count``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import facts
from cohortlab.operators.quality.checks import with_customer_flag
from cohortlab.relational.lookups import broadcast_if_small, with_key_exists_flag
from cohortlab.relational.partitions import estimate_partition_count
from cohortlab.relational.skew import HotKeys, aggregate_by_key, repeat_rows
from cohortlab.settings import DEFAULT_PROSPECT_FLOOR

PUBLISHED = "published"
CONFLICT = "conflict"


def validate_customers(
    customers: DataFrame, channels: DataFrame, months: DataFrame
) -> DataFrame:
    """Label distinct customer rows with the first matching verdict: conflict, bad_channel, bad_month, published."""
    num_partitions = estimate_partition_count(customers)
    deduped = aggregate_by_key(
        customers, "customer_id", facts.count_copies, num_partitions
    )
    conflicts = (
        deduped.groupBy("customer_id")
        .agg(F.count("*").alias("variants"))
        .where("variants > 1")
    )
    df = HotKeys.find(customers, "customer_id").join(
        deduped, conflicts, "left", tasks=num_partitions
    )
    df = with_key_exists_flag(
        df,
        "acquisition_channel_id",
        broadcast_if_small(channels),
        "channel_id",
        "has_channel",
    )
    df = with_key_exists_flag(
        df, "acquisition_month_id", broadcast_if_small(months), "month_id", "has_month"
    )
    verdict = (
        F.when(F.isnotnull("variants"), CONFLICT)
        .when(~F.col("has_channel"), "bad_channel")
        .when(~F.col("has_month"), "bad_month")
        .otherwise(PUBLISHED)
    )
    return df.select(*deduped.columns, verdict.alias("verdict"))


def validate_orders(
    orders: DataFrame,
    customers: DataFrame,
    channels: DataFrame,
    prospect_floor: int = DEFAULT_PROSPECT_FLOOR,
) -> DataFrame:
    """Label distinct order rows with the first matching verdict: orphan, bad_channel, published."""
    deduped = aggregate_by_key(orders, "order_id", facts.count_copies)
    df = with_customer_flag(
        deduped,
        customers,
        HotKeys.find(orders, "customer_id"),
        estimate_partition_count(orders, customers),
    )
    df = with_key_exists_flag(
        df,
        "order_channel_id",
        broadcast_if_small(channels),
        "channel_id",
        "has_channel",
    )
    verdict = (
        F.when(
            ~F.col("has_customer") & (F.col("customer_id") < prospect_floor), "orphan"
        )
        .when(~F.col("has_channel"), "bad_channel")
        .otherwise(PUBLISHED)
    )
    return df.select(*deduped.columns, verdict.alias("verdict"))


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the deduplicated rows that passed validation, with their original columns."""
    return validated.where(F.col("verdict") == PUBLISHED).drop("row_count", "verdict")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return invalid and duplicate rows with their verdicts. Extra copies are ``copy``, unless in conflict."""
    verdict = F.col("verdict")
    row_count = F.col("row_count")
    duplicate_count = F.when(verdict == CONFLICT, 0).otherwise(row_count - 1)
    verdict_counts = F.array(
        F.struct(verdict, (row_count - duplicate_count).alias("times")),
        F.struct(F.lit("copy").alias("verdict"), duplicate_count.alias("times")),
    )
    data_cols = [
        name for name in validated.columns if name not in ("row_count", "verdict")
    ]
    exploded = validated.where((verdict != PUBLISHED) | (row_count > 1)).select(
        *data_cols, F.inline(verdict_counts)
    )
    return repeat_rows(exploded.where(verdict != PUBLISHED), "times")
