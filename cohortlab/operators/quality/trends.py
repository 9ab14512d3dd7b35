"""Time series checks on orders to detect rising exchange rates, outages and unexplained spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import percent, total
from cohortlab.functions.orders import is_exchange
from cohortlab.operators import facts
from cohortlab.relational.grids import (
    build_daily_spine,
    get_date_bounds,
    build_daily_calendar,
)
from cohortlab.relational.lookups import union_by_name, with_key_exists_flag


def size_exchange_share(orders: DataFrame) -> DataFrame:
    """Compute the share and cost of size exchanges per order month and channel, without deduplicating."""
    exchange_count = F.count_if(is_exchange())
    non_null_count = F.count("is_size_exchange")
    return orders.groupBy(
        month_of("order_date").alias("order_month"), "order_channel_id"
    ).agg(
        F.count("*").alias("orders"),
        non_null_count.alias("flagged_orders"),
        exchange_count.alias("exchanges"),
        percent(exchange_count, non_null_count, 2).alias("exchange_share_pct"),
        total(F.when(is_exchange(), F.col("cogs"))).alias("exchange_cogs"),
    )


def _count_daily_orders(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Count distinct orders for every calendar day, per known channel and overall (null channel id)."""
    dated_orders = orders.where(F.isnotnull("order_date"))
    counts = (
        facts.deduplicate_by_key(dated_orders, "order_id")
        .groupBy("order_date", "order_channel_id")
        .count()
    )
    rollup_id = F.lit(None).cast("long")
    series_ids = F.when(
        F.col("is_known"), F.array(rollup_id, "order_channel_id")
    ).otherwise(F.array(rollup_id))
    series_counts = with_key_exists_flag(
        counts, "order_channel_id", channels, "channel_id", "is_known"
    ).select(F.explode(series_ids).alias("channel_id"), "order_date", "count")
    spine = build_daily_spine(
        channels.select("channel_id"),
        *get_date_bounds(dated_orders, "order_date"),
        "order_date"
    )
    gap_filled = union_by_name(
        [series_counts, spine, build_daily_calendar(dated_orders, "order_date")]
    )
    return gap_filled.groupBy("channel_id", "order_date").agg(
        total("count").alias("orders")
    )


def _median(values: Column, size: int) -> Column:
    middle = F.slice(F.sort_array(values), (size + 1) // 2, 2 - size % 2)
    return F.aggregate(middle, F.lit(0.0), lambda acc, x: acc + x) / (2 - size % 2)


def daily_order_anomalies(
    orders: DataFrame,
    channels: DataFrame,
    baseline_days: int = 28,
    threshold: float = 4.0,
) -> DataFrame:
    """Score daily order counts against the median and median absolute deviation (MAD) of the preceding days.

    Medians prevent one promotion or outage from masking the next. Days without a full baseline are excluded.
    """
    baseline_window = (
        Window.partitionBy("channel_id")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    deviations = F.transform("recent", lambda count: F.abs(count - F.col("baseline")))
    score = F.col("anomaly_score")
    flag = (
        F.when(score > threshold, "spike")
        .when(score < -threshold, "drop")
        .otherwise("ok")
    )
    return (
        _count_daily_orders(orders, channels)
        .withColumn("recent", F.collect_list("orders").over(baseline_window))
        .where(F.size("recent") == baseline_days)
        .withColumn("baseline", _median(F.col("recent"), baseline_days))
        .withColumn("spread", _median(deviations, baseline_days))
        .withColumn(
            "anomaly_score", F.expr("(orders - baseline) / greatest(spread, 1)")
        )
        .withColumn("anomaly_flag", flag)
        .drop("recent")
    )
