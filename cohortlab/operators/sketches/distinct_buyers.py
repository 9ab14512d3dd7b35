"""Approximate distinct buyers over overlapping periods, using HyperLogLog sketches built once and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import total
from cohortlab.operators import facts
from cohortlab.relational.grids import get_date_bounds, build_daily_calendar
from cohortlab.relational.lookups import union_by_name

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
LG_REGISTERS = 14


def _build_sketch_aggregates() -> list[Column]:
    """Return aggregates for the exact purchase count and an HLL buyer sketch. Both ignore null customer ids."""
    sketch = F.hll_sketch_agg("customer_id", LG_REGISTERS)
    return [F.count("customer_id").alias("purchases"), sketch.alias("buyers")]


def _merged() -> list[Column]:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return [total("purchases").alias("purchases"), estimate.alias("approx_buyers")]


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute a purchase count and a mergeable buyer sketch per month and order channel."""
    purchases = facts.purchases(orders.where(F.isnotnull("order_channel_id")))
    group_cols = [
        month_of("order_date").alias("order_month"),
        F.col("order_channel_id").alias("channel_id"),
    ]
    return purchases.groupBy(*group_cols).agg(*_build_sketch_aggregates())


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate buyers by month, quarter, year and all time, per channel and overall (null channel id)."""
    starts = {
        grain: F.trunc("order_month", grain) for grain in ("month", "quarter", "year")
    }
    starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .withColumn("channel_id", F.explode(F.array("channel_id", F.lit(None))))
        .groupBy("grain", "period_start", "channel_id")
        .agg(*_merged())
    )


def rolling_buyers(
    orders: DataFrame, window_sizes: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute purchases and approximate distinct buyers over trailing windows for every day.

    Days are grouped into blocks of the window length. Each window is then a suffix of one block plus a
    prefix of the next, both computed as cumulative unions. This takes three merges per day and window,
    whereas merging each window's daily sketches from scratch would take hundreds.
    """
    first_day, last_day = get_date_bounds(facts.filter_purchases(orders), "order_date")
    calendar = build_daily_calendar(facts.filter_purchases(orders), "order_date")
    daily = (
        union_by_name([facts.purchases(orders), calendar])
        .groupBy("order_date")
        .agg(*_build_sketch_aggregates())
    )
    day = F.col("order_date")
    window_days = F.col("window_days")
    block_start = F.date_sub(day, F.datediff(day, first_day) % window_days)
    block_window = Window.partitionBy(window_days, "block_start")

    def accumulate(as_of: Column, sort_order: Column) -> Column:
        running_window = block_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        purchases = F.sum("purchases").over(running_window)
        buyers = F.hll_union_agg("buyers").over(running_window)
        return F.struct(
            as_of.alias("as_of_date"),
            purchases.alias("purchases"),
            buyers.alias("buyers"),
        )

    # A window aligned with a block start is fully covered by that block's prefix, so it needs no suffix.
    window_end = F.when(day > F.col("block_start"), F.date_add(day, window_days - 1))
    return (
        daily.withColumn("window_days", F.explode(F.lit(list(window_sizes))))
        .withColumn("block_start", block_start)
        .select(
            window_days,
            F.array(
                accumulate(day, day.asc()), accumulate(window_end, day.desc())
            ).alias("parts"),
        )
        .select(window_days, F.inline("parts"))
        .where(F.col("as_of_date") <= last_day)
        .groupBy("as_of_date", window_days)
        .agg(*_merged())
    )
