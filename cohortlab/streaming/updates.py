"""Streaming jobs for order updates, which can arrive out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.operators.prepare.versions import latest_version
from cohortlab.relational.lookups import (
    broadcast_if_small,
    union_by_name,
    with_key_exists_flag,
)
from cohortlab.settings import DEFAULT_PROSPECT_FLOOR
from cohortlab.sources.schemas import (
    DATE,
    INT,
    LONG,
    ORDERS_SCHEMA,
    UTC_TIMESTAMP,
    build_schema,
)
from cohortlab.streaming.job import StreamJob, add_to_totals, deduplicate_stream

ORDER_STATE_SCHEMA = build_schema(
    build_schema(
        order_id=LONG, last_update_id=LONG, changed_at=UTC_TIMESTAMP, is_cancelled=INT
    ),
    ORDERS_SCHEMA[1:],
    versions=LONG,
)
WINDOW_COUNTS_SCHEMA = build_schema(
    window_start=DATE,
    updates=LONG,
    late_updates=LONG,
    orphan_updates=LONG,
    unknown_channel_updates=LONG,
    missing_cogs_updates=LONG,
    exchanges=LONG,
    flagged_updates=LONG,
)


class OrderState(StreamJob):
    """Maintain the latest version and the version count of each updated order.

    Cancelled orders are kept as tombstones so that a late-arriving older version cannot restore them.
    """

    name = "order_state"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.orders = self.by_id("order_state", ORDER_STATE_SCHEMA, "order_id")

    def prepare(self, updates: DataFrame) -> DataFrame:
        return deduplicate_stream(updates.drop("received_at"), "update_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing_orders = self.orders.read(before=batch_id, keys=batch)
        latest_orders = (
            union_by_name(
                [
                    batch.withColumn("versions", F.lit(1)),
                    existing_orders.withColumnRenamed("last_update_id", "update_id"),
                ]
            )
            .groupBy("order_id")
            .agg(
                latest_version(batch).alias("latest"),
                F.sum("versions").alias("versions"),
            )
            .select("order_id", "latest.*", "versions")
        )
        self.orders.upsert(
            latest_orders.withColumnRenamed("update_id", "last_update_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class QualityMonitor(StreamJob):
    """Count updates with data quality issues over windows of whole UTC days that slide by one day."""

    name = "quality_monitor"

    def __init__(
        self,
        customers: DataFrame,
        channels: DataFrame,
        out_dir: str | None = None,
        prospect_floor: int = DEFAULT_PROSPECT_FLOOR,
        window_days: int = 7,
        late_after_hours: int = 24,
    ):
        super().__init__(customers.sparkSession, out_dir)
        self.customer_ids = customers.select("customer_id").distinct()
        self.channels = broadcast_if_small(channels)
        self.prospect_floor = prospect_floor
        self.window_days = window_days
        self.late_after_hours = late_after_hours
        self.windows = self.versioned(
            "quality_windows", WINDOW_COUNTS_SCHEMA, ["window_start"]
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        deadline = F.col("changed_at") + F.make_dt_interval(
            hours=F.lit(self.late_after_hours)
        )
        updates_with_flags = updates.select(
            "update_id",
            "customer_id",
            "order_channel_id",
            "is_size_exchange",
            F.col("received_at").cast("date").alias("day"),
            (F.col("received_at") > deadline).alias("is_late"),
            F.isnull("cogs").alias("lacks_cogs"),
        )
        return deduplicate_stream(updates_with_flags, "update_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_counts = (
            with_key_exists_flag(
                batch, "order_channel_id", self.channels, "channel_id", "has_channel"
            )
            .groupBy("day")
            .agg(
                F.count("*").alias("updates"),
                F.count_if("is_late").alias("late_updates"),
                F.count_if(~F.col("has_channel")).alias("unknown_channel_updates"),
                F.count_if("lacks_cogs").alias("missing_cogs_updates"),
                F.sum("is_size_exchange").alias("exchanges"),
                F.count("is_size_exchange").alias("flagged_updates"),
            )
        )
        # Semi-join on the batch's ids first to avoid shuffling all customers for a small batch.
        known_customers = self.customer_ids.join(
            batch.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        orphan_counts = (
            batch.where(F.col("customer_id") < self.prospect_floor)
            .groupBy("customer_id", "day")
            .count()
            .join(known_customers, "customer_id", "left_anti")
            .groupBy("day")
            .agg(F.sum("count").alias("orphan_updates"))
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("day", self.window_days - 1), "day")
        )
        increments = union_by_name([daily_counts, orphan_counts]).withColumn(
            "window_start", window_starts
        )
        self.windows.replace(
            add_to_totals(self.windows, increments, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        windows = self.windows.read().withColumn(
            "exchange_share", safe_divide("exchanges", "flagged_updates")
        )
        return windows.drop("exchanges", "flagged_updates")
