"""Per-buyer tables. Each batch is aggregated, merged with its buyers' existing rows, and upserted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import sum_amounts
from cohortlab.functions.orders import margin, revenue
from cohortlab.operators import facts
from cohortlab.relational.lookups import union_by_name
from cohortlab.sources.schemas import DATE, LONG, MONEY_TOTAL, build_schema
from cohortlab.streaming.job import StreamJob, deduplicate_stream

CUSTOMER_VALUE_SCHEMA = build_schema(
    customer_id=LONG,
    first_purchase_date=DATE,
    last_purchase_date=DATE,
    purchases=LONG,
    rebuys=LONG,
    revenue=MONEY_TOTAL,
    margin=MONEY_TOTAL,
)
SESSIONS_SCHEMA = build_schema(
    customer_id=LONG,
    spell_start=DATE,
    spell_end=DATE,
    purchases=LONG,
    revenue=MONEY_TOTAL,
)


def _deduplicate_purchases(orders: DataFrame, *amount_cols: str) -> DataFrame:
    purchases = facts.filter_purchases(orders).select(
        "order_id", "customer_id", "order_date", *amount_cols
    )
    return deduplicate_stream(purchases, "order_id")


class CustomerValue(StreamJob):
    """Lifetime purchases, rebuys, revenue and margin per buyer.

    If a late-arriving purchase predates the first purchase date, the purchases on that date become rebuys.
    """

    name = "customer_value"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.buyers = self.by_id("customer_value", CUSTOMER_VALUE_SCHEMA, "customer_id")

    def prepare(self, orders: DataFrame) -> DataFrame:
        return _deduplicate_purchases(orders, "gross_revenue", "cogs")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_totals = (
            batch.groupBy(
                "customer_id", F.col("order_date").alias("first_purchase_date")
            )
            .agg(
                F.count("*").alias("purchases"),
                sum_amounts(revenue()).alias("revenue"),
                sum_amounts(margin()).alias("margin"),
            )
            .selectExpr("*", "first_purchase_date AS last_purchase_date", "0 AS rebuys")
        )
        existing = self.buyers.read(before=batch_id, keys=batch)
        earliest_date = F.min("first_purchase_date").over(
            Window.partitionBy("customer_id")
        )
        rebuys = F.when(
            F.col("first_purchase_date") > earliest_date, F.col("purchases")
        ).otherwise(F.col("rebuys"))
        merged = (
            union_by_name([daily_totals, existing])
            .withColumn("rebuys", rebuys)
            .groupBy("customer_id")
            .agg(
                F.min("first_purchase_date").alias("first_purchase_date"),
                F.max("last_purchase_date").alias("last_purchase_date"),
                *(
                    F.sum(name).alias(name)
                    for name in ("purchases", "rebuys", "revenue", "margin")
                ),
            )
        )
        self.buyers.upsert(merged, batch_id)

    def result(self) -> DataFrame:
        return self.buyers.read()


class PurchaseSessions(StreamJob):
    """Purchase sessions per buyer, in which consecutive purchases are at most ``quiet_days`` apart.

    A late purchase can extend a session or merge two. ``session_window`` could not emit that without
    a watermark, and would sort all purchases of the largest account in one task. Instead, a buyer's new
    daily totals are merged with their stored sessions, and the result replaces those sessions.
    """

    name = "buying_spells"

    def __init__(
        self,
        spark: SparkSession,
        as_of: date,
        out_dir: str | None = None,
        max_gap_days: int = 90,
    ):
        super().__init__(spark, out_dir)
        self.as_of, self.quiet_days = as_of, max_gap_days
        self.spells = self.by_id("buying_spells", SESSIONS_SCHEMA, "customer_id")

    def prepare(self, orders: DataFrame) -> DataFrame:
        return _deduplicate_purchases(orders, "gross_revenue")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_totals = (
            batch.groupBy("customer_id", F.col("order_date").alias("spell_start"))
            .agg(
                F.count("*").alias("purchases"), sum_amounts(revenue()).alias("revenue")
            )
            .withColumn("spell_end", F.col("spell_start"))
        )
        existing = self.spells.read(before=batch_id, keys=batch)
        customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
        previous_end = F.max("spell_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            union_by_name([daily_totals, existing])
            .withColumn(
                "follows_lapse",
                F.datediff("spell_start", previous_end) > self.quiet_days,
            )
            .withColumn("spell_no", F.count_if("follows_lapse").over(customer_window))
            .groupBy("customer_id", "spell_no")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("purchases").alias("purchases"),
                F.sum("revenue").alias("revenue"),
            )
        )
        self.spells.upsert(merged, batch_id)

    def result(self) -> DataFrame:
        is_lapsed = F.datediff(F.lit(self.as_of), "spell_end") > self.quiet_days
        return self.spells.read().withColumn("is_lapsed", is_lapsed)
