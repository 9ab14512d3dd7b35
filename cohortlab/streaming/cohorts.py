"""Cohort tables built from the order stream. Duplicates do not affect them, so they keep no deduplication state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import percent
from cohortlab.functions.orders import (
    sale_amount_or_zero,
    has_customer_and_date,
    revenue,
)
from cohortlab.operators import facts
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.relational.lookups import union_by_name
from cohortlab.sources.folders import join_path
from cohortlab.sources.schemas import DATE, LONG, MONEY, MONEY_TOTAL, build_schema
from cohortlab.sources.scratch import materialized
from cohortlab.sources.watch import InputChangeDetector
from cohortlab.streaming.job import StreamJob, add_to_totals

_COHORT_SCHEMA = build_schema(cohort_month=DATE, channel_id=LONG)
MEMBERS_SCHEMA = build_schema(
    build_schema(customer_id=LONG, first_order_date=DATE), _COHORT_SCHEMA
)
LAST_SALES_SCHEMA = build_schema(customer_id=LONG, last_sale_date=DATE)
REBUY_COUNTS_SCHEMA = build_schema(_COHORT_SCHEMA, customers=LONG, rebuyers=LONG)
FIRST_ORDERS_SCHEMA = build_schema(
    customer_id=LONG,
    order_date=DATE,
    order_id=LONG,
    order_channel_id=LONG,
    revenue=MONEY,
)
ACQUISITIONS_SCHEMA = build_schema(
    _COHORT_SCHEMA, new_customers=LONG, first_order_revenue=MONEY_TOTAL
)
# Rebuy count versions encode the members table version in the high digits and the batch count in the low digits.
_MAX_BATCHES = 10**10


class CohortRebuy(StreamJob):
    """Rebuy rate per cohort, based on a snapshot of the customers at the start of a run.

    Every buyer's last sale is stored, even without a matching customer row. If the customers have changed since
    the last run, the counts are rebuilt from these sales before the stream resumes.
    """

    name = "cohort_rebuy"
    output_mode = "append"

    def __init__(self, customers: DataFrame, out_dir: str | None = None):
        super().__init__(customers.sparkSession, out_dir)
        self.customers = customers.select(
            "customer_id", "first_order_date", "acquisition_channel_id"
        )
        self.watch = InputChangeDetector(
            self.spark, join_path(self.out_dir, "cohort_inputs")
        )
        self.members = self.by_id("cohort_members", MEMBERS_SCHEMA, "customer_id")
        self.last_sales = self.by_id("last_sales", LAST_SALES_SCHEMA, "customer_id")
        self.cohorts = self.versioned("cohort_rebuy", REBUY_COUNTS_SCHEMA, COHORT_KEY)

    def prepare(self, orders: DataFrame) -> DataFrame:
        self.watch.if_changed([self.customers], self._rebuild)
        return facts.filter_purchases(orders).select("customer_id", "order_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.last_sales.read(before=batch_id, keys=batch).withColumnRenamed(
            "last_sale_date", "known_date"
        )
        latest_sales = batch.groupBy("customer_id").agg(
            F.max("order_date").alias("last_sale_date")
        )
        newer_sales = latest_sales.join(existing, "customer_id", "left").where(
            "known_date IS NULL OR last_sale_date > known_date"
        )
        with materialized(self.spark, newer_sales) as updates:
            self.last_sales.upsert(updates, batch_id)
            new_rebuyers = (
                updates.join(self.members.read(keys=updates), "customer_id")
                .where(
                    "last_sale_date > first_order_date AND (known_date IS NULL OR known_date <= first_order_date)"
                )
                .withColumn("rebuyers", F.lit(1))
            )
            version = self._counts_version(batch_id + 1)
            self.cohorts.replace(
                add_to_totals(self.cohorts, new_rebuyers, version), version
            )

    def result(self) -> DataFrame:
        return self.cohorts.read().withColumn(
            "rebuy_rate_pct", percent("rebuyers", "customers", 1)
        )

    def _rebuild(self) -> None:
        self.members.replace(facts.cohort_members(self.customers))
        cohorts = (
            self.members.read()
            .join(self.last_sales.read(), "customer_id", "left")
            .groupBy(*COHORT_KEY)
        )
        is_rebuyer = F.col("last_sale_date") > F.col("first_order_date")
        counts = cohorts.agg(
            F.count("*").alias("customers"), F.count_if(is_rebuyer).alias("rebuyers")
        )
        self.cohorts.replace(
            counts, self._counts_version(self.last_sales.next_version())
        )

    def _counts_version(self, batch_count: int) -> int:
        """Return the counts version. It already exists for a batch included in a rebuild, preventing double counting."""
        return self.members.latest_version() * _MAX_BATCHES + batch_count


def _build_acquisition_deltas(first_orders: DataFrame, sign: int) -> DataFrame:
    return first_orders.select(
        month_of("order_date").alias("cohort_month"),
        F.col("order_channel_id").alias("channel_id"),
        F.lit(sign).alias("new_customers"),
        (sign * F.col("revenue")).alias("first_order_revenue"),
    )


class NewCustomers(StreamJob):
    """First-touch acquisitions per month and channel.

    When an earlier order arrives late, its customer is reassigned to that order's month and channel.
    """

    name = "new_customers"
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.first_orders = self.versioned(
            "first_orders", FIRST_ORDERS_SCHEMA, ["customer_id"]
        )
        self.cohorts = self.versioned("new_customers", ACQUISITIONS_SCHEMA, COHORT_KEY)

    def prepare(self, orders: DataFrame) -> DataFrame:
        return (
            orders.where(has_customer_and_date())
            .withColumn("revenue", sale_amount_or_zero(revenue()))
            .select(FIRST_ORDERS_SCHEMA.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sort_key = F.struct("order_date", "order_id")
        existing = self.first_orders.read(before=batch_id, keys=batch).select(
            "customer_id", F.struct("*").alias("known")
        )
        new_first_orders = (
            facts.first_orders(batch)
            .join(existing, "customer_id", "left")
            .where(
                F.isnull("known")
                | (sort_key < F.struct("known.order_date", "known.order_id"))
            )
        )
        with materialized(self.spark, new_first_orders) as updates:
            self.first_orders.upsert(updates, batch_id)
            superseded = updates.where(F.isnotnull("known")).select("known.*")
            deltas = union_by_name(
                [
                    _build_acquisition_deltas(updates, +1),
                    _build_acquisition_deltas(superseded, -1),
                ]
            )
            self.cohorts.replace(
                add_to_totals(self.cohorts, deltas, batch_id).where(
                    "new_customers > 0"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.cohorts.read()
