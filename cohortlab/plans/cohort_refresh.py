"""Incrementally refresh cohort revenue and margin from order updates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index
from cohortlab.functions.money import (
    sum_amounts,
    cast_decimals_to_double,
    total,
    fill_nulls_with_zero,
)
from cohortlab.functions.orders import is_sale, margin, revenue
from cohortlab.operators import facts
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.operators.prepare.versions import VERSION_ORDER, is_not_cancelled
from cohortlab.relational.lookups import collect_summary, union_by_name
from cohortlab.sources.folders import join_path
from cohortlab.sources.schemas import (
    DATE,
    LONG,
    MONEY,
    MONEY_TOTAL,
    ORDER_UPDATES_SCHEMA,
    build_schema,
)
from cohortlab.sources.scratch import ScratchSpace, new_scratch_path
from cohortlab.sources.versioned import AppendTable, VersionedTable
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.watch import InputChangeDetector

_COHORT_SCHEMA = build_schema(cohort_month=DATE, channel_id=LONG)
_SALES_SCHEMA = build_schema(
    order_id=LONG, customer_id=LONG, revenue=MONEY, margin=MONEY_TOTAL
)
_CUSTOMER_TOTALS_SCHEMA = build_schema(
    _COHORT_SCHEMA,
    customer_id=LONG,
    orders=LONG,
    revenue=MONEY_TOTAL,
    margin=MONEY_TOTAL,
)
_COHORT_TOTALS_SCHEMA = build_schema(
    _COHORT_SCHEMA,
    customers=LONG,
    orders=LONG,
    buyers=LONG,
    revenue=MONEY_TOTAL,
    margin=MONEY_TOTAL,
)
_MEASURE_COLUMNS = ["orders", "revenue", "margin"]

# Pending batch ids are month indexes. These sentinel ids sort stored orders and applied updates before them.
_STORED, _APPLIED = -2, -1


def _is_customer_sale() -> Column:
    return is_sale() & F.isnotnull("customer_id")


def _sale_columns() -> list[Column]:
    """Return the customer id, revenue and margin columns of a sale."""
    return [F.col("customer_id"), revenue().alias("revenue"), margin().alias("margin")]


def _compute_customer_deltas(opening_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute deltas per customer and batch: current order versions minus the versions they superseded."""
    affected_sales = opening_sales.join(
        updates.select("order_id").distinct(), "order_id"
    )
    sale = F.when(
        is_not_cancelled() & _is_customer_sale(), F.struct(*_sale_columns())
    ).alias("sale")
    versions = union_by_name(
        [
            updates.select("order_id", "batch", *VERSION_ORDER, sale),
            affected_sales.select(
                "order_id",
                F.lit(_STORED).alias("batch"),
                F.struct(*_SALES_SCHEMA.names[1:]).alias("sale"),
            ),
        ]
    )
    # Stored rows have a null change timestamp, so they sort before any update.
    order_window = Window.partitionBy("order_id").orderBy("batch")
    sign = F.when(F.col("is_displaced") == 1, -1).otherwise(1)
    return (
        versions.groupBy("order_id", "batch")
        .agg(F.max(F.struct(*VERSION_ORDER, "sale")).alias("best"))
        .withColumn("current", F.max("best").over(order_window)["sale"])
        .withColumn("displaced", F.lag("current").over(order_window))
        .where(F.col("batch") != _STORED)
        .select(
            "batch",
            F.posexplode(F.array("current", "displaced")).alias("is_displaced", "sale"),
        )
        .where(F.isnotnull("sale"))
        .groupBy("sale.customer_id", "batch")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * F.col("sale.revenue")).alias("revenue"),
            F.sum(sign * F.col("sale.margin")).alias("margin"),
        )
    )


def _compute_cohort_deltas(
    customer_deltas: DataFrame, opening_totals: DataFrame
) -> DataFrame:
    """Sum customer deltas per cohort and batch. The buyer count changes when an order count moves to or from zero."""
    customer_window = Window.partitionBy("customer_id").orderBy("batch")
    orders_after = F.col("orders_after")
    buyer_delta = (orders_after > 0).cast("int") - (
        orders_after - F.col("orders") > 0
    ).cast("int")
    return (
        customer_deltas.join(
            opening_totals.select(
                "customer_id", *COHORT_KEY, F.col("orders").alias("opening_orders")
            ),
            "customer_id",
        )
        .withColumn(
            "orders_after",
            F.col("opening_orders") + F.sum("orders").over(customer_window),
        )
        .groupBy(*COHORT_KEY, "batch")
        .agg(
            F.sum(buyer_delta).alias("buyers"),
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
        )
    )


def _sum_by_cohort(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(*COHORT_KEY)
        .agg(
            *(
                total(name).alias(name)
                for name in ("customers", "buyers", *_MEASURE_COLUMNS)
            )
        )
    )


class CohortMarginTable:
    """Versioned table of cohort totals, with one version per applied batch of updates.

    A batch's updates are written first under its version number, and count as applied once that version is committed.
    Updates are therefore tracked by id, regardless of their timestamps or how late they arrive.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.watch = InputChangeDetector(spark, join_path(base_dir, "inputs"))
        self.sales = VersionedTable(
            spark, join_path(base_dir, "opening_sales"), _SALES_SCHEMA
        )
        self.opening = VersionedTable(
            spark,
            join_path(base_dir, "opening_customer_totals"),
            _CUSTOMER_TOTALS_SCHEMA,
        )
        self.updates = AppendTable(
            spark, join_path(base_dir, "applied_updates"), ORDER_UPDATES_SCHEMA
        )
        self.totals = VersionedTable(
            spark,
            join_path(base_dir, "cohort_margin"),
            _COHORT_TOTALS_SCHEMA,
            keep_history=True,
        )

    def align(self, customers: DataFrame, orders: DataFrame) -> None:
        """Rebuild the totals from the source tables and applied updates, on the first run or when the sources change."""
        customers = customers.select(
            "customer_id", "first_order_date", "acquisition_channel_id"
        )
        sales = orders.where(_is_customer_sale()).select("order_id", *_sale_columns())
        self.watch.if_changed(
            [customers, sales], lambda: self._rebuild(customers, sales)
        )

    def applied_updates(self) -> DataFrame:
        return self.updates.read_with_batch(before=self.totals.next_version())

    def applied_batches(self) -> list[datetime]:
        """Return the latest ``received_at`` timestamp of each applied batch."""
        batches = self.applied_updates().groupBy("batch").agg(F.max("received_at"))
        return [received_at for _, received_at in sorted(collect_summary(batches))]

    def refresh(self, updates: DataFrame) -> None:
        """Apply pending updates, batched by the month in which they were received.

        The large tables are scanned once for all pending months; applying a month touches only cohort-level rows.
        """
        applied = self.applied_updates().withColumn("batch", F.lit(_APPLIED))
        new_updates = facts.deduplicate_by_key(updates, "update_id").join(
            applied, "update_id", "left_anti"
        )
        with ScratchSpace(updates.sparkSession) as scratch:
            pending = scratch.store(
                new_updates.withColumn(
                    "batch", month_index("received_at")
                ).sortWithinPartitions("batch")
            )
            batches = sorted(collect_summary(pending.select("batch").distinct()))
            deltas = (
                scratch.store(self._changes(union_by_name([applied, pending])))
                if batches
                else None
            )
            for (batch,) in batches:
                in_batch = F.col("batch") == batch
                self._commit(
                    _sum_by_cohort(self.totals.read(), deltas.where(in_batch)),
                    pending.where(in_batch),
                )

    def _rebuild(self, customers: DataFrame, sales: DataFrame) -> None:
        self.sales.replace(facts.deduplicate_by_key(sales, "order_id"))
        by_customer = self.sales.read().groupBy("customer_id")
        customer_totals = by_customer.agg(
            F.count("*").alias("orders"),
            sum_amounts("revenue").alias("revenue"),
            sum_amounts("margin").alias("margin"),
        )
        members = facts.cohort_members(customers).join(
            customer_totals, "customer_id", "left"
        )
        self.opening.replace(fill_nulls_with_zero(members, *_MEASURE_COLUMNS))
        opening_totals = self.opening.read().selectExpr(
            "*", "1 AS customers", "CAST(orders > 0 AS int) AS buyers"
        )
        applied = self.applied_updates().withColumn("batch", F.lit(_APPLIED))
        self._commit(
            _sum_by_cohort(opening_totals, self._changes(applied)), applied.limit(0)
        )

    def _changes(self, updates: DataFrame) -> DataFrame:
        return _compute_cohort_deltas(
            _compute_customer_deltas(self.sales.read(), updates), self.opening.read()
        )

    def _commit(self, totals: DataFrame, updates: DataFrame) -> None:
        version = self.totals.next_version()
        self.updates.append(updates, version)
        self.totals.replace(totals, version)


def cohort_margin_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending order updates to the stored cohort totals and return the result."""
    warehouse = Warehouse(spark, data_dir)
    table = CohortMarginTable(
        spark, out_dir or new_scratch_path(spark, "cohort-margin")
    )
    table.align(warehouse.customers, warehouse.orders)
    table.refresh(warehouse.order_updates)
    return cast_decimals_to_double(table.totals.read())
