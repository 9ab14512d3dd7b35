"""Refresh the warehouse and its reports from all landed files and order updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.operators import facts
from cohortlab.operators.prepare import landed
from cohortlab.plans.report_run import store_and_report
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import join_lookup
from cohortlab.session import run_concurrently
from cohortlab.settings import SHOP_PROSPECT_FLOOR
from cohortlab.sources.folders import join_path
from cohortlab.sources.schemas import (
    CORE_TABLE_SCHEMAS,
    CUSTOMERS_SCHEMA,
    INT,
    LONG,
    ORDERS_SCHEMA,
    STRING,
    UTC_TIMESTAMP,
    build_schema,
)
from cohortlab.sources.scratch import ScratchSpace
from cohortlab.sources.versioned import VersionedTable
from cohortlab.sources.warehouse import Warehouse

# Precedence for changes to the same key: updates over landed lines, then latest timestamp, then highest change id.
_CHANGE_ORDER_SCHEMA = build_schema(
    is_update=INT, made_at=UTC_TIMESTAMP, change_id=LONG
)
_REJECTED_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, status=STRING, line_text=STRING
)


class _LatestChangeTable:
    """Stores the highest-precedence change per key. Upserts are idempotent and independent of arrival order."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.key, *self.fields = schema.names
        self.stored = VersionedTable(
            spark,
            path,
            build_schema(schema, _CHANGE_ORDER_SCHEMA, is_cancelled=INT),
            [self.key],
            self.key,
        )

    def offer(self, changes: DataFrame) -> None:
        precedence = F.struct(*_CHANGE_ORDER_SCHEMA.names)
        latest = changes.groupBy(self.key).agg(
            F.max(
                F.struct(*_CHANGE_ORDER_SCHEMA.names, "is_cancelled", *self.fields)
            ).alias("best")
        )
        existing = self.stored.read(keys=changes).select(
            self.key, precedence.alias("known")
        )
        joined = latest.select(self.key, "best.*").join(existing, self.key, "left")
        self.stored.upsert(
            joined.where(F.isnull("known") | (precedence > F.col("known"))),
            self.stored.next_version(),
        )

    def applied_to(self, df: DataFrame) -> DataFrame:
        latest_changes = self.stored.read()
        unchanged = join_lookup(
            df, latest_changes.select(self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(
            latest_changes.where("is_cancelled <> 1").select(df.columns)
        )


def _get_accepted_changes(parsed: DataFrame) -> DataFrame:
    change_cols = {
        "is_update": F.lit(0),
        "made_at": F.col("landed_at"),
        "change_id": F.col("line_id"),
    }
    return parsed.where(F.col("status") == landed.STATUS_OK).withColumns(
        change_cols | {"is_cancelled": F.lit(0)}
    )


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
) -> DataFrame:
    """Apply landed files and order updates, write the tables and all twelve reports, and return cohort LTV.

    ``<out_dir>/changes`` stores the highest-precedence change per customer and order, and ``rejected_lines`` the
    lines that failed to parse. Each run merges these changes with the source tables, so the result does not depend
    on how complete files and updates are batched across runs, and an interrupted job can safely be rerun.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "catch-up")
    source.require([*CORE_TABLE_SCHEMAS, "landed_lines", "order_updates"])
    source.require_apart_from(target.below("warehouse"))
    customer_changes = _LatestChangeTable(
        spark, join_path(target.folder, "changes", "customers"), CUSTOMERS_SCHEMA
    )
    order_changes = _LatestChangeTable(
        spark, join_path(target.folder, "changes", "orders"), ORDERS_SCHEMA
    )
    quarantine = VersionedTable(
        spark, join_path(target.folder, "rejected_lines"), _REJECTED_SCHEMA, ["line_id"]
    )

    with ScratchSpace(spark) as scratch:
        customer_lines = scratch.store(landed.parse_customer_lines(source.landed_lines))
        order_lines = scratch.store(landed.parse_order_lines(source.landed_lines))
        updates = source.order_updates.selectExpr(
            "*", "1 is_update", "changed_at made_at", "update_id change_id"
        )
        rejected = union_by_name(
            map(landed.rejected_lines, (customer_lines, order_lines))
        )
        writes = [
            partial(customer_changes.offer, _get_accepted_changes(customer_lines)),
            partial(
                order_changes.offer,
                union_by_name([_get_accepted_changes(order_lines), updates]),
            ),
            partial(quarantine.upsert, rejected, quarantine.next_version()),
        ]
        run_concurrently(spark, writes)

    tables = {name: source.table(name) for name in CORE_TABLE_SCHEMAS} | {
        "shop_customers": customer_changes.applied_to(source.customers),
        "shop_orders": order_changes.applied_to(
            facts.deduplicate_by_key(source.orders, "order_id")
        ),
    }
    return store_and_report(tables, target, prospect_floor=prospect_floor)[
        "channel_cohort_ltv"
    ]
