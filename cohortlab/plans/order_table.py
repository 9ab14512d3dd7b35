"""Jobs that ingest new and updated orders into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.prepare import landed
from cohortlab.operators.prepare.versions import get_latest_versions
from cohortlab.relational.lookups import union_by_name
from cohortlab.session import cached
from cohortlab.sources.schemas import ORDERS_SCHEMA
from cohortlab.sources.versioned import VersionedTable
from cohortlab.sources.warehouse import Warehouse


def order_files_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid records from the landed order files, quarantine the rest, and return each line's status."""
    columns = ["line_id", "file_name", "line_no", "status", *ORDERS_SCHEMA.names]
    with cached(
        landed.parse_order_lines(Warehouse(spark, data_dir).landed_lines)
    ) as parsed:
        outputs = {
            "staged_orders": parsed.where(F.col("status") == landed.STATUS_OK).select(
                columns
            ),
            "rejected_order_lines": landed.rejected_lines(parsed),
        }
        saved_tables = Warehouse.for_output(spark, out_dir, "staging").save_all(outputs)
    return union_by_name(saved_tables.values()).select(columns)


def apply_order_updates(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert the versions that are newer than the stored ones. Only changed orders are written."""
    version = F.struct("changed_at", "last_update_id")
    applied_versions = (
        table.read()
        .where(F.isnotnull("last_update_id"))
        .select("order_id", version.alias("applied"))
    )
    newer_versions = (
        get_latest_versions(updates)
        .withColumnRenamed("update_id", "last_update_id")
        .join(applied_versions, "order_id", "left")
        .where(F.isnull("applied") | (version > F.col("applied")))
    )
    table.upsert(newer_versions, table.next_version())


def order_updates_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and cancelled orders into the order table, and return it.

    Updates may be out of order, duplicated or batched arbitrarily. The first run copies the distinct
    orders into ``out_dir``, which may be the same as ``data_dir``, and later runs add any new ones.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "orders")
    table = target.for_upserts("shop_orders", source)
    apply_order_updates(table, source.order_updates)
    return target.current_rows("shop_orders").select(
        *ORDERS_SCHEMA.names, "last_update_id"
    )
