"""Jobs that build, repair and upsert into the customer table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.mail.matchback import get_converted_prospects
from cohortlab.operators.prepare import customers as derive
from cohortlab.operators.prepare import landed
from cohortlab.operators.prepare.dimensions import build_month_dimension_from_orders
from cohortlab.operators.quality.records import find_cohort_month_mismatches
from cohortlab.relational.skew import join_lookup
from cohortlab.settings import RESPONSE_DAYS
from cohortlab.sources.schemas import CUSTOMERS_SCHEMA
from cohortlab.sources.scratch import materialized
from cohortlab.sources.warehouse import Warehouse


def warehouse_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the month dimension and a first-touch customer table from the orders, and write both."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "prepared")
    source.require_apart_from(target)
    months = target.save(
        "calendar_months", build_month_dimension_from_orders(source.orders)
    )
    customers = (
        derive.build_first_touch_customers(source.orders, source.channels)
        .transform(derive.carry_over_subtypes, source.customers)
        .transform(derive.assign_cohort_month, months)
        .transform(derive.tag_campaigns)
    )
    return target.save("shop_customers", customers.select(CUSTOMERS_SCHEMA.names))


def cohort_month_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute cohort months from first order dates, write the customer table, and return the changed rows."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "repaired")
    source.require_apart_from(target)
    target.save(
        "shop_customers", derive.assign_cohort_month(source.customers, source.months)
    )
    return find_cohort_month_mismatches(source.customers, source.months)


def customer_files_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed customer files, and return the table with each row's ``change_kind``.

    The most recently landed record replaces all rows with the same id. Rejected lines are written, with
    their raw text, to ``rejected_customer_lines``. The first run copies the customer table into ``out_dir``,
    which may be the same as ``data_dir``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "customers")
    table = target.for_upserts("shop_customers", source)
    version = table.next_version()
    with materialized(
        spark, landed.parse_customer_lines(source.landed_lines)
    ) as parsed:
        target.save("rejected_customer_lines", landed.rejected_lines(parsed))
        table.upsert(landed.get_latest_customer_records(parsed), version)

    previous = table.read(before=version)
    upserted = table.changes(version)
    existing_ids = previous.selectExpr(
        "customer_id", "'replaced' AS change_kind"
    ).distinct()
    unchanged = join_lookup(
        previous, upserted.select("customer_id"), "customer_id", "left_anti"
    )
    tagged_unchanged = unchanged.selectExpr("*", "'kept' AS change_kind")
    return tagged_unchanged.unionByName(
        upserted.join(existing_ids, "customer_id", "left").fillna(
            {"change_kind": "inserted"}
        )
    )


def promote_prospects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Insert mailed prospects who converted into the customer table, and return the new rows.

    Prospects are checked against the stored table, so reruns insert no duplicates. The first run copies
    the customer table into ``out_dir``, which may be the same as ``data_dir``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "customers")
    table = target.for_upserts("shop_customers", source)
    version = table.next_version()
    new_customers = get_converted_prospects(
        table.read(),
        source.assignments,
        source.orders,
        source.channels,
        source.months,
        window_days,
    )
    table.upsert(new_customers, version)
    return table.changes(version)
