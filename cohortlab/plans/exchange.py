"""CSV import and export jobs for the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.operators.quality.profile import column_profile
from cohortlab.session import run_concurrently
from cohortlab.sources import folders
from cohortlab.sources.csv_tables import csv_path, read_csv_table, write_csv_table
from cohortlab.sources.schemas import (
    CORE_TABLE_SCHEMAS,
    CUSTOMERS_SCHEMA,
    TABLE_ALIASES,
)
from cohortlab.sources.scratch import ScratchSpace, new_scratch_path
from cohortlab.sources.warehouse import InputError, Warehouse


def export_tables(warehouse: Warehouse, csv_dir: str) -> None:
    """Write the seven core tables as CSV directories, overwriting previous exports."""
    writes = [
        partial(write_csv_table, warehouse.table(name), csv_path(csv_dir, name), schema)
        for name, schema in CORE_TABLE_SCHEMAS.items()
    ]
    run_concurrently(warehouse.spark, writes)


def _find_input(spark: SparkSession, csv_dir: str, name: str) -> tuple[str, StructType]:
    """Return the path of a table's CSV input and the schema its header must match."""
    candidates = [
        (name, CORE_TABLE_SCHEMAS[name]),
        *([TABLE_ALIASES[name]] if name in TABLE_ALIASES else []),
    ]
    for file_name, schema in candidates:
        if folders.exists(spark, csv_path(csv_dir, file_name)):
            return csv_path(csv_dir, file_name), schema
    raise InputError(f"{csv_dir} lacks the CSV input {name}")


def _stage_csv_tables(
    spark: SparkSession, csv_dir: str, scratch: ScratchSpace
) -> dict[str, DataFrame]:
    """Parse each of the seven CSV inputs once and stage it as a scratch table."""
    inputs = {name: _find_input(spark, csv_dir, name) for name in CORE_TABLE_SCHEMAS}

    def stage_table(name: str) -> DataFrame:
        return scratch.store(
            read_csv_table(spark, *inputs[name]).toDF(*CORE_TABLE_SCHEMAS[name].names)
        )

    return dict(
        zip(
            inputs,
            run_concurrently(spark, [partial(stage_table, name) for name in inputs]),
        )
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the seven core tables from a directory of CSV files, and return their column profile.

    A missing input, header mismatch or malformed row fails the job before any table is modified.
    The tables are registered as views in this session under their full names and aliases.
    If ``database`` is set, they are also copied to the catalog for other sessions to query.
    """
    target = Warehouse.for_output(spark, out_dir, "warehouse")
    with ScratchSpace(spark) as scratch:
        saved_tables = target.save_all(_stage_csv_tables(spark, data_dir, scratch))
    target.create_views()
    if database:
        target.copy_to_catalog(database)
    return column_profile(spark, saved_tables)


def warehouse_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the seven core tables as CSV, and read back the customers, whose text is the hardest to round-trip."""
    out_dir = out_dir or new_scratch_path(spark, "export")
    export_tables(Warehouse(spark, data_dir), out_dir)
    return read_csv_table(spark, csv_path(out_dir, "shop_customers"), CUSTOMERS_SCHEMA)
