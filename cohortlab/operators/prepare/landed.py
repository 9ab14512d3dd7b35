"""Parse raw lines from landed CSV files into typed records, with a reason for each rejected line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.functions import csv_records
from cohortlab.relational.skew import HotKeys
from cohortlab.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from cohortlab.sources.scratch import materialize

STATUS_OK = "ok"
# Schema of each source table that is ingested from files.
SOURCE_SCHEMAS = {"orders": ORDERS_SCHEMA, "customers": CUSTOMERS_SCHEMA}


def _with_header_flag(lines: DataFrame, header: str) -> DataFrame:
    """Drop valid header lines and add ``has_header``: true if the file has a valid header, otherwise null."""
    is_header = (F.col("line_no") == 1) & F.col("line_text").eqNullSafe(header)
    # Materializing gives Spark size statistics, so it can broadcast a small file list instead of shuffling the lines.
    valid_files = materialize(
        lines.where(is_header).selectExpr("file_name", "true AS has_header").distinct()
    )
    return HotKeys.find(lines, "file_name").join(
        lines.where(~is_header), valid_files, "left"
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    integer_pattern: str = csv_records.INTEGER_PATTERN,
) -> DataFrame:
    """Parse all lines except valid headers, adding ``status`` and the schema's columns (null unless ok).

    The first matching status applies: ``bad_header`` if the file does not start with the schema's
    column names, ``bad_shape`` for malformed quoting or a wrong field count, and ``bad_value`` if the
    first field is empty or any field cannot be parsed as its data type.
    """
    line_text = F.col("line_text")
    is_well_formed = F.col("has_header") & csv_records.is_valid_record(
        line_text, len(schema)
    )
    raw_cols = {
        f"{field.name}_text": csv_records.unquote(F.get("fields", i))
        for i, field in enumerate(schema)
    }
    typed_cols = {
        field.name: csv_records.parse_value(F.col(raw), field.dataType, integer_pattern)
        for field, raw in zip(schema, raw_cols)
    }
    parse_error_sql = " OR ".join(
        f"({name} IS NULL AND {raw} IS NOT NULL)"
        for name, raw in zip(typed_cols, raw_cols)
    )
    status = (
        F.when(F.isnull("has_header"), "bad_header")
        .when(F.isnull("fields"), "bad_shape")
        .when(F.isnull(schema.names[0]) | F.expr(parse_error_sql), "bad_value")
        .otherwise(STATUS_OK)
    )
    is_ok = F.col("status") == STATUS_OK
    return (
        _with_header_flag(lines, csv_records.header_line(schema))
        .withColumn(
            "fields", F.when(is_well_formed, csv_records.split_record(line_text))
        )
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *(F.when(is_ok, F.col(name)).alias(name) for name in typed_cols),
        )
    )


def parse_order_lines(landed_lines: DataFrame) -> DataFrame:
    return parse_lines(
        landed_lines.where(F.col("source_table") == "orders"), ORDERS_SCHEMA
    )


def parse_customer_lines(landed_lines: DataFrame) -> DataFrame:
    """Parse customer lines. Unlike in order lines, ids must be unsigned and have at most 18 digits."""
    return parse_lines(
        landed_lines.where(F.col("source_table") == "customers"),
        CUSTOMERS_SCHEMA,
        csv_records.ID_PATTERN,
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, status and raw text of each rejected line."""
    return parsed.where(F.col("status") != STATUS_OK).select(
        "line_id", "file_name", "line_no", "status", "line_text"
    )


def get_latest_customer_records(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record per customer by ``landed_at``, breaking ties by highest line id."""
    latest = F.max(F.struct("landed_at", "line_id", *CUSTOMERS_SCHEMA.names[1:])).alias(
        "latest"
    )
    accepted = parsed.where(F.col("status") == STATUS_OK)
    return accepted.groupBy("customer_id").agg(latest).select("customer_id", "latest.*")
