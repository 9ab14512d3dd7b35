"""Lossless CSV import and export, in the RFC 4180 dialect that other warehouses and dashboards read."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortlab.functions.csv_records import (
    header_line,
    is_valid_record,
    parse_value,
    split_record,
    unquote,
)
from cohortlab.functions.text import null_if_empty
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.sources.folders import join_path
from cohortlab.sources.schemas import STRING, build_schema
from cohortlab.sources.scratch import materialize
from cohortlab.sources.warehouse import InputError

# By default, Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(base_dir: str, table_name: str) -> str:
    """Return a table's ``<table>.csv`` path, which may be a single file or a directory of part files."""
    return join_path(base_dir, f"{table_name}.csv")


def write_csv_table(rows: DataFrame, path: str, schema: StructType) -> None:
    """Create or overwrite a directory of CSV part files with headers. Nulls and empty strings become empty fields."""
    rows.select(schema.names).write.options(**_CSV_OPTIONS, emptyValue="").mode(
        "overwrite"
    ).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema, rejecting values that would need lossy coercion.

    A header mismatch or an unclosed quote fails immediately. A malformed row or value, such as an amount with a
    comma or a third decimal place, fails at scan time. Files are split across tasks even if fields contain newlines.
    """
    read_records = (
        _read_multiline_records
        if _validate_lines(spark, path, schema)
        else _read_single_line_records
    )
    return read_records(spark, path, schema).select(*map(_cast_strict, schema))


def _read_single_line_records(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    reader = spark.read.schema(
        build_schema(**dict.fromkeys(schema.names, STRING))
    ).options(**_CSV_OPTIONS)
    return reader.csv(
        path, mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
    )


def _read_multiline_records(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read multiline records in parallel. Spark's built-in reader would process each file in a single task.

    A multiline record starts at a line with an odd number of quotes and ends at the next such line.
    """
    is_header = F.regexp_replace("value", r'"|\r\z', "") == header_line(schema)
    header_error = F.raise_error(
        F.concat(
            F.lit("The header does not conform, or is not the first line, in "), "file"
        )
    )
    is_data = (
        F.when(~F.col("is_first"), True).when(is_header, False).otherwise(header_error)
    )
    lines = _read_lines_with_quote_counts(spark, path).where(is_data)

    is_fragment = F.col("is_odd") | (F.col("odd_so_far") % 2 == 1)
    fragments = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    lines_by_record = lines.where(is_fragment).groupBy(
        "file", F.expr("(odd_so_far + 1) div 2")
    )
    multiline_records = lines_by_record.agg(
        F.array_join(fragments, "\n").alias("value")
    ).select("value")
    records = (
        lines.where(~is_fragment)
        .select("value")
        .union(multiline_records)
        .where(~F.col("value").isin("", "\r"))
    )

    record = F.col("record")
    record_error = F.raise_error(F.concat(F.lit("MALFORMED record: "), record))
    fields = F.when(
        is_valid_record(record, len(schema)), split_record(record)
    ).otherwise(record_error)
    return (
        records.select(F.regexp_replace("value", r"\r\z", "").alias("record"))
        .select(fields.alias("fields"))
        .select(
            *(
                unquote(F.col("fields")[i]).alias(name)
                for i, name in enumerate(schema.names)
            )
        )
    )


def _read_lines_with_quote_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, adding a per-file ``is_first`` flag and running count of lines with an odd number of quotes.

    The count is computed per file split, then offset by the total of the preceding splits. The lines are
    materialized first because a second scan may use different split boundaries.
    """
    text_df = spark.read.text(path, lineSep="\n")
    with_metadata = text_df.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
    line_cols = {
        "line": F.monotonically_increasing_id(),
        "is_odd": _has_odd_quotes("value"),
    }
    lines = materialize(with_metadata.withColumns(line_cols))
    split_totals = lines.groupBy("file", "split").agg(
        F.count_if("is_odd").alias("n_odd")
    )
    preceding_total = F.sum("n_odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("n_odd")
    offsets = broadcast_if_small(
        split_totals.select("file", "split", preceding_total.alias("odd_before"))
    )
    split_window = Window.partitionBy("file", "split").orderBy("line")
    return lines.join(offsets, ["file", "split"]).withColumns(
        {
            "odd_so_far": F.col("odd_before") + F.count_if("is_odd").over(split_window),
            "is_first": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )


def _has_odd_quotes(line_col: str) -> Column:
    return (
        F.octet_length(line_col)
        - F.octet_length(F.replace(line_col, F.lit('"'), F.lit("")))
    ) % 2 == 1


def _validate_lines(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Check raw lines for header and quote errors that Spark's parser misses. Return whether any record spans lines."""
    unquoted = F.replace("value", F.lit('"'), F.lit(""))
    has_open_quote = _has_odd_quotes("value")
    file_stats = (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(
            F.count_if(has_open_quote).alias("open_lines"),
            F.max(unquoted == header_line(schema)).alias("has_header"),
        )
    )
    max_open_lines, invalid_header_file, unclosed_quote_file = file_stats.selectExpr(
        "max(open_lines)",
        "min(file) FILTER (WHERE NOT has_header)",
        "min(file) FILTER (WHERE open_lines % 2 = 1)",
    ).first()
    if max_open_lines is None:
        raise InputError(f"{path} has no header")
    if invalid_header_file:
        raise InputError(
            f"In {invalid_header_file}, the header does not conform to {header_line(schema)}"
        )
    if unclosed_quote_file:
        raise InputError(f"{unclosed_quote_file} has an unclosed quote")
    return max_open_lines > 0


def _cast_strict(field: StructField) -> Column:
    text = null_if_empty(F.col(field.name))
    parse_error = F.raise_error(F.concat(F.lit(f"MALFORMED {field.name}: "), text))
    return F.coalesce(
        parse_value(text, field.dataType), F.when(text.isNotNull(), parse_error)
    ).alias(field.name)
