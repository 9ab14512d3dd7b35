"""Column profiling for validating the output of a load or report run."""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from cohortlab.functions.money import coalesce_zero, total, fill_nulls_with_zero
from cohortlab.operators import facts
from cohortlab.relational.lookups import create_local_df, union_by_name
from cohortlab.sources.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, build_schema

_COLUMN_METADATA_SCHEMA = build_schema(
    column_id=INT,
    table_name=STRING,
    column_name=STRING,
    column_position=INT,
    is_text=BOOLEAN,
)


def _encode_as_integer(field: StructField) -> Column:
    """Encode an integer, date or decimal column as a long, keeping distinct values distinct."""
    column = F.col(field.name)
    if field.dataType == DATE:
        column = F.unix_date(column)
    elif isinstance(field.dataType, DecimalType):
        column = column * 10**field.dataType.scale
    return column.cast("long")


def _encode_as_string(field: StructField) -> Column:
    """Encode a string or double column losslessly as a string. Adding zero normalizes -0.0 to 0.0."""
    column = F.col(field.name)
    return (column + 0.0).cast("string") if field.dataType == DOUBLE else column


def _count_values(tables: Mapping[str, DataFrame], string_encoded: bool) -> DataFrame:
    """Count value frequencies in string and double columns if ``string_encoded``, otherwise in all other columns."""
    column_ids, unpivoted = count(), []
    for df in tables.values():
        value_cols = [
            (
                _encode_as_string(field)
                if string_encoded
                else _encode_as_integer(field)
            ).alias(str(column_id))
            for field, column_id in zip(df.schema, column_ids)
            if (field.dataType in (STRING, DOUBLE)) == string_encoded
        ]
        if value_cols:
            unpivoted.append(df.unpivot([], value_cols, "column_id", "value"))
    return facts.count_copies(
        union_by_name(unpivoted).withColumn("column_id", F.col("column_id").cast("int"))
    )


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus total length for strings.

    Each column is scanned once, and two aggregations cover all columns.
    """
    columns = [
        (name, field.name, position, field.dataType == STRING)
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    metadata = create_local_df(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        _COLUMN_METADATA_SCHEMA,
    )
    row_count = F.col("row_count")
    column_stats = union_by_name(
        _count_values(tables, string_encoded)
        .groupBy("column_id")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.length("value") * row_count if string_encoded else F.lit(0)).alias(
                "length"
            ),
        )
        for string_encoded in (True, False)
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    text_length = F.when(F.col("is_text"), coalesce_zero("length")).alias("text_length")
    profile = fill_nulls_with_zero(
        metadata.join(column_stats, "column_id", "left"), *count_cols
    )
    return profile.select(
        "table_name", "column_name", "column_position", *count_cols, text_length
    )


def compute_table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column and null cell counts."""
    nulls_per_row = F.expr(
        " + ".join(f"CAST(`{column}` IS NULL AS int)" for column in df.columns)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        total(nulls_per_row).alias("null_cells"),
    )
