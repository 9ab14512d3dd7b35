"""Helpers for lookup tables and other small DataFrames, with size checks on broadcast and collect."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.settings import BROADCAST_ROWS

# Maximum number of summary rows to collect as input to a model solver.
MAX_SUMMARY_ROWS = 1_000_000
# Key range filter limits: maximum bucket count, bucket width in bits, and maximum range count.
_MOST_CELLS = 100_000
_CELL_BITS = 12
_MOST_RANGES = 256


def is_broadcastable(df: DataFrame) -> bool:
    return df.offset(BROADCAST_ROWS.get(df.sparkSession)).isEmpty()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is within the row limit; larger tables are shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def build_key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate of literal ranges covering all the integer keys, for data skipping on sorted Parquet.

    The ranges exclude the largest gaps between keys. If the keys span too many buckets, the predicate is always true.
    """
    buckets = (
        keys.select(column)
        .dropna()
        .groupBy(F.shiftright(column, _CELL_BITS))
        .agg(F.min(column), F.max(column))
    )
    bounds = sorted(row[1:] for row in buckets.take(_MOST_CELLS + 1))
    if not 0 < len(bounds) <= _MOST_CELLS:
        return F.lit(bool(bounds))
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MOST_RANGES - 1]), len(bounds)]
    predicates = [
        f"{column} >= {bounds[a][0]}L AND {column} <= {bounds[b - 1][1]}L"
        for a, b in pairwise(splits)
    ]
    # Combine predicates in pairs to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return F.expr(predicates[0])


def with_key_exists_flag(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag_column: str
) -> DataFrame:
    """Flag whether each row's key exists in a dimension table with unique keys. Null keys never match."""
    parent_keys = parent.select(F.col(parent_key).alias("_known_key"))
    joined = df.join(parent_keys, F.col(key) == F.col("_known_key"), "left")
    return joined.withColumn(flag_column, F.isnotnull("_known_key")).drop("_known_key")


def find_orphan_rows(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose key is null or missing from the parent table."""
    return df.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_summary(summary: DataFrame) -> list[Row]:
    """Collect an aggregate whose size depends on the number of dates or channels, not on data volume."""
    rows = summary.take(MAX_SUMMARY_ROWS + 1)
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"A summary of {summary.columns} has over {MAX_SUMMARY_ROWS:,} rows; check its keys."
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local parameters or fitted values, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
