"""Shared test helpers for building small warehouses and comparing Spark results with DuckDB."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlab import catalog
from cohortlab.settings import BROADCAST_ROWS, CHUNK_ROWS, HOT_KEY_ROWS
from cohortlab.sources.schemas import TABLE_SCHEMAS

# Low thresholds that force small inputs through the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_ROWS.conf_key: 0,
    HOT_KEY_ROWS.conf_key: 4,
    CHUNK_ROWS.conf_key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    "spark.sql.optimizer.windowGroupLimitThreshold": 2,
}

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert warehouse rows to Arrow. Dates and decimals may be strings, and omitted trailing columns are null."""
    schema = TABLE_SCHEMAS[name]

    def cast_value(value, field):
        parse = _PARSERS.get(field.dataType.typeName())
        return parse(str(value)) if parse and value is not None else value

    records = [
        {field.name: cast_value(value, field) for value, field in zip(row, schema)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def append_parquet_file(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores files with a leading underscore, so a running stream never reads a partially written file.
    staging_path = table_dir / "_landing"
    pq.write_table(to_arrow_table(name, rows), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_warehouse(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a warehouse with the given tables and return its path. All other tables are empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in a warehouse directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(query: catalog.Query, name: str, data_dir: str) -> list[tuple]:
    """Run the named reference SQL statement for an estimate or model query in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir).sql(catalog.get_reference_sql(query, name)).fetchall()
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting dates to strings and decimals to floats."""

    def normalize(value):
        return (
            str(value)
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    return [
        tuple(normalize(row[name]) for name in columns or df.columns)
        for row in df.collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: Sequence) -> list:
    """Build a sort key with non-float columns first, so floating-point error does not affect row order."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        exact_values,
        [round(value, 4) for value in row if isinstance(value, float)],
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named query's reference SQL."""
    expected = connect_duckdb(data_dir).sql(
        catalog.get_reference_sql(catalog.queries()[name])
    )
    duckdb_types = [str(column_type).lower() for column_type in expected.types]
    expected_dtypes = [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())
