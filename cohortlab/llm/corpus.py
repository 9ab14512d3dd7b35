"""Vectorised Arrow transforms over document DataFrames, and row keys that identify a row after a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.llm.arrays import list_sizes, sizes_to_offsets
from cohortlab.session import overridden
from cohortlab.sources.scratch import ScratchSpace

T = TypeVar("T")
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Transforms allocate several 8-byte values per word or byte. At this batch size the arrays fit in the CPU cache.
BATCH_BYTES = 2**19

# Ids may be null or duplicated, so rows use a composite key of the id and a hash of the text.
ROW_KEY = ["doc_key", "text_key"]
ROW_KEY_SCHEMA = "doc_key long, text_key long"
_NULL_ID_SORT_KEY = 2**63 - 1


def row_key_columns() -> list[Column]:
    """Return the two ``ROW_KEY`` columns. They sort by id, with null ids last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY)).alias(
            "doc_key"
        ),
        F.xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(*row_key_columns(), "text")


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the row key, and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*row_key_columns(), F.struct("*").alias("row"))


def take_row_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[row_indices] for name in ROW_KEY}


def sample_by_id(df: DataFrame, n: int, n_rows: int) -> DataFrame:
    """Deterministically sample up to ``n`` of about ``n_rows`` rows by id hash. A prefilter avoids a full sort."""
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    return (
        df.where(hash_fraction * n_rows < 2 * n + 100)
        .orderBy(hash_fraction, *df.columns)
        .limit(n)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``limit`` bytes or list elements of ``column``. An oversized row gets its own batch."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        offsets = sizes_to_offsets(
            list_sizes(values)
            if is_list
            else pc.binary_length(values).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                np.searchsorted(offsets, offsets[start] + limit, "right") - 1, start + 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def cast_array(values, data_type: pa.DataType) -> pa.Array:
        if not isinstance(values, pa.Array):
            return pa.array(values, data_type)
        return values if values.type == data_type else values.cast(data_type)

    return pa.RecordBatch.from_arrays(
        [cast_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named arrays, casting them to ``output_schema``."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)
    names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batch.rename_columns(names) for batch in batches)
        )

    # Spark would parse a dot in a column name as nested field access.
    return df.toDF(
        *(name.replace(".", " dot ").replace("`", "'") for name in names)
    ).mapInArrow(process_partition, schema)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str | StructType,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-limited Arrow batch and return the resulting rows."""
    return map_arrow_partitions(
        df,
        lambda batches: map(func, split_batches(batches, column, limit)),
        output_schema,
    )


def annotate(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
    consume: bool = False,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``column``, replacing existing columns with the same names.

    With ``consume``, the input column is dropped instead of being sent back to the JVM.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_df = docs_df.drop(*added_schema.names)
    passthrough_df = input_df.drop(column) if consume else input_df

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return {**dict(zip(batch.schema.names, batch.columns)), **func(batch[column])}

    return map_arrow_batches(
        input_df,
        append_columns,
        StructType([*passthrough_df.schema, *added_schema]),
        column,
        limit,
    )


def apply_text_operator(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may filter rows or modify text, preserving the input columns whatever their names."""
    wrapped_df = docs_df.select(
        "doc_id", "text", as_struct(docs_df.drop("text").columns).alias("other_columns")
    )
    return (
        operator(wrapped_df)
        .select("text", "other_columns.*")
        .select(*map(_quote_identifier, docs_df.columns))
    )


def as_struct(names: Iterable[str]) -> Column:
    return F.struct(*map(_quote_identifier, names))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class WorkerLocal(Generic[T]):
    """A value that is lazily initialized once per Python worker and cached for the job's later tasks."""

    def __init__(self, spark: SparkSession, make: Callable[[], T]):
        self._recipe = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    @property
    def value(self) -> T:
        state = self._recipe.value
        if "made" not in state:
            state["made"] = cloudpickle.loads(state["make"])()
        return state["made"]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a multi-step job, cleaning up shuffle files as each intermediate table is written."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with overridden(spark, shuffle_cleanup_conf), ScratchSpace(spark) as scratch:
        yield scratch
