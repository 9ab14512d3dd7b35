"""Base class and helpers for streaming jobs: checkpointing, deduplication and incremental aggregation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlab.functions.money import total
from cohortlab.relational.lookups import union_by_name
from cohortlab.session import is_local, overridden
from cohortlab.sources.folders import exists, make, join_path
from cohortlab.sources.scratch import new_scratch_path, materialized
from cohortlab.sources.versioned import AppendTable, VersionedTable

# State never expires, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, object]:
    """Return defaults for the streaming state settings that the session has not configured."""
    # State partitions are never coalesced, so Spark's default of 200 would overload a single machine.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    return {
        key: value
        for key, value in (STATE_STORE_DEFAULTS | shuffle_conf).items()
        if spark.conf.get(key, None) is None
    }


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream by key, emitting each key only in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them before
    the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and is unchanged on replay, so a
    key is new as long as all its rows have the same arrival timestamp.
    """
    value_aggs = [
        F.max(name).alias(name) for name in stream.columns if name not in key_cols
    ]
    return (
        stream.withColumn("arrived_at", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(*value_aggs, F.expr("min(arrived_at) = max(arrived_at) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )


def add_to_totals(table: VersionedTable, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Return the per-key totals stored before ``batch_id`` plus the batch's deltas. Intended for small tables."""
    sums = [
        total(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    return (
        union_by_name([deltas, table.read(before=batch_id)])
        .groupBy(*table.key)
        .agg(*sums)
    )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to stored tables exactly once.

    The checkpoint and the tables are both stored in ``out_dir``; a job given the same directory resumes.
    A batch reads each table as it was before that batch and writes under its batch ID, so
    replaying a batch after a restart is idempotent.
    """

    name: str
    # Stateless jobs use "append".
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.out_dir = out_dir or new_scratch_path(spark, self.name)
        self._table_paths: list[str] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``; without one, process available input and stop."""
        checkpoint = join_path(self.out_dir, "checkpoints", self.name)
        if not exists(self.spark, checkpoint) and any(
            exists(self.spark, path) for path in self._table_paths
        ):
            # Batch IDs would restart from zero, and new batches would be mistaken for replays.
            raise FileExistsError(
                f"{self.out_dir} has tables of {self.name} but not their checkpoint"
            )
        make(self.spark, checkpoint)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with overridden(self.spark, _get_unset_state_defaults(self.spark)):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def versioned(
        self,
        name: str,
        schema: StructType,
        key_cols: Sequence[str] = (),
        sort_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, self._table_path(name), schema, key_cols, sort_by
        )

    def by_id(self, name: str, schema: StructType, key_col: str) -> VersionedTable:
        """Define a large versioned table sorted by ID, so a batch reads only the ranges that contain its IDs."""
        return self.versioned(name, schema, [key_col], sort_by=key_col)

    def appended(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(self.spark, self._table_path(name), schema, partition_by)

    def _table_path(self, name: str) -> str:
        self._table_paths.append(join_path(self.out_dir, name))
        return self._table_paths[-1]

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output_mode == "append":
            self.apply(batch, batch_id)
            return
        # Every action on a stateful batch updates the state again, and only a full read commits it.
        # Materializing the batch evaluates it exactly once, regardless of how ``apply`` uses it.
        with materialized(self.spark, batch) as materialized_batch:
            self.apply(materialized_batch, batch_id)
