"""Size shuffles and joins by row count for tables that grow with business volume.

Spark sizes them by compressed bytes, but ids and dates use many times more memory in a hash table or sort.
By default, it assigns millions of such rows to a single task and broadcasts the entire customer list.
"""

from collections.abc import Sequence
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame

from cohortlab.session import overridden
from cohortlab.settings import BROADCAST_ROWS, TASK_ROWS
from cohortlab.sources.scratch import materialize

# Spark config is session-wide, so without a lock concurrent threads would restore each other's overrides.
_SHUFFLE_PARTITIONS_LOCK = Lock()


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Return the partition count for the largest DataFrame, or None if all are small enough for Spark's defaults.

    Pass plain table scans, which are the cheapest to count.
    """
    spark = dfs[0].sparkSession
    n_rows = max(df.count() for df in dfs)
    if n_rows <= BROADCAST_ROWS.get(spark):
        return None
    return max(
        ceil(n_rows / TASK_ROWS.get(spark)), spark.sparkContext.defaultParallelism
    )


def repartition_by_key(
    rows: DataFrame, partition_keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by non-skewed keys if ``tasks`` is set. AQE does not coalesce an explicit partition count."""
    return rows.repartition(tasks, *partition_keys) if tasks else rows


def sort_merge_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str, tasks: int | None
) -> DataFrame:
    """Force a sort-merge join with at least ``tasks`` partitions and no broadcast. If None, Spark picks the strategy."""
    if tasks:
        rows = repartition_by_key(rows, on, tasks)
        other = repartition_by_key(other, on, tasks).hint("merge")
    return rows.join(other, list(on), how)


def materialize_in_tasks(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Materialize with scans and implicit shuffles split into ``tasks`` partitions. If None, use Spark's defaults.

    A map task feeding a wide shuffle buffers everything it scans. A lazy plan cannot carry its scan split size,
    so the DataFrame is evaluated eagerly here. Scans cannot be split more finely than a Parquet row group.
    """
    if not tasks:
        return materialize(rows)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with _SHUFFLE_PARTITIONS_LOCK, overridden(rows.sparkSession, conf_overrides):
        return materialize(rows)
