"""Scratch storage for intermediate data, in a shared directory that survives executor loss."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import is_local
from cohortlab.sources.folders import ManagedFolder, join_path

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "COHORTLAB_SCRATCH_DIR"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, which is the session's checkpoint directory if one is configured.

    A checkpoint directory is required except in local mode, which falls back to ``COHORTLAB_SCRATCH_DIR``
    and then to a subdirectory of the SQL warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach."
        )
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or join_path(
        spark.conf.get("spark.sql.warehouse.dir"), "cohortlab"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid4().hex}")


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, folder: ManagedFolder
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage as Parquet.

    Unlike an RDD checkpoint, the result supports column pruning and provides size statistics.
    The files are kept until the application exits, so lazily evaluated results can safely depend on them.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "scratch"))
    folder.remove_on_exit()
    return _write_and_reload(spark, rows, folder)


class ScratchSpace:
    """Context manager for intermediate tables. Each table is deleted when it is released or the block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        folder = ManagedFolder(self._spark, new_scratch_path(self._spark, "scratch"))
        try:
            materialized_df = _write_and_reload(self._spark, rows, folder)
        except BaseException:
            folder.remove()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in scratch storage, and delete its files when the block exits."""
    with ScratchSpace(spark) as scratch:
        yield scratch.store(rows)
