"""Parquet tables updated in numbered batches, with crash-safe, idempotent writes.

Each batch is written to its own directory and earlier directories are never rewritten. An interrupted
write therefore leaves the table unchanged, and a replayed batch can still read the state it started from.
Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.relational.lookups import build_key_range_filter, union_by_name
from cohortlab.relational.skew import join_lookup
from cohortlab.sources import folders
from cohortlab.sources.folders import ManagedFolder, join_path
from cohortlab.sources.schemas import LONG, build_schema

# Spark creates this marker file in the output directory once a write has committed.
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Each additional directory slows reads, so the newest are compacted into one when this limit is exceeded.
MOST_FOLDERS = 16


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so it can prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


class AppendTable:
    """An append-only Parquet table, partitioned by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch. Replaying a batch overwrites the previous attempt."""
        writer = (
            _cast_to_schema(rows, self.schema)
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
        )
        writer.parquet(join_path(self.path, f"batch={batch}"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self.read_with_batch(before).select(self.schema.names)

    def read_with_batch(self, before: int | None = None) -> DataFrame:
        schema = build_schema(self.schema, batch=LONG)
        if before == 0 or not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if before is None else df.where(F.col("batch") < before)


class _Part(NamedTuple):
    """A directory with the merged result of versions ``first`` through ``version``. For a snapshot, ``first`` is -1."""

    version: int
    first: int

    @classmethod
    def parse(cls, name: str) -> "_Part":
        version, kind = name.split("-")
        return cls(
            int(version),
            int(
                {"snapshot": -1, "changes": version}.get(
                    kind, kind.removeprefix("since")
                )
            ),
        )

    @property
    def name(self) -> str:
        kind = {-1: "snapshot", self.version: "changes"}.get(
            self.first, f"since{self.first}"
        )
        return f"{self.version:012d}-{kind}"

    def supersedes(self, other: "_Part") -> bool:
        return (
            self != other
            and self.first <= other.first
            and other.version <= self.version
        )


class VersionedTable:
    """A versioned table that supports full overwrites and upserts by key.

    An upsert writes only the changed rows. They replace all earlier rows with the same key, or are
    appended if the table has no key. Writing a version that already exists is a no-op.

    Rows are range-partitioned by ``sort_by``, an ID or date column, so filtered reads can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        sort_by: str | None = None,
        keep_history: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.sort_by = sort_by
        self.keep_history = keep_history
        self._written_here: dict[_Part, ManagedFolder] = {}

    def versions(self) -> list[int]:
        return sorted({part.version for part in self._parts()})

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def create(self, rows: DataFrame) -> None:
        """Write the initial version if the table has no versions yet."""
        if self.latest_version() is None:
            self.replace(rows, 0)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write a full snapshot of the table, by default as the next version."""
        self._write(
            rows, _Part(self.next_version() if version is None else version, -1)
        )
        self._retire_old_parts()

    def upsert(self, rows: DataFrame, version: int) -> None:
        self._write(rows, _Part(version, version))
        parts = self._parts_in_use()
        if len(parts) > MOST_FOLDERS:
            self._fold_newest(parts)

    def compact(self) -> str:
        """Compact all changes into one snapshot and return its path, which is a plain Parquet directory."""
        version = self.latest_version() or 0
        self.replace(self.read(), version)
        return join_path(self.path, _Part(version, -1).name)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally filtered to ``keys``."""
        parts = self._parts_in_use(before)
        if not parts:
            return create_empty_df(self.spark, self.schema)
        if keys is None:
            return self._newest_rows([self._scan(part) for part in parts])
        key, *other_keys = self.key
        range_filter = (
            build_key_range_filter(keys, key) if key == self.sort_by else F.lit(True)
        )
        df = self._newest_rows([self._scan(part).where(range_filter) for part in parts])
        return join_lookup(
            df, keys.select(self.key).distinct(), key, "left_semi", other_keys
        ).select(self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._scan(_Part(version, version))

    def _scan(self, part: _Part) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            join_path(self.path, part.name)
        )

    def _newest_rows(self, scans: list[DataFrame]) -> DataFrame:
        base_df, *deltas = scans
        if not deltas or not self.key:
            return union_by_name(scans)
        key, *other_keys = self.key
        changes = union_by_name(
            df.withColumn("_n", F.lit(i)) for i, df in enumerate(deltas)
        )
        last_changed = changes.groupBy(*self.key).agg(F.max("_n").alias("_n"))
        latest_df = (
            join_lookup(changes, last_changed, key, "left_semi", [*other_keys, "_n"])
            if deltas[1:]
            else changes
        )
        unchanged_df = join_lookup(base_df, last_changed, key, "left_anti", other_keys)
        return union_by_name([latest_df, unchanged_df]).select(self.schema.names)

    def _fold_newest(self, parts: list[_Part]) -> None:
        """Compact the newest parts, stopping at one over twice their combined size to defer large rewrites."""
        sizes = [
            folders.size(self.spark, join_path(self.path, part.name)) for part in parts
        ]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged = self._newest_rows([self._scan(part) for part in parts[start:]])
        self._write(
            merged, _Part(parts[-1].version, parts[start].first if start else -1)
        )
        self._retire_old_parts()

    def _parts(self) -> list[_Part]:
        """List committed parts, sorted by version and then from the narrowest to the widest version range."""
        markers = folders.glob_paths(
            self.spark,
            join_path(self.path, "*-{snapshot,changes,since*}", _SUCCESS_MARKER),
        )
        parts = (_Part.parse(marker.split("/")[-2]) for marker in markers)
        return sorted(parts, key=lambda part: (part.version, -part.first))

    def _parts_in_use(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of parts needed to reconstruct the table, oldest first."""
        active_parts = []
        for part in reversed(self._parts()):
            if before is None or part.version < before:
                active_parts = [part, *active_parts]
                before = part.first
        return active_parts

    def _write(self, rows: DataFrame, part: _Part) -> None:
        path = join_path(self.path, part.name)
        if folders.exists(self.spark, join_path(path, _SUCCESS_MARKER)):
            return
        if not folders.exists(self.spark, path):
            self._written_here[part] = ManagedFolder(self.spark, path)
        rows = _cast_to_schema(rows, self.schema)
        if self.sort_by:
            # The row hash lets a hot key span several range partitions.
            rows = rows.repartitionByRange(
                self.sort_by, F.hash(*rows.columns)
            ).sortWithinPartitions(self.sort_by)
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)

    def _retire_old_parts(self) -> None:
        """Delete parts written by this instance once a snapshot or compaction before the latest supersedes them.

        All other parts are retained because readers and replayed batches may still need them.
        """
        if self.keep_history:
            return
        compacted_parts = [
            part for part in self._parts() if part.first != part.version
        ][:-1]
        for part in [
            part
            for part in self._written_here
            if any(other.supersedes(part) for other in compacted_parts)
        ]:
            self._written_here.pop(part).remove()
