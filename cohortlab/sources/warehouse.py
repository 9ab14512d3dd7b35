"""A warehouse is a directory with one ``<table>.parquet`` file or directory per table.

Jobs that upsert rows store the table in ``<table>.versions`` instead. Files added to ``<table>.parquet``
afterwards are still included in reads, and are ingested by the next upsert job.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.relational.lookups import collect_summary, union_by_name
from cohortlab.relational.skew import join_lookup
from cohortlab.session import run_concurrently
from cohortlab.sources import folders
from cohortlab.sources.schemas import (
    ASSIGNMENTS_SCHEMA,
    CORE_TABLE_SCHEMAS,
    CUSTOMERS_SCHEMA,
    MERGED_ORDERS_SCHEMA,
    TABLE_ALIASES,
    TABLE_SCHEMAS,
)
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.versioned import VersionedTable

# Cap the input per micro-batch so that a restart loses little work when processing a backlog.
BYTES_PER_BATCH = 32 * 2**30


class _UpsertSpec(NamedTuple):
    stored_schema: StructType
    key: str
    is_present: str
    # If true, an incoming row with an existing key is a duplicate rather than an additional row for that key.
    has_unique_key: bool = False


# A deleted key leaves a tombstone row that fails is_present: a cancelled order, or a mail drop without members.
_UPSERT_SPECS = {
    "shop_customers": _UpsertSpec(CUSTOMERS_SCHEMA, "customer_id", "true"),
    "shop_orders": _UpsertSpec(
        MERGED_ORDERS_SCHEMA,
        "order_id",
        "is_cancelled IS DISTINCT FROM 1",
        has_unique_key=True,
    ),
    "mail_assignments": _UpsertSpec(
        ASSIGNMENTS_SCHEMA, "drop_id", "customer_id IS NOT NULL"
    ),
}


class InputError(ValueError):
    """An input is missing, does not match its schema, or would be overwritten by the job that reads it."""


def table_path(base_dir: str, name: str) -> str:
    return folders.join_path(base_dir, f"{name}.parquet")


def _table_property(name: str) -> property:
    return property(
        lambda warehouse: warehouse.table(name), doc=f"The ``{name}`` table."
    )


def _with_metadata_columns(df: DataFrame, name: str) -> DataFrame:
    metadata_cols = [
        column
        for column in _UPSERT_SPECS[name].stored_schema.names
        if column not in TABLE_SCHEMAS[name].names
    ]
    return df.select("*", *(F.lit(None).alias(column) for column in metadata_cols))


def _relative_file_path(name: str) -> Column:
    """Return each row's file path relative to its table, which stays the same if the warehouse is moved."""
    return F.substring_index("_metadata.file_path", f"/{name}.parquet", -1)


@dataclass(frozen=True)
class Warehouse:
    """Typed, lazy access to the tables in a directory. A table only needs to exist if it is used."""

    spark: SparkSession
    folder: str

    months = _table_property("calendar_months")
    channels = _table_property("marketing_channels")
    customers = _table_property("shop_customers")
    orders = _table_property("shop_orders")
    assignments = _table_property("mail_assignments")
    social_spend = _table_property("social_spend")
    monthly_spend = _table_property("channel_monthly_spend")
    budgets = _table_property("channel_budgets")
    drops = _table_property("mail_drops")
    drop_costs = _table_property("mail_drop_costs")
    channel_tests = _table_property("channel_tests")
    test_assignments = _table_property("channel_test_assignments")
    contacts = _table_property("prospect_contacts")
    order_updates = _table_property("order_updates")
    landed_lines = _table_property("landed_lines")

    def table(self, name: str) -> DataFrame:
        if self._is_versioned(name):
            return self.current_rows(name).select(TABLE_SCHEMAS[name].names)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        if self._is_versioned(name):
            raise InputError(
                f"{name} in {self.folder} has taken upserts, which a stream of its files would miss. "
                "Merge into another folder than the one that is streamed."
            )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        path = table_path(self.folder, name)
        if folders.is_file(self.spark, path):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            path = table_path(self.folder, f"{{{name}}}")
        return reader.parquet(path)

    def create_views(self, names: Iterable[str] = CORE_TABLE_SCHEMAS) -> None:
        """Register the tables as temporary views under their names and aliases."""
        for name in names:
            df = self.table(name)
            df.createOrReplaceTempView(name)
            if name in TABLE_ALIASES:
                alias, schema = TABLE_ALIASES[name]
                df.toDF(*schema.names).createOrReplaceTempView(alias)

    def copy_to_catalog(
        self, database: str, names: Iterable[str] = CORE_TABLE_SCHEMAS
    ) -> None:
        """Create or replace the tables in a catalog database, making them visible to other sessions."""
        for name in names:
            self.table(name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
            if name in TABLE_ALIASES:
                alias, schema = TABLE_ALIASES[name]
                view = f"{database}.{alias} ({', '.join(schema.names)})"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {database}.{name}"
                )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, and read it back from storage."""
        if self._is_versioned(name):
            self._note_files_taken(name, self._plain_files(name))
            self._versions(name).replace(_with_metadata_columns(df, name))
            return self.table(name)
        path = table_path(self.folder, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace several independent tables concurrently."""
        writes = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def for_upserts(
        self, name: str, source: "Warehouse | None" = None
    ) -> VersionedTable:
        """Return the customer, order or assignment table as a versioned table that supports upserts.

        First ingests any new files from this warehouse's unversioned table, then inserts the rows with new keys
        from ``source``, if that is a different warehouse.
        """
        versioned_table = self._versions(name)
        key = _UPSERT_SPECS[name].key
        files = self._plain_files(name)
        if (pending_rows := self._landed_rows(name, files)) is not None:
            self._note_files_taken(name, files)
            if versioned_table.latest_version() is None:
                versioned_table.create(pending_rows)
            else:
                matched_rows = join_lookup(
                    self._stored_rows(name),
                    pending_rows.select(key).distinct(),
                    key,
                    "left_semi",
                )
                versioned_table.upsert(
                    union_by_name([matched_rows, pending_rows]),
                    versioned_table.next_version(),
                )
        if source and not folders.is_same_path(self.spark, source.folder, self.folder):
            versioned_table.upsert(
                self._with_new_keys(name, source.table(name)),
                versioned_table.next_version(),
            )
        return versioned_table

    def current_rows(self, name: str) -> DataFrame:
        """Return a versioned table's stored and not yet ingested rows, including metadata columns."""
        stored_rows = self._stored_rows(name)
        pending_rows = self._landed_rows(name, self._plain_files(name))
        return (
            stored_rows
            if pending_rows is None
            else stored_rows.unionByName(pending_rows)
        )

    def has(self, name: str) -> bool:
        return self._is_versioned(name) or folders.exists(
            self.spark, table_path(self.folder, name)
        )

    def require(self, names: Collection[str] = CORE_TABLE_SCHEMAS) -> None:
        """Validate that the tables exist with their declared columns. A missing column would be read as null."""
        missing_tables = [name for name in names if not self.has(name)]
        if missing_tables:
            raise InputError(
                f"{self.folder} lacks the tables {', '.join(missing_tables)}"
            )
        paths = {
            name: table_path(self.folder, name)
            for name in names
            if not self._is_versioned(name)
        }
        dfs = run_concurrently(
            self.spark,
            [partial(self.spark.read.parquet, path) for path in paths.values()],
        )
        for name, df in zip(paths, dfs):
            missing_cols = [
                column
                for column in TABLE_SCHEMAS[name].names
                if column not in df.columns
            ]
            if missing_cols:
                raise InputError(
                    f"{paths[name]} lacks the columns {', '.join(missing_cols)}"
                )

    def require_apart_from(self, target: "Warehouse") -> None:
        """Raise if ``target`` is the same directory, since an overwrite would delete the input before it is read."""
        if folders.is_same_path(self.spark, self.folder, target.folder):
            raise InputError(f"The job would overwrite its own input in {self.folder}")

    def below(self, subdir: str) -> "Warehouse":
        """Return the warehouse in a subdirectory."""
        return Warehouse(self.spark, folders.join_path(self.folder, subdir))

    @classmethod
    def for_output(
        cls, spark: SparkSession, out_dir: str | None, label: str
    ) -> "Warehouse":
        """Return an output warehouse in ``out_dir``, defaulting to a new path in the session's scratch directory."""
        return cls(spark, out_dir or new_scratch_path(spark, label))

    def _versions(self, name: str) -> VersionedTable:
        schema, key, *_ = _UPSERT_SPECS[name]
        return VersionedTable(
            self.spark,
            folders.join_path(self.folder, f"{name}.versions"),
            schema,
            [key],
        )

    def _is_versioned(self, name: str) -> bool:
        return (
            name in _UPSERT_SPECS and self._versions(name).latest_version() is not None
        )

    def _stored_rows(self, name: str) -> DataFrame:
        return self._versions(name).read().where(_UPSERT_SPECS[name].is_present)

    def _with_new_keys(self, name: str, df: DataFrame) -> DataFrame:
        versioned_table = self._versions(name)
        spec = _UPSERT_SPECS[name]
        if spec.has_unique_key:
            df = df.dropDuplicates([spec.key])
        if versioned_table.latest_version() is not None:
            df = join_lookup(
                df,
                versioned_table.read().select(spec.key).distinct(),
                spec.key,
                "left_anti",
            )
        return _with_metadata_columns(df, name)

    def _plain_files(self, name: str) -> DataFrame | None:
        """List each ``file`` in the unversioned table with its ``length``, or return None if there is no such table."""
        path = table_path(self.folder, name)
        if not folders.exists(self.spark, path):
            return None
        files = self.spark.read.format("binaryFile").load(path)
        return files.select(_relative_file_path(name).alias("file"), "length")

    def _note_files_taken(self, name: str, files: DataFrame | None) -> None:
        """Write the next version's manifest of ingested files. It takes effect once that version is committed."""
        if files is not None:
            versioned_table = self._versions(name)
            files.write.mode("overwrite").parquet(
                folders.join_path(
                    versioned_table.path, f"files-{versioned_table.next_version()}"
                )
            )

    def _landed_rows(self, name: str, files: DataFrame | None) -> DataFrame | None:
        """Return the new rows from files that no version has ingested, or None if there are no such files."""
        if files is None:
            return None
        versioned_table = self._versions(name)
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )
        manifests = folders.glob_paths(
            self.spark, folders.join_path(versioned_table.path, "files-*")
        )
        manifests = {int(path.rpartition("-")[2]): path for path in manifests}
        if committed := [
            version for version in manifests if version < versioned_table.next_version()
        ]:
            ingested = self.spark.read.parquet(
                manifests[max(committed)]
            ).withColumnRenamed("length", "taken_length")
            new_files = collect_summary(
                files.join(ingested, "file", "left").where(
                    "length IS DISTINCT FROM taken_length"
                )
            )
            if any(file.taken_length is not None for file in new_files):
                raise InputError(
                    f"A file of {name} in {self.folder} was rewritten after upserts had been based on it"
                )
            if not new_files:
                return None
            df = df.where(
                _relative_file_path(name).isin([file.file for file in new_files])
            )
        return (
            self._with_new_keys(name, df)
            if _UPSERT_SPECS[name].has_unique_key
            else _with_metadata_columns(df, name)
        )
