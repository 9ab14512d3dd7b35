"""Tests for table storage: versioning, failed and replayed writes, scratch space, and the warehouse directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlab import Warehouse
from cohortlab.relational.components import connected_components
from cohortlab.session import overridden, run_concurrently
from cohortlab.sources import scratch, versioned
from cohortlab.sources.folders import ManagedFolder
from cohortlab.sources.schemas import LONG, build_schema
from cohortlab.sources.versioned import AppendTable, VersionedTable
from cohortlab.sources.warehouse import InputError
from tests.support import collect_rows, write_warehouse

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs (key, value)"
    )


@pytest.fixture
def store(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])


def test_upsert_replaces_all_rows_with_matching_keys(store, pairs):
    store.create(pairs((1, 10), (1, 10), (2, 20), (2, 21)))
    store.upsert(pairs((2, 22), (3, 30)), 1)
    store.upsert(pairs((3, 31), (3, 32)), 2)
    assert sorted(collect_rows(store.read())) == [
        (1, 10),
        (1, 10),
        (2, 22),
        (3, 31),
        (3, 32),
    ]
    assert sorted(collect_rows(store.read(before=2, keys=pairs((3, 0), (2, 0))))) == [
        (2, 22),
        (3, 30),
    ]
    assert store.read(before=0).isEmpty()


def test_writing_existing_version_is_noop(store, pairs):
    store.upsert(pairs((1, 10)), 0)
    store.upsert(pairs((1, 11)), 0)
    store.create(pairs((1, 12)))
    assert collect_rows(store.read()) == [(1, 10)]


def test_failed_write_leaves_previous_version_readable(spark, store, pairs):
    store.create(pairs((1, 10)))
    failing_df = spark.range(8).select(
        F.col("id").alias("key"), F.assert_true(F.col("id") < 7).alias("value")
    )
    with pytest.raises(PySparkException):
        store.upsert(failing_df, 1)
    assert collect_rows(store.read()) == [(1, 10)]
    store.upsert(pairs((2, 20)), store.next_version())
    assert sorted(collect_rows(store.read())) == [(1, 10), (2, 20)]


def test_compaction_writes_snapshots_and_preserves_files_from_earlier_runs(
    spark, store, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    earlier_run = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    earlier_run.create(pairs((0, 0)))
    for version in range(1, 5):
        store.upsert(pairs((0, version), (version, version)), version)
    remaining_dirs = sorted(path.name[11:] for path in tmp_path.iterdir())
    assert remaining_dirs == [
        "0-snapshot",
        "2-snapshot",
        "3-changes",
        "4-changes",
        "4-snapshot",
    ]
    assert sorted(collect_rows(spark.read.parquet(store.compact()))) == [
        (0, 4),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert sorted(collect_rows(store.read(before=4))) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_append_is_idempotent_per_batch_id(spark, pairs, tmp_path):
    log = AppendTable(spark, str(tmp_path / "log"), KEY_VALUE_SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(pairs((batch_id, 5)), batch_id)
    assert sorted(collect_rows(log.read())) == [(0, 5), (1, 5)]
    assert collect_rows(log.read(before=1)) == [(0, 5)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.materialized(spark, spark.range(3)) as df:
        path = df.inputFiles()[0].removeprefix("file://")
        assert (
            path.startswith(spark.conf.get("spark.checkpoint.dir"))
            and Path(path).exists()
        )
    assert not Path(path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_local_scratch_root_uses_env_var_or_falls_back_to_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    monkeypatch.delenv(scratch.SCRATCH_DIR_ENV_VAR, raising=False)
    assert scratch.get_scratch_root(session) == "file:/tables/cohortlab"
    monkeypatch.setenv(scratch.SCRATCH_DIR_ENV_VAR, "/fast-disk")
    assert scratch.get_scratch_root(session) == "/fast-disk"


def test_connected_components_cleans_up_intermediate_tables(spark, large_data_paths):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(root.iterdir())
    labels = connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert collect_rows(labels.select("component").distinct()) == [(0,)]
    assert set(root.iterdir()) - existing == {
        Path(file.removeprefix("file://")).parent for file in labels.inputFiles()
    }


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_table_with_missing_columns_fails_validation(spark, tmp_path):
    warehouse = Warehouse(spark, write_warehouse(tmp_path))
    warehouse.save("shop_orders", spark.range(1).toDF("order_id"))
    with pytest.raises(InputError, match="gross_revenue"):
        warehouse.require()


def test_save_overwrites_versioned_table(spark, table, tmp_path):
    warehouse = Warehouse(spark, write_warehouse(tmp_path, shop_orders=[(1,)]))
    warehouse.for_upserts("shop_orders")
    assert collect_rows(warehouse.orders, "order_id") == [(1,)]
    warehouse.save("shop_orders", table("shop_orders", [(2,)]))
    assert collect_rows(warehouse.orders, "order_id") == [(2,)]


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 77, "spark.cohortlab.trial": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("spark.cohortlab.trial", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
