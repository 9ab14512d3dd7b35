"""Tests that streaming results match the batch query regardless of arrival order or point of failure."""

import pytest
from pyspark.errors import StreamingQueryException

from cohortlab import Warehouse, catalog
from cohortlab.settings import AS_OF
from cohortlab.sources import versioned
from cohortlab.streaming.buyers import PurchaseSessions, CustomerValue
from cohortlab.streaming.cohorts import CohortRebuy, NewCustomers
from cohortlab.streaming.daily import DailyChannelMargin
from cohortlab.streaming.ingest import FileIngest
from cohortlab.streaming.job import StreamJob
from tests.awkward import make_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_rows,
    write_warehouse,
)

STREAMED_TABLES = {
    "stream_file_ingest": ["landed_lines"],
    "stream_order_state": ["order_updates"],
    "stream_quality_monitor": ["order_updates"],
    "stream_daily_channel_margin": ["shop_orders"],
    "stream_spend_pacing": ["social_spend"],
    "stream_customer_value": ["shop_orders"],
    "stream_buying_spells": ["shop_orders"],
    "stream_cohort_rebuy": ["shop_orders"],
    "stream_new_customers": ["shop_orders"],
    "stream_holdout_conversions": ["mail_assignments", "shop_orders"],
}


def crash_after(method):
    """Wrap a method so it raises after completing, simulating a job crash at that point."""

    def wrapper(*args):
        method(*args)
        raise RuntimeError("stopped")

    return wrapper


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_match_sql_after_crash_and_replay(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    tables = make_edge_case_tables(seed=2)
    stream_inputs = {table: tables[table] for table in STREAMED_TABLES[name]}
    data_dir = write_warehouse(
        tmp_path / "in",
        **(tables | {table: rows[::3] for table, rows in stream_inputs.items()})
    )

    def run_stream():
        return catalog.queries()[name](spark, data_dir, str(tmp_path / "out"))

    def append_batch(batch_index):
        for table, rows in stream_inputs.items():
            append_parquet_file(tmp_path / "in", table, rows[batch_index::3])

    assert_matches_sql(run_stream(), name, data_dir)
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StreamJob, "_run_batch", crash_after(StreamJob._run_batch))
        run_stream()
    append_batch(2)
    assert_matches_sql(run_stream(), name, data_dir)


def test_recovers_from_crash_between_table_writes_in_one_batch(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    job = NewCustomers(spark, str(tmp_path / "out"))
    append_parquet_file(tmp_path, "shop_orders", [(2, 1, "2026-03-01", 30, 0, 0, 5)])
    assert collect_rows(job.catch_up(warehouse.stream("shop_orders"))) == [
        ("2026-03-01", 5, 1, 30.0)
    ]

    append_parquet_file(tmp_path, "shop_orders", [(9, 1, "2026-01-31", 10, 0, 0, None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job.first_orders, "upsert", crash_after(job.first_orders.upsert))
        job.catch_up(warehouse.stream("shop_orders"))
    recovered = NewCustomers(spark, job.out_dir).catch_up(
        warehouse.stream("shop_orders")
    )
    assert collect_rows(recovered) == [("2026-01-01", None, 1, 10.0)]


def test_late_purchase_merges_two_sessions_in_running_stream(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "shop_orders",
        [(1, 1, "2026-01-01", 10, 0, 0), (2, 1, "2026-06-30", 20, 0, 0)],
    )
    job = PurchaseSessions(spark, AS_OF, str(tmp_path / "out"))
    query = job.start(
        Warehouse(spark, str(tmp_path)).stream("shop_orders"), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        append_parquet_file(tmp_path, "shop_orders", [(3, 1, "2026-04-01", 5, 0, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [
        (1, "2026-01-01", "2026-06-30", 3, 35.0, True)
    ]


def test_late_earlier_purchase_reclassifies_first_day_purchases_as_repeats(
    spark, tmp_path
):
    same_day_orders = [
        (1, 1, "2026-02-01", 10, 4, 0),
        (2, 1, "2026-02-01", 10, None, 0),
    ]
    append_parquet_file(tmp_path, "shop_orders", same_day_orders)
    append_parquet_file(
        tmp_path, "shop_orders", [(3, 1, "2026-01-01", 10, 4, 0), *same_day_orders]
    )
    orders = Warehouse(spark, str(tmp_path)).stream("shop_orders", files_per_batch=1)
    assert collect_rows(CustomerValue(spark).catch_up(orders)) == [
        (1, "2026-01-01", "2026-02-01", 3, 2, 30.0, 12.0)
    ]


def test_ingest_ledger_reconciles_with_staged_and_quarantined_lines(spark, awkward_dir):
    job = FileIngest(spark)
    ledger = job.catch_up(
        Warehouse(spark, awkward_dir).stream("landed_lines")
    ).collect()
    for sink, column in (
        (job.staging, "sound_lines"),
        (job.quarantine, "malformed_lines"),
    ):
        counts = sink.read().groupBy("file_name", "source_table").count().collect()
        assert set(counts) == {
            (row.file_name, row.source_table, row[column])
            for row in ledger
            if row[column]
        }


def test_undated_orders_are_quarantined_once(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    job = DailyChannelMargin(warehouse.channels)
    job.catch_up(warehouse.stream("shop_orders"))
    undated = warehouse.orders.where("order_date IS NULL").distinct()
    assert sorted(job.quarantine.read().collect()) == sorted(undated.collect())


def test_cohorts_are_listed_when_order_stream_is_empty(spark, table, tmp_path):
    (tmp_path / "shop_orders.parquet").mkdir()
    job = CohortRebuy(table("shop_customers", [(1, "2026-01-05", 3)]))
    cohorts = job.catch_up(Warehouse(spark, str(tmp_path)).stream("shop_orders"))
    assert collect_rows(cohorts) == [("2026-01-01", 3, 1, 0, 0.0)]


def test_start_raises_when_tables_exist_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "first_orders").mkdir()
    with pytest.raises(FileExistsError, match="checkpoint"):
        NewCustomers(spark, str(tmp_path)).start(
            Warehouse(spark, awkward_dir).stream("shop_orders")
        )
