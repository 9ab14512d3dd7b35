"""Tests that batch job output is correct and unaffected by crashes, reruns and batch boundaries."""

from datetime import datetime

import pytest

from cohortlab import Warehouse
from cohortlab.operators.economics import queries as economics
from cohortlab.plans import (
    cohort_refresh,
    customer_table,
    order_table,
    publish,
    report_run,
)
from cohortlab.plans.mail_drops import mail_drop_build
from cohortlab.sources.schemas import ASSIGNMENTS_SCHEMA
from cohortlab.sources.versioned import VersionedTable
from cohortlab.sources.warehouse import InputError
from tests.awkward import make_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_warehouse,
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def list_parquet_files(directory):
    return set(directory.rglob("part-*"))


def test_report_run_resumes_after_crash_and_new_run_overwrites(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(economics, "channel_margin", stop)
        report_run.warehouse_report_run(
            spark, awkward_dir, str(tmp_path), run_id="night"
        )
    files_before = list_parquet_files(tmp_path)

    summary = report_run.warehouse_report_run(
        spark, awkward_dir, str(tmp_path), run_id="night"
    ).collect()
    assert {
        path.parent.name for path in list_parquet_files(tmp_path) - files_before
    } == {"channel_margin.parquet"}
    assert [row.report_no for row in summary] == list(range(1, 13))
    for name, _, row_count, column_count, null_cells in summary:
        stored = spark.read.parquet(str(tmp_path / "reports" / f"{name}.parquet"))
        assert_matches_sql(stored, name, awkward_dir)
        cells = [value for row in stored.collect() for value in row]
        assert (row_count * column_count, null_cells) == (len(cells), cells.count(None))

    rerun = report_run.warehouse_report_run(spark, empty_dir, str(tmp_path))
    assert collect_rows(rerun.where("row_count > 0"), "report_name") == [
        ("data_quality_report",)
    ]


def test_report_run_with_missing_table_writes_nothing(spark, tmp_path):
    append_parquet_file(tmp_path / "in", "shop_customers", [])
    with pytest.raises(InputError, match="shop_orders"):
        report_run.warehouse_report_run(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [customer_table.warehouse_prepare, customer_table.cohort_month_repair]
)
def test_job_raises_if_output_would_overwrite_input(spark, tmp_path, job):
    data_dir = write_warehouse(tmp_path)
    with pytest.raises(InputError, match="own input"):
        job(spark, data_dir, f"file:{data_dir}/")


def test_prepared_customers_reference_prepared_calendar_months(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        customers = customer_table.warehouse_prepare(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(customers, "warehouse_prepare", awkward_dir)
    assert customer_table.cohort_month_repair(spark, str(tmp_path)).isEmpty()


def test_cohort_month_repair_is_idempotent_and_preserves_other_columns(
    spark, awkward_dir, tmp_path
):
    source = Warehouse(spark, awkward_dir)
    repaired = Warehouse(spark, str(tmp_path))
    customer_table.cohort_month_repair(spark, awkward_dir, repaired.folder)
    repaired.save("calendar_months", source.months)
    assert customer_table.cohort_month_repair(spark, repaired.folder).isEmpty()
    assert_same_rows(
        *(
            warehouse.customers.drop("acquisition_month_id").collect()
            for warehouse in (repaired, source)
        )
    )


def test_customer_files_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first = (
        customer_table.customer_files_upsert(spark, awkward_dir, str(tmp_path))
        .drop("change_kind")
        .collect()
    )
    second = customer_table.customer_files_upsert(spark, awkward_dir, str(tmp_path))
    assert second.where("change_kind = 'inserted'").isEmpty()
    assert_same_rows(Warehouse(spark, str(tmp_path)).customers.collect(), first)
    rejected = collect_rows(
        spark.read.parquet(str(tmp_path / "rejected_customer_lines.parquet")),
        "line_text",
        "status",
    )
    assert {("-5,2025-01-05,1,13,code,,", "bad_value"), (None, "bad_shape")} <= set(
        rejected
    )


def test_order_files_are_split_into_staging_and_quarantine(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        statuses = order_table.order_files_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(statuses, "order_files_load", awkward_dir)
    staged = spark.read.parquet(str(tmp_path / "staged_orders.parquet"))
    rejected = spark.read.parquet(str(tmp_path / "rejected_order_lines.parquet"))
    assert sorted(collect_rows(staged, "order_id")) == [(-3,), (1,), (1,), (2,)]
    assert ("good.csv", 5, "bad_value", "4,2,2023-02-29,1,1,0,1") in collect_rows(
        rejected.drop("line_id")
    )


def test_in_place_prospect_promotion_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, **make_edge_case_tables(seed=1))
    )
    original_customers = warehouse.customers.collect()
    promoted = customer_table.promote_prospects(
        spark, warehouse.folder, warehouse.folder
    ).collect()
    assert promoted
    assert customer_table.promote_prospects(
        spark, warehouse.folder, warehouse.folder
    ).isEmpty()
    assert_same_rows(warehouse.customers.collect(), original_customers + promoted)


def test_order_updates_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    newest_first = sorted(
        tables["order_updates"], key=lambda update: update[1], reverse=True
    )
    batches = [
        newest_first[:50],
        newest_first[50:100],
        newest_first[100:],
        newest_first[:70],
    ]
    for batch_id, batch in enumerate(batches):
        data_dir = write_warehouse(
            tmp_path / str(batch_id),
            shop_orders=tables["shop_orders"],
            order_updates=batch,
        )
        merged = order_table.order_updates_merge(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged, "order_updates_merge", awkward_dir)
    assert Warehouse(spark, str(tmp_path / "out")).orders.count() == merged.count()


def test_cohort_margin_refresh_matches_full_rebuild_after_each_batch(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables(seed=3)
    out_dir = str(tmp_path / "out")

    def write_input_as_of(cutoff):
        updates = [update for update in tables["order_updates"] if update[2] <= cutoff]
        return write_warehouse(
            tmp_path / f"{cutoff:%Y%m%d%H%f}", **(tables | {"order_updates": updates})
        )

    mid_february_dir = write_input_as_of(datetime(2026, 2, 15))
    full_dir = write_input_as_of(datetime(2027, 1, 1))
    totals = cohort_refresh.cohort_margin_refresh(spark, mid_february_dir, out_dir)
    assert_matches_sql(totals, "cohort_margin_refresh", mid_february_dir)

    original_replace = VersionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            VersionedTable, "replace", lambda *args: stop(original_replace(*args))
        )
        cohort_refresh.cohort_margin_refresh(spark, full_dir, out_dir)
    applied_batches = cohort_refresh.CohortMarginTable(spark, out_dir).applied_batches()
    assert [cutoff.month for cutoff in applied_batches] == [1, 2, 2]

    for data_dir in (write_input_as_of(applied_batches[-1]), full_dir, full_dir):
        totals = cohort_refresh.cohort_margin_refresh(spark, data_dir, out_dir)
        assert_matches_sql(totals, "cohort_margin_refresh", data_dir)


def test_order_merge_between_refreshes_does_not_affect_cohort_margins(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    data_dir = write_warehouse(tmp_path / "in", **(tables | {"order_updates": []}))
    out_dir = str(tmp_path / "out")
    cohort_refresh.cohort_margin_refresh(spark, data_dir, out_dir)
    append_parquet_file(tmp_path / "in", "order_updates", tables["order_updates"])
    order_table.order_updates_merge(spark, data_dir, data_dir)
    totals = cohort_refresh.cohort_margin_refresh(spark, data_dir, out_dir)
    assert_matches_sql(totals, "cohort_margin_refresh", awkward_dir)


def test_mail_drop_rebuild_replaces_only_its_own_rows(spark, awkward_dir, tmp_path):
    target = Warehouse(spark, str(tmp_path / "out"))
    summary = mail_drop_build(spark, awkward_dir, target.folder, size=10).collect()
    assert len(summary) == 8
    assert all(
        row.mailed + row.holdout == row.assigned == min(10, row.pool_size)
        for row in summary
    )
    assert target.assignments.columns == ASSIGNMENTS_SCHEMA.names
    other_drop_rows = target.assignments.where("drop_id != 'autumn'").collect()

    rebuild_summary = mail_drop_build(
        spark, awkward_dir, target.folder, drop_ids=["autumn"], size=3
    )
    assert collect_rows(rebuild_summary, "drop_id", "assigned") == [("autumn", 3)]
    no_customers_dir = write_warehouse(
        tmp_path / "nobody", mail_drops=[("autumn", "2026-10-02", "buyer_file")]
    )
    assert collect_rows(
        mail_drop_build(spark, no_customers_dir, target.folder), "pool_size", "assigned"
    ) == [(0, 0)]
    assert_same_rows(target.assignments.collect(), other_drop_rows)


def test_every_row_is_either_published_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        publish.quality_quarantine_publish(spark, awkward_dir, str(tmp_path))
    clean, quarantine = (
        Warehouse(spark, str(tmp_path / subdir)) for subdir in ("clean", "quarantine")
    )
    for name in ("shop_customers", "shop_orders"):
        published = clean.table(name).collect()
        assert len({row[0] for row in published}) == len(published)
        original = Warehouse(spark, awkward_dir).table(name).collect()
        assert_same_rows(published + quarantine.table(name).collect(), original)
