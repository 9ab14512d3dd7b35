"""Tests for the number of rows that batch and streaming jobs read, shuffle and write."""

import csv

from cohortlab import Warehouse, catalog
from cohortlab.functions.csv_records import header_line
from cohortlab.session import overridden
from cohortlab.settings import HOT_KEY_ROWS
from cohortlab.sources import versioned
from cohortlab.sources.csv_tables import read_csv_table
from cohortlab.sources.schemas import ASSIGNMENTS_SCHEMA, LONG, STRING, build_schema
from cohortlab.sources.versioned import VersionedTable
from cohortlab.streaming.buyers import CustomerValue
from cohortlab.streaming.conversions import HoldoutConversions
from tests.support import assert_matches_sql, collect_rows
from tests.work import recorded

LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS.conf_key: 1000,
}
HISTORY_ROWS = 600_000


def sales(ids_df):
    """Generate one order per id, using the id as both order and customer id, with dates spread over 1,000 days."""
    return ids_df.selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "DATE '2024-01-01' + CAST(id % 1000 AS int) AS order_date",
        "10.00 AS gross_revenue",
        "4.00 AS cogs",
    )


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    job = CustomerValue(spark)
    job.apply(sales(spark.range(HISTORY_ROWS)), 0)
    with recorded(spark) as metrics:
        for batch_id in (1, 2):
            job.apply(sales(spark.range(400_000, 400_003)), batch_id)
    assert metrics.rows_read < HISTORY_ROWS / 5 and metrics.rows_written == 9
    assert (
        collect_rows(job.result().where("purchases > 1"), "purchases", "revenue")
        == [(3, 30)] * 3
    )
    assert job.result().count() == HISTORY_ROWS


def test_new_member_scans_only_purchases_near_conversion_window(spark, table):
    job = HoldoutConversions(spark)
    job.purchases.upsert(sales(spark.range(HISTORY_ROWS)), 0)
    member_df = table(
        "mail_assignments", [("spring", "2024-01-01", "buyer_file", 45, 1)]
    )
    with recorded(spark) as metrics:
        job.apply(
            member_df.unionByName(sales(spark.range(0)), allowMissingColumns=True), 1
        )
    assert metrics.rows_read < HISTORY_ROWS / 5
    assert collect_rows(job.result(), "order_id", "days_after_drop") == [(45, 45)]


def test_keyless_table_is_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 3)
    log_table = VersionedTable(
        spark, str(tmp_path), build_schema(id=LONG), sort_by="id"
    )
    log_table.upsert(spark.range(50_000), 0)
    for version in range(1, 8):
        log_table.upsert(spark.range(1), version)
    assert (log_table.read().count(), log_table.read(before=7).count()) == (
        50_007,
        50_006,
    )
    assert sorted(
        {path.split("/")[-2][11:] for path in log_table.read().inputFiles()}
    ) == ["0-changes", "7-since1"]


def test_large_csv_with_string_columns_is_parsed_in_parallel(spark, tmp_path):
    lines = (
        f'"spring, b",2026-03-01,buyer_file,{customer_id},1\n'
        for customer_id in range(40_000)
    )
    (tmp_path / "a.csv").write_text(
        header_line(ASSIGNMENTS_SCHEMA) + "\n" + "".join(lines)
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "128k"}), recorded(
        spark
    ) as metrics:
        assert (
            len(
                read_csv_table(
                    spark, str(tmp_path / "a.csv"), ASSIGNMENTS_SCHEMA
                ).toArrow()
            )
            == 40_000
        )
    assert (
        metrics.most_rows_in_a_task < 4000
        and len(metrics.nodes_like("FileScan csv")) == 1
    )


def test_large_csv_with_multiline_fields_is_parsed_in_parallel(spark, tmp_path):
    texts = [
        "plain",
        "a\nb",
        'say "a\r\n\r\nb", twice',
        "\n",
        "cr\r",
        None,
        '"',
        "id,tag,note\n1,x,y\n",
        " é\\",
    ]
    rows = [(n, texts[n % 9], texts[n // 9 % 9]) for n in range(8000)] + [
        (8000, "across splits\n" * 1500, None)
    ]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("id", "tag", "note"), *rows, ()])
    n_lines = (tmp_path / "a.csv").read_bytes().count(b"\n")
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, small_partition_conf), recorded(spark) as metrics:
        parsed_df = read_csv_table(
            spark,
            str(tmp_path / "a.csv"),
            build_schema(id=LONG, tag=STRING, note=STRING),
        )
        assert sorted(parsed_df.collect()) == rows
    assert metrics.most_rows_in_a_task < 0.7 * n_lines and not metrics.nodes_like(
        "FileScan csv"
    )


def test_paid_social_audit_shuffles_sales_once_and_partitions_hot_key_by_day(
    spark, medium_dir
):
    n_sales = Warehouse(spark, medium_dir).orders.where("is_size_exchange = 0").count()
    with overridden(spark, LARGE_JOIN_CONF):
        # Hot-key sampling runs here. Exclude it from the metrics, as the low threshold makes it sample 100x as densely.
        audit_df = catalog.queries()["paid_social_audit"](spark, medium_dir)
        with recorded(spark) as metrics:
            assert_matches_sql(audit_df, "paid_social_audit", medium_dir)
    assert metrics.rows_shuffled < 1.2 * n_sales
    assert metrics.nodes_like("Exchange hashpartitioning(customer_id", "order_date")


def test_reactivation_audience_avoids_shuffle_join_on_cohort(spark, medium_dir):
    n_sales = Warehouse(spark, medium_dir).orders.where("is_size_exchange = 0").count()
    with overridden(spark, LARGE_JOIN_CONF), recorded(spark) as metrics:
        catalog.queries()["reactivation_audience"](spark, medium_dir)
    assert not metrics.nodes_like("SortMergeJoin", "cohort_month")
    assert metrics.rows_shuffled < 2.2 * n_sales


def test_holdout_lift_reads_drop_dates_once(spark, small_dir):
    with recorded(spark) as metrics:
        catalog.queries()["holdout_incrementality"](spark, small_dir).collect()
    assert len(metrics.nodes_like("FileScan parquet [drop_")) == 2
