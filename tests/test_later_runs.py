"""Tests that incremental jobs match a full rebuild regardless of what data arrives between runs."""

from datetime import datetime

import pytest

from cohortlab import Warehouse
from cohortlab.functions.csv_records import header_line
from cohortlab.operators.cohorts.queries import customer_value
from cohortlab.plans.catch_up import warehouse_catch_up
from cohortlab.plans.cohort_refresh import cohort_margin_refresh
from cohortlab.plans.customer_table import promote_prospects
from cohortlab.plans.mail_drops import mail_drop_build
from cohortlab.plans.order_table import order_updates_merge
from cohortlab.plans.report_run import warehouse_sql_publish
from cohortlab.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from cohortlab.sources.warehouse import InputError
from cohortlab.streaming.queries import stream_cohort_rebuy, stream_customer_value
from tests.awkward import CHANNELS, make_calendar_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_warehouse,
)


def sale(order_id, customer_id, order_date, revenue):
    return order_id, customer_id, order_date, revenue, 0, 0, 1


def update(update_id, changed_at, received_at, order, is_cancelled=0):
    return update_id, changed_at, received_at, is_cancelled, *order


@pytest.fixture
def shop(tmp_path):
    """Write a warehouse with one January customer, one order, and an update correcting its revenue from 100 to 110."""
    write_warehouse(
        tmp_path / "in",
        calendar_months=make_calendar_rows(2026, 2026),
        marketing_channels=CHANNELS,
        shop_customers=[(1, "2026-01-05", 1, 1)],
        shop_orders=[sale(1, 1, "2026-01-05", 100)],
        order_updates=[
            update(1, "2026-03-01", "2026-03-02", sale(1, 1, "2026-01-05", 110))
        ],
    )
    return tmp_path / "in"


def test_cohort_margin_refresh_handles_timestamp_ties_late_updates_and_new_customers(
    spark, shop, tmp_path
):
    def run_refresh():
        totals = cohort_margin_refresh(spark, str(shop), str(tmp_path / "out"))
        return sorted(
            collect_rows(totals, "cohort_month", "customers", "orders", "revenue")
        )

    assert run_refresh() == [("2026-01-01", 1, 1, 110)]
    tied = sale(2, 1, "2026-02-01", 500)
    late = sale(3, 1, "2026-01-09", 7)
    orphan = sale(4, 2, "2026-02-02", 30)
    arrivals = [
        (2, "2026-03-02", tied),
        (3, "2026-01-10", late),
        (4, "2026-02-03", orphan),
    ]
    append_parquet_file(
        shop,
        "order_updates",
        [update(update_id, day, day, order) for update_id, day, order in arrivals],
    )
    assert run_refresh() == [("2026-01-01", 1, 3, 617)]

    cancellations = [
        update(5, "2026-03-05", "2026-03-02", tied, 1),
        update(6, "2026-01-11", "2026-01-11", late, 1),
    ]
    append_parquet_file(shop, "order_updates", cancellations)
    assert run_refresh() == [("2026-01-01", 1, 1, 110)]

    append_parquet_file(shop, "shop_customers", [(2, "2026-02-02", 1)])
    append_parquet_file(shop, "shop_orders", [sale(5, 1, "2026-04-01", 1000)])
    assert run_refresh() == [("2026-01-01", 1, 2, 1110), ("2026-02-01", 1, 1, 30)]


def test_resumed_rebuy_stream_handles_late_arriving_customers(spark, shop, tmp_path):
    def run_stream():
        return sorted(
            collect_rows(stream_cohort_rebuy(spark, str(shop), str(tmp_path / "out")))
        )

    append_parquet_file(shop, "shop_orders", [sale(2, 2, "2026-03-01", 10)])
    assert run_stream() == [("2026-01-01", 1, 1, 0, 0.0)]
    append_parquet_file(
        shop, "shop_customers", [(2, "2026-02-02", 1), (3, "2026-02-03", 1)]
    )
    assert run_stream() == [("2026-01-01", 1, 1, 0, 0.0), ("2026-02-01", 1, 2, 1, 50.0)]
    append_parquet_file(
        shop,
        "shop_orders",
        [sale(3, 2, "2026-04-01", 10), sale(4, 3, "2026-04-01", 10)],
    )
    assert run_stream() == [
        ("2026-01-01", 1, 1, 0, 0.0),
        ("2026-02-01", 1, 2, 2, 100.0),
    ]


def test_table_merged_in_place_includes_new_orders_and_rejects_streaming_reads(
    spark, shop
):
    order_updates_merge(spark, str(shop), str(shop))
    append_parquet_file(
        shop,
        "shop_orders",
        [sale(2, 1, "2026-04-01", 1000), sale(1, 1, "2026-01-05", 100)],
    )
    for _ in range(2):
        assert collect_rows(customer_value(spark, str(shop)), "ltv_revenue") == [
            (1110,)
        ]
        order_updates_merge(spark, str(shop), str(shop))
    with pytest.raises(InputError, match="has taken upserts"):
        stream_customer_value(spark, str(shop))


def test_merge_into_separate_target_includes_new_source_orders(spark, shop, tmp_path):
    order_updates_merge(spark, str(shop), str(tmp_path / "out"))
    append_parquet_file(shop, "shop_orders", [sale(2, 1, "2026-04-01", 1000)])
    merged = order_updates_merge(spark, str(shop), str(tmp_path / "out"))
    assert sorted(collect_rows(merged, "order_id", "gross_revenue")) == [
        (1, 110),
        (2, 1000),
    ]


def test_upserted_table_ingests_new_files_once_and_rejects_rewritten_files(spark, shop):
    warehouse = Warehouse(spark, str(shop))
    promote_prospects(spark, str(shop), str(shop))
    append_parquet_file(shop, "shop_customers", [(1, "2026-01-01"), (2, "2026-02-02")])
    for _ in range(2):
        assert sorted(collect_rows(warehouse.customers, "customer_id")) == [
            (1,),
            (1,),
            (2,),
        ]
        promote_prospects(spark, str(shop), str(shop))
    first_file, second_file = sorted((shop / "shop_customers.parquet").iterdir())
    first_file.write_bytes(second_file.read_bytes())
    with pytest.raises(InputError, match="rewritten"):
        warehouse.table("shop_customers")


def test_in_place_mail_drop_build_preserves_existing_assignments(spark, shop):
    append_parquet_file(
        shop,
        "mail_drops",
        [("past", "2026-06-01", "buyer_file"), ("next", "2027-02-01", "buyer_file")],
    )
    append_parquet_file(
        shop, "mail_assignments", [("past", "2026-06-01", "buyer_file", 77, 1)]
    )
    with pytest.raises(InputError, match="already have assignments"):
        mail_drop_build(spark, str(shop), str(shop))
    mail_drop_build(spark, str(shop), str(shop), drop_ids=["next"])
    assignments = Warehouse(spark, str(shop)).assignments
    assert sorted(collect_rows(assignments, "drop_id", "customer_id")) == [
        ("next", 1),
        ("past", 77),
    ]


def test_out_of_order_catch_up_matches_single_run(spark, shop, tmp_path):
    def make_landed_lines(file_id, source, month, *records):
        lines = [
            header_line(
                {"orders": ORDERS_SCHEMA, "customers": CUSTOMERS_SCHEMA}[source]
            ),
            *records,
        ]
        landed_at = datetime(2026, month, 1)
        return [
            (10 * file_id + n, f"{file_id}.csv", source, landed_at, n, text)
            for n, text in enumerate(lines, 1)
        ]

    # Two of the lines are intentionally malformed.
    newer = make_landed_lines(
        1, "orders", 9, "1,1,2026-01-05,999,0,0,1", "2,2,2026-02-09,20,0,0,1", "torn"
    )
    newer += make_landed_lines(2, "customers", 9, "2,2026-02-02,1,2,,,")
    older = make_landed_lines(
        3, "orders", 4, "2,2,2026-02-09,15,0,0,1", "3,2,2026-02-10,8,0,0,1"
    )
    older += make_landed_lines(4, "customers", 4, "2,2026-01-02,2,1,,,", "x,,,,,,")
    cancellation = update(
        2, "2026-02-11", "2026-02-11", sale(3, 2, "2026-02-10", 8), is_cancelled=1
    )
    first_input = Warehouse(spark, str(shop))
    append_parquet_file(shop, "landed_lines", newer)
    tables = {
        name: first_input.table(name).collect()
        for name in ("calendar_months", "shop_customers", "shop_orders")
    }
    second_input_dir = write_warehouse(
        tmp_path / "later",
        **tables,
        marketing_channels=CHANNELS,
        landed_lines=older,
        order_updates=[cancellation],
    )

    warehouse_catch_up(spark, first_input.folder, str(tmp_path / "out"))
    assert sorted(
        collect_rows(warehouse_catch_up(spark, second_input_dir, str(tmp_path / "out")))
    ) == [
        ("2026-01", "2026-01-01", "Social", 1, 110.0, 1.0, 0.0),
        ("2026-02", "2026-02-01", "Social", 1, 20.0, 1.0, 100.0),
    ]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines" / "*"))
    assert sorted(collect_rows(rejected, "status", "line_text")) == [
        ("bad_shape", "torn"),
        ("bad_value", "x,,,,,,"),
    ]
    assert len(list((tmp_path / "out" / "reports").iterdir())) == 12


def test_published_relations_reflect_latest_run_and_are_profiled(
    spark, shop, awkward_dir, tmp_path
):
    warehouse_sql_publish(spark, str(shop), str(tmp_path / "out"))
    assert collect_rows(
        spark.sql(
            "SELECT max(year), sum(gross_revenue) FROM months JOIN orders ON month_id = 1"
        )
    ) == [(2026, 100)]
    profile = warehouse_sql_publish(spark, awkward_dir, str(tmp_path / "out")).collect()
    assert (
        spark.table("acquisition_economics").columns[-1]
        == "Loss at Acquisition per Customer"
    )
    assert_matches_sql(spark.table("channel_margin"), "channel_margin", awkward_dir)
    names = {row.relation_name for row in profile}
    expected = []
    assert len(names) == 19 and {"customers", "meta_spend"} < names
    for name in names:
        rows = spark.table(name).collect()
        for position, column in enumerate(spark.table(name).columns, start=1):
            values = [row[column] for row in rows]
            expected.append(
                (
                    name,
                    column,
                    position,
                    len(rows),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(profile, expected)
