"""Tests that large tables are never broadcast and tasks stay small. Low thresholds make small data count as large."""

from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from cohortlab import catalog
from cohortlab.relational import skew
from cohortlab.relational.partitions import materialize_in_tasks
from cohortlab.session import overridden, run_concurrently
from cohortlab.settings import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_warehouse,
)
from tests.work import JobMetrics, recorded

CUSTOMERS, ORDERS = 6000, 24_000
THRESHOLD_CONF = {
    BROADCAST_ROWS.conf_key: 1000,
    TASK_ROWS.conf_key: 1000,
    HOT_KEY_ROWS.conf_key: 400,
}
# Allow even these small files to be split, and keep the hot key sample below the per-task row limit.
SPLIT_THRESHOLD_CONF = THRESHOLD_CONF | {
    "spark.sql.files.openCostInBytes": 1,
    HOT_KEY_ROWS.conf_key: 2000,
}
MAX_SHUFFLE_READ_ROWS = 4000
DROPS = [("spring", "2025-03-01", "buyer_file"), ("summer", "2025-06-01", "buyer_file")]


@pytest.fixture(autouse=True)
def sparse_probe(monkeypatch):
    """Reduce the hot key sampling rate. At such a low threshold the sample would otherwise include every row."""
    monkeypatch.setattr(skew, "_PROBE_HITS", 40)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a synthetic warehouse with one hot customer key, orphan orders, duplicates and double-submitted orders."""

    def make_order(n):
        customer_id = (
            1 if n % 29 == 0 else None if n % 101 == 0 else n % (CUSTOMERS + 50)
        )
        return (
            n,
            customer_id,
            date(2024, 1, 1) + timedelta(n * 7 % 1090),
            20 + n % 90,
            10,
            int(n % 31 == 0),
            1 + n % 7 % 2,
        )

    orders = [make_order(n) for n in range(ORDERS)]
    customers = [(n, "2024-01-01", 1 + n % 2, 1) for n in range(CUSTOMERS)]
    return write_warehouse(
        tmp_path_factory.mktemp("shop"),
        shop_orders=[
            *orders,
            *orders[:60],
            *((ORDERS + n, *orders[n][1:]) for n in range(40, 100)),
        ],
        shop_customers=[*customers, *customers[:20], (30, "2023-12-01", 2, 1)],
        marketing_channels=[(1, "email", "Email"), (2, "search", "Search")],
        calendar_months=[(1,)],
        mail_assignments=[
            (*drop, n, int(n % 5 > 0)) for drop in DROPS for n in range(CUSTOMERS)
        ],
        mail_drops=[
            *DROPS,
            ("winter", "2026-12-01", "buyer_file"),
            ("rented", "2026-12-01", "prospect"),
        ],
        mail_drop_costs=[("winter", "0.01", "0.01")],
        prospect_contacts=[
            (CUSTOMERS + n, "list", "2024-01-01", f"e{n}", f"a{n // 2}")
            for n in range(200)
        ],
    )


@pytest.fixture(scope="module")
def busy_spring_dir(tmp_path_factory):
    """Write a synthetic warehouse with small row groups. All orders are near one mail drop; one customer has 25%."""
    orders = [
        (
            n,
            1 if n % 4 == 0 else n % CUSTOMERS,
            date(2025, 2, 1) + timedelta(n % 61),
            20 + n % 3,
            10,
            0,
            1,
        )
        for n in range(ORDERS)
    ]
    assignments = [(*DROPS[0], n, int(n % 5 > 0)) for n in range(ORDERS)]
    data_dir = write_warehouse(tmp_path_factory.mktemp("busy_spring"))
    for name, rows in {"shop_orders": orders, "mail_assignments": assignments}.items():
        with_duplicates = to_arrow_table(name, [*rows, *rows[:60]])
        pq.write_table(
            with_duplicates,
            f"{data_dir}/{name}.parquet/spring.parquet",
            row_group_size=250,
        )
    return data_dir


def run_and_check_metrics(
    spark, name: str, data_dir: str, conf=THRESHOLD_CONF
) -> JobMetrics:
    with overridden(spark, conf), recorded(spark) as metrics:
        assert_matches_sql(catalog.queries()[name](spark, data_dir), name, data_dir)
    return metrics


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(ORDERS).selectExpr("greatest(id, 20000) AS key")
    with overridden(spark, THRESHOLD_CONF), recorded(spark) as metrics:
        counts = dict(
            skew.aggregate_by_key(
                df, "key", lambda subset: subset.groupBy("key").count()
            ).collect()
        )
    assert counts == dict.fromkeys(range(20_000, ORDERS), 1) | {20_000: 20_001}
    assert metrics.rows_shuffled < ORDERS / 2


@pytest.mark.parametrize("hot_key_rows", [400, ORDERS])
def test_orphan_orders_does_not_broadcast_customers(spark, shop_dir, hot_key_rows):
    metrics = run_and_check_metrics(
        spark,
        "orphan_orders",
        shop_dir,
        THRESHOLD_CONF | {HOT_KEY_ROWS.conf_key: hot_key_rows},
    )
    assert metrics.most_rows_broadcast < 1000


@pytest.mark.parametrize("hot_key_rows", [400, ORDERS])
def test_quality_quarantine_does_not_broadcast_customers(spark, shop_dir, hot_key_rows):
    metrics = run_and_check_metrics(
        spark,
        "quality_quarantine_publish",
        shop_dir,
        THRESHOLD_CONF | {HOT_KEY_ROWS.conf_key: hot_key_rows},
    )
    assert metrics.most_rows_broadcast < 1000
    assert metrics.most_rows_fetched < ORDERS / 2


def test_hot_and_regular_key_aggregates_join_correctly_with_equal_partition_counts(
    spark,
):
    df = spark.range(ORDERS).selectExpr("greatest(id, 20000) AS key")
    equal_partitions_conf = {
        "spark.sql.shuffle.partitions": ORDERS // 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, THRESHOLD_CONF | equal_partitions_conf):
        counts = skew.aggregate_by_key(
            df, "key", lambda subset: subset.groupBy("key").count()
        )
        assert (
            sum(row["count"] for row in counts.join(df.distinct(), "key").collect())
            == ORDERS
        )


def test_mail_selection_limits_task_size_without_changing_result(spark, shop_dir):
    mail_selection = catalog.queries()["mail_selection"]
    with overridden(spark, THRESHOLD_CONF), recorded(spark) as metrics:
        candidates = mail_selection(spark, shop_dir).collect()
    assert (
        metrics.most_rows_fetched < CUSTOMERS + MAX_SHUFFLE_READ_ROWS
        and metrics.most_rows_broadcast < 1000
    )
    assert len(candidates) == CUSTOMERS + 200 and any(
        row.is_selected for row in candidates
    )
    assert_same_rows(candidates, mail_selection(spark, shop_dir).collect())


def test_margin_cube_limits_task_size(spark, shop_dir):
    metrics = run_and_check_metrics(spark, "margin_cube", shop_dir)
    assert (
        metrics.most_rows_fetched < CUSTOMERS + MAX_SHUFFLE_READ_ROWS
        and metrics.most_rows_broadcast < 1000
    )


def test_double_submitted_orders_limits_task_size_and_shuffles_once(spark, shop_dir):
    metrics = run_and_check_metrics(spark, "double_submitted_orders", shop_dir)
    assert (
        metrics.most_rows_fetched < MAX_SHUFFLE_READ_ROWS
        and metrics.rows_shuffled < 1.3 * ORDERS
    )


@pytest.mark.parametrize("name", ["holdout_adjusted_lift", "holdout_significance"])
def test_member_purchase_join_limits_task_size(spark, shop_dir, name):
    metrics = run_and_check_metrics(spark, name, shop_dir)
    assert (
        metrics.most_rows_fetched < MAX_SHUFFLE_READ_ROWS
        and metrics.most_rows_broadcast < 1000
    )


@pytest.mark.parametrize(
    "name", ["holdout_adjusted_lift", "holdout_significance", "mail_incremental_return"]
)
def test_scans_and_hot_keys_are_split_by_row_count(spark, busy_spring_dir, name):
    metrics = run_and_check_metrics(spark, name, busy_spring_dir, SPLIT_THRESHOLD_CONF)
    assert metrics.most_rows_sent < 2000 and metrics.most_rows_fetched < 2000


def test_bootstrap_limits_task_size_without_changing_interval(spark, busy_spring_dir):
    bootstrap = catalog.queries()["holdout_bootstrap_interval"]
    with overridden(spark, SPLIT_THRESHOLD_CONF), recorded(spark) as metrics:
        intervals = bootstrap(spark, busy_spring_dir).collect()
    assert (
        metrics.most_rows_sent < 2000
        and metrics.most_rows_fetched < MAX_SHUFFLE_READ_ROWS
    )
    assert len(intervals) == 1
    assert_same_rows(intervals, bootstrap(spark, busy_spring_dir).collect())


def test_concurrent_materialization_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    materialized = run_concurrently(
        spark, [partial(materialize_in_tasks, spark.range(n), n) for n in range(2, 8)]
    )
    assert [df.count() for df in materialized] == list(
        range(2, 8)
    ) and spark.conf.getAll == original_conf


def test_customer_value_forecast_limits_task_size_without_changing_result(
    spark, shop_dir
):
    forecast = catalog.queries()["customer_value_forecast"]
    with overridden(spark, THRESHOLD_CONF), recorded(spark) as metrics:
        buyers = forecast(spark, shop_dir).collect()
    assert (
        metrics.most_rows_fetched < MAX_SHUFFLE_READ_ROWS
        and metrics.rows_shuffled < 1.3 * ORDERS
    )
    assert_same_rows(buyers, forecast(spark, shop_dir).collect())
