"""Tests for catalog queries: parity with reference SQL on typical and edge-case data, empty tables, and query plans."""

import pytest

from cohortlab import catalog
from tests.support import assert_matches_sql, get_physical_plan
from tests.work import recorded

QUERIES = catalog.queries()
EXACT_QUERIES = [
    name for name, query in QUERIES.items() if catalog.get_reference_sql(query)
]
# Queries that switch strategy for hot keys, long sequences or lookup tables too large to broadcast.
ADAPTIVE_QUERIES = [
    "attribution_comparison",
    "customer_files_upsert",
    "customer_order_sequence",
    "double_submitted_orders",
    "first_customers_per_channel",
    "holdout_adjusted_lift",
    "mail_matchback",
    "margin_cube",
    "missing_dimension_keys",
    "order_files_load",
    "order_version_history",
    "orphan_orders",
    "paid_social_audit",
    "prospect_households",
    "quality_quarantine_publish",
    "reactivation_audience",
    "revenue_concentration",
    "rfm_scores",
    "stream_holdout_conversions",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    spark, small_dir, name
):
    with recorded(spark) as metrics:
        assert_matches_sql(QUERIES[name](spark, small_dir), name, small_dir)
    assert metrics.nodes
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if metrics.nodes_like(node)
    ]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "warehouse_load"])
def test_accepts_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {
        "data_quality_report": 6,
        "default_channels": 5,
        "warehouse_report_run": 12,
        "warehouse_sql_publish": 108,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["mail_lift_curve"](spark, small_dir))
    assert "EqualTo(is_size_exchange,0)" in plan
    assert "struct<customer_id:bigint,order_date:date,is_size_exchange:int>" in plan


def test_every_query_has_summary():
    assert all(
        catalog.get_query_summary(query).endswith(".") for query in QUERIES.values()
    )
