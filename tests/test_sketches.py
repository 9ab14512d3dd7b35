"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter

import pytest

from cohortlab.operators.sketches import (
    distinct_buyers,
    distributions,
    overlap,
    queries,
)
from tests.support import run_reference_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result, expected_rows):
    """Assert that purchase counts match exactly and buyer counts approximately. These must be the last two columns."""
    exact = {row[:-2]: row[-2:] for row in expected_rows}
    rows = result.collect()
    assert Counter(row[:-2] for row in rows) == Counter(exact.keys())
    for row in rows:
        purchases, buyers = exact[row[:-2]]
        assert row.purchases == purchases
        assert row.approx_buyers == pytest.approx(
            buyers, rel=0.05, abs=2 if purchases else 0
        )


def test_approx_buyers_rollup_is_within_tolerance(spark, data_dir):
    exact = run_reference_sql(
        queries.approx_buyers_rollup, "buyers_by_period", data_dir
    )
    assert_close_counts(queries.approx_buyers_rollup(spark, data_dir), exact)


def test_approx_rolling_buyers_is_within_tolerance(spark, data_dir):
    exact = run_reference_sql(
        queries.approx_rolling_buyers, "buyers_in_trailing_windows", data_dir
    )
    assert_close_counts(queries.approx_rolling_buyers(spark, data_dir), exact)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    cohorts = dict(
        run_reference_sql(
            queries.approx_ltv_quantiles, "buyer_values_by_cohort", data_dir
        )
    )
    rows = queries.approx_ltv_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.buyers for row in rows} == {
        cohort: len(values) for cohort, values in cohorts.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, value in enumerate(cohorts[row[:2]], start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * row.buyers) <= 0.005 * row.buyers + 1
                for rank in ranks
            )


def test_approx_audience_overlap_is_within_tolerance_for_all_drop_pairs(
    spark, data_dir
):
    mailed = run_reference_sql(
        queries.approx_audience_overlap, "mailed_people_by_drop", data_dir
    )
    audiences = {drop_id: set(ids) for drop_id, ids in mailed}
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for row in rows:
        audience_a = audiences[row.drop_a]
        audience_b = audiences[row.drop_b]
        tolerance = max(0.04 * len(audience_a | audience_b), 2)
        assert (row.audience_a, row.audience_b) == (len(audience_a), len(audience_b))
        assert abs(row.approx_reach - len(audience_a | audience_b)) <= tolerance
        assert abs(row.approx_overlap - len(audience_a & audience_b)) <= tolerance


def test_approx_heavy_buyers_finds_all_heavy_hitters_within_tolerance(spark, data_dir):
    exact = dict(
        run_reference_sql(
            queries.approx_heavy_buyers, "order_rows_by_customer", data_dir
        )
    )
    total_orders = sum(exact.values())
    heavy_buyers = {
        row.customer_id: row
        for row in queries.approx_heavy_buyers(spark, data_dir).collect()
    }
    assert {
        buyer
        for buyer, order_count in exact.items()
        if order_count >= 0.001 * total_orders
    } <= set(heavy_buyers)
    for buyer, row in heavy_buyers.items():
        assert row.total_orders == total_orders
        assert (
            exact[buyer]
            >= 0.0005 * total_orders
            >= abs(row.approx_orders - exact[buyer])
        )


def test_sketches_remain_accurate_at_high_cardinality(spark):
    orders = spark.range(0, 400_000, 1, 7).selectExpr(
        "id AS order_id",
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2001 = 1 AND id > 1 THEN -2 ELSE id END AS customer_id",
        "date_add(DATE '2026-01-01', int(id % 59)) AS order_date",
        "0 AS is_size_exchange",
        "1L AS order_channel_id",
    )
    assert [
        row.customer_id for row in distributions.heavy_buyers(orders).collect()
    ] == [-1]

    rollup = distinct_buyers.roll_up_buyers(
        distinct_buyers.monthly_buyer_sketches(orders)
    )
    assert rollup.where("grain = 'all'").first().approx_buyers == pytest.approx(
        399_400, rel=0.05
    )

    audience_a, audience_b = (
        spark.range(start, start + 200_000).selectExpr(
            f"'{start}' AS drop_id", "id AS customer_id", "1 AS is_mailed"
        )
        for start in (0, 150_000)
    )
    pair = overlap.audience_overlap(audience_a.union(audience_b)).first()
    assert (pair.approx_reach, pair.approx_overlap) == pytest.approx(
        (350_000, 50_000), abs=0.04 * 350_000
    )
