"""Tests for the advanced analyses, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from cohortlab import catalog
from cohortlab.models.selection import choose_one_per_household
from tests.awkward import CHANNELS
from tests.support import assert_same_rows, collect_rows, write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *args, **tables):
        return catalog.queries()[name](
            spark, write_warehouse(tmp_path, **tables), *args
        )

    return run_query


def drop(drop_id, drop_date, mailed=(), held_out=(), audience="buyer_file"):
    return [
        (drop_id, drop_date, audience, customer_id, arm)
        for arm, customer_ids in ((1, mailed), (0, held_out))
        for customer_id in customer_ids
    ]


def test_household_leakage_counts_members_without_a_contact_row(run):
    contacts = [
        (customer_id, "list", None, None, "same street") for customer_id in (1, 2, 3)
    ] + [(4, "list", None, "own", None)]
    assignments = drop("a", "2026-03-01", mailed=[1, 2, 5], held_out=[3, 4, 6, 7])
    leakage = run(
        "household_leakage", prospect_contacts=contacts, mail_assignments=assignments
    )
    assert collect_rows(leakage, *leakage.columns[3:]) == [(5, 3, 1, 4, 1, 3, 0.25)]


def test_household_leakage_arm_sizes_match_design_audit(spark, awkward_dir):
    results = (
        catalog.queries()[name](spark, awkward_dir)
        for name in ("household_leakage", "holdout_design_audit")
    )
    assert_same_rows(
        *(
            collect_rows(result, "drop_id", "drop_date", "mailed", "holdout")
            for result in results
        )
    )


def test_double_submitted_orders_match_on_all_columns_except_id(run):
    shared_fields = (1, "2026-01-01", 20, 8, 0, 1)
    orders = [
        (1, *shared_fields),
        (1, *shared_fields),
        (4, *shared_fields),
        (9, *shared_fields),
        (5, 1, "2026-01-01", 21, 8, 0, 1),
    ]
    assert collect_rows(run("double_submitted_orders", shop_orders=orders)) == [
        (1, 9, 1, "2026-01-01", 1, 3, 20, 40)
    ]


def test_detectable_lift_uses_pool_size_and_prior_holdout_rate(run):
    plan = run(
        "holdout_power_plan",
        mail_drops=[("next", "2026-09-01", "buyer_file")],
        shop_customers=[(customer_id, "2025-01-01") for customer_id in range(100)],
        mail_assignments=drop("past", "2026-03-01", held_out=range(5)),
        shop_orders=[(1, 0, "2026-03-02", 10, 0, 0)],
    )
    # The variance is 0.2 * 0.8 / (100 * 0.8 * 0.2), and the minimum detectable lift is 1.96 + 0.8416 standard errors.
    assert collect_rows(plan, "pool_size", "baseline_cvr", "detectable_lift") == [
        (100, 0.2, pytest.approx(0.28016, 1e-4))
    ]


def test_mail_fatigue_compares_arms_with_same_prior_catalog_count(run):
    assignments = drop("a", "2026-01-01", [1, 2], [3]) + drop(
        "b", "2026-06-01", [1], [2]
    )
    orders = [(1, 1, "2026-01-10", 10, 0, 0), (2, 2, "2026-06-10", 10, 0, 0)]
    fatigue = run("mail_fatigue", mail_assignments=assignments, shop_orders=orders)
    assert sorted(collect_rows(fatigue, "prior_catalogs", fatigue.columns[-1])) == [
        (0, 0.5),
        (1, -1.0),
    ]


def test_channel_incrementality_counts_first_purchases_above_holdout_rate(run):
    purchases = [
        (1, "2026-01-01"),
        (2, "2026-01-31"),
        (3, "2025-12-31"),
        (3, "2026-01-05"),
    ]
    purchases += [(5, "2026-01-15"), (6, "2026-02-01")]
    incrementality = run(
        "channel_incrementality",
        marketing_channels=CHANNELS,
        channel_tests=[(1, 3, "2026-01-01", "2026-01-31")],
        channel_test_assignments=[
            (1, customer_id, int(customer_id <= 4)) for customer_id in (1, *range(1, 9))
        ]
        + [(9, 1, 1)],
        mail_assignments=drop("no_holdout", "2026-01-01", [1], audience="prospect"),
        shop_orders=[
            (order_id, customer_id, day, 10, 0, 0)
            for order_id, (customer_id, day) in enumerate(purchases)
        ],
    )
    assert_same_rows(incrementality.collect(), [(3, 1, 4, 4, 2, 1.0, 1.75**0.5, 0.5)])


def test_immature_cohorts_are_projected_from_channel_with_median_fallback(run):
    customers = [
        (1, "2026-10-01", 1),
        (2, "2026-10-01", 2),
        (3, "2026-12-01", 1),
        (4, "2026-12-01", 3),
    ]
    margins = [
        (1, "2026-11-05", 10),
        (1, "2026-12-05", 4),
        (2, "2026-11-05", 30),
        (4, "2026-12-01", 5),
    ]
    orders = [
        (order_id, customer_id, day, margin, 0, 0)
        for order_id, (customer_id, day, margin) in enumerate(margins)
    ]
    projected = run(
        "cohort_margin_projection",
        date(2026, 12, 31),
        shop_customers=customers,
        shop_orders=orders,
    )
    assert sorted(collect_rows(projected)) == [
        ("2026-10-01", 1, 1, 14, 14),
        ("2026-10-01", 2, 1, 30, 30),
        ("2026-12-01", 1, 1, 0, 14),
        ("2026-12-01", 3, 1, 5, 27),
    ]


def test_selects_one_recipient_per_household_only_if_profitable(spark):
    candidates = [
        ("a", 1, 1, 0.5),
        ("a", 2, 1, 2.0),
        ("a", 3, 1, 2.0),
        ("a", 4, 4, 0.0),
        ("b", 1, 1, None),
    ]
    df = spark.createDataFrame(
        candidates,
        "drop_id string, customer_id long, household_id long, expected_profit double",
    )
    assert collect_rows(
        choose_one_per_household(df).where("is_selected"), "drop_id", "customer_id"
    ) == [("a", 2)]
