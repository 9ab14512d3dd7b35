"""Tests for the standard reports against hand-computed results on a small warehouse, including row order."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlab import Warehouse, catalog
from cohortlab.operators.cohorts.rebuy import flag_lagging_cohorts
from cohortlab.operators.mail.response import holdout_incrementality
from cohortlab.operators.prepare.dimensions import DEFAULT_CHANNELS
from cohortlab.operators.quality.checks import data_quality_report
from tests.awkward import make_calendar_rows
from tests.support import assert_same_rows, collect_rows, write_warehouse


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("shop"),
        calendar_months=make_calendar_rows(2023, 2023)[:3],
        marketing_channels=DEFAULT_CHANNELS,
        shop_customers=[
            (
                1,
                "2023-01-05",
                2,
                1,
                "paid_social",
                "buyer_file",
            ),  # makes a repeat purchase
            (
                2,
                "2023-01-10",
                2,
                1,
                "paid_social",
                "acquisition",
            ),  # has only an exchange
            (3, "2023-01-20", 2, 1, "paid_social", "acquisition"),  # has no orders
            (4, "2023-02-01", 1, 2, "direct_mail"),  # orders twice on the first day
        ],
        shop_orders=[
            (1, 1, "2023-01-05", 100, 40, 0, 2),
            (2, 1, "2023-03-18", 50, 20, 0, 3),  # day 45 after the drop
            (3, 2, "2023-01-10", 30, 20, 1, 2),
            (4, 4, "2023-02-01", 80, 30, 0, 1),  # day 0
            (5, 4, "2023-02-01", 20, 15, 0, 1),
            (6, 90001, "2023-03-19", 60, 25, 0, 4),  # day 46, placed by a prospect
            (7, 77, "2023-02-10", 10, 5, 0, 9),  # orphan order with an unknown channel
        ],
        mail_assignments=[
            *(
                ("d1", "2023-02-01", "buyer_file", customer_id, int(customer_id < 4))
                for customer_id in (1, 2, 3, 4)
            ),
            ("d2", "2023-02-01", "prospect", 90001, 0),
        ],
        social_spend=[
            ("2023-01-01", "buyer_file", None, 60),
            ("2023-01-01", "acquisition", None, 90),
        ],
        channel_monthly_spend=[
            (3, "2023-03", 1, "Direct Mail", "direct_mail", 40),
            (1, "2023-01", 4, "Organic", "organic", 0),
            (1, "2023-01", 2, "Paid Social", "paid_social", 150),
        ],
    )


@pytest.fixture
def report(spark, shop_dir):
    return lambda name, **options: catalog.queries()[name](spark, shop_dir, **options)


def test_customers_without_orders_count_in_cohort_size_but_not_averages(report):
    assert collect_rows(report("channel_cohort_ltv")) == [
        ("2023-01", "2023-01-01", "Paid Social", 3, 75.0, 1.0, 33.3),
        ("2023-02", "2023-02-01", "Direct Mail", 1, 100.0, 2.0, 0.0),
    ]


def test_rebuy_rate_excludes_second_order_on_first_day(report):
    assert collect_rows(report("buyer_file_health")) == [
        ("2023-02-01", "Direct Mail", 1, 0.0, None, "ok"),
        ("2023-01-01", "Paid Social", 3, 33.3, None, "ok"),
    ]


def test_benchmark_skips_missing_months_and_allows_gap_of_exactly_five_points(spark):
    rates = {1: "32.2", 2: "27.2", 4: "24.6", 5: "60.0", 6: "32.2"}
    rows = [
        (date(2023, month, 1), "Email", Decimal(rate)) for month, rate in rates.items()
    ]
    cohorts = spark.createDataFrame(
        rows,
        "cohort_month date, acquisition_channel string, rebuy_rate_pct decimal(4,1)",
    )
    flagged = flag_lagging_cohorts(cohorts).orderBy("cohort_month")
    assert collect_rows(flagged, "prior_3_cohort_avg_rebuy_pct", "health_flag") == [
        (None, "ok"),
        (32.2, "ok"),
        (29.7, "needs_reactivation"),
        (28.0, "ok"),
        (37.3, "needs_reactivation"),
    ]


def test_paid_social_audit_omits_subtypes_with_spend_but_no_sales(report):
    assert collect_rows(report("paid_social_audit")) == [
        ("buyer_file", 60.0, 2, 1, 1, 150.0, 2.5, 50.0)
    ]


def test_response_window_is_inclusive_and_missing_arm_yields_nulls(report):
    assert collect_rows(report("holdout_incrementality")) == [
        ("d1", "2023-02-01", "buyer_file", 33.33, 100.0, -66.67, 16.67, 100.0, -83.33),
        ("d2", "2023-02-01", "prospect", None, 0.0, None, None, 0.0, None),
    ]


def test_swapping_arms_negates_lift(spark, shop_dir):
    shop = Warehouse(spark, shop_dir)
    swapped = holdout_incrementality(
        shop.assignments.withColumn("is_mailed", 1 - F.col("is_mailed")), shop.orders
    )
    assert collect_rows(swapped, "incremental_cvr_pp", "incremental_avg_rev")[0] == (
        66.67,
        83.33,
    )


def test_column_names_reflect_report_parameters(report):
    responses = report("mail_response", window_days=46).where("drop_id = 'd2'")
    assert collect_rows(responses, "converted_46d", "revenue_46d") == [(1, 60.0)]
    assert (
        "prior_6_cohort_avg_rebuy_pct"
        in report("buyer_file_health", lookback=6).columns
    )
    assert (
        report("acquisition_economics", display_headings=True).columns[-1]
        == "Loss at Acquisition per Customer"
    )


def test_acquisition_summary_includes_channels_without_customers(report):
    columns = (
        "channel_id",
        "customers_acquired",
        "earliest_acquisition",
        "latest_acquisition",
    )
    assert collect_rows(report("channel_acquisition_summary"), *columns) == [
        (2, 3, "2023-01-05", "2023-01-20"),
        (1, 1, "2023-02-01", "2023-02-01"),
        *((channel_id, 0, None, None) for channel_id in (3, 4, 5)),
    ]


def test_first_customers_are_sorted_by_channel_and_date(report):
    rows = collect_rows(
        report("first_customers_per_channel", n=2), "acquisition_channel", "customer_id"
    )
    assert rows == [("Direct Mail", 4), ("Paid Social", 1), ("Paid Social", 2)]


def test_cohort_spine_includes_every_month_channel_pair(report):
    acquired = {(1, 2): 3, (2, 1): 1}
    expected = [
        (month, channel, acquired.get((month, channel), 0))
        for month in (1, 2, 3)
        for channel in range(1, 6)
    ]
    assert (
        collect_rows(
            report("cohort_spine"), "month_id", "channel_id", "customers_acquired"
        )
        == expected
    )


def test_exchanges_count_as_orders_but_are_excluded_from_revenue_and_cogs(report):
    assert collect_rows(report("channel_margin")) == [
        ("Paid Social", 2, 3, 150.0, 60.0, 90.0, 60.0),
        ("Direct Mail", 1, 2, 100.0, 45.0, 55.0, 55.0),
    ]


def test_monthly_spend_is_sorted_by_month_id_and_channel_id(report):
    paid = [("2023-01", "Paid Social", 150.0), ("2023-03", "Direct Mail", 40.0)]
    assert collect_rows(report("paid_monthly_spend")) == paid
    assert collect_rows(report("monthly_spend")) == [
        paid[0],
        ("2023-01", "Organic", 0.0),
        paid[1],
    ]


def test_acquisition_loss_is_negative_and_empty_cohorts_retain_spend(report):
    rows = collect_rows(report("acquisition_economics"))
    assert len(rows) == 15
    assert rows[0] == ("2023-01", "Direct Mail", 0, None, 0.0, None, None)
    assert rows[1] == ("2023-01", "Paid Social", 3, 30.0, 150.0, 50.0, -20.0)
    assert rows[5] == ("2023-02", "Direct Mail", 1, 55.0, 0.0, 0.0, 55.0)
    assert rows[10] == ("2023-03", "Direct Mail", 0, None, 40.0, None, None)


def test_orphan_check_excludes_prospect_ids_above_default_threshold(spark, shop_dir):
    shop = Warehouse(spark, shop_dir)
    assert_same_rows(
        collect_rows(
            data_quality_report(shop.customers, shop.orders, shop.channels, shop.months)
        ),
        [
            ("duplicate_customers", 0.0),
            ("orphan_orders", 1.0),
            ("size_exchange_order_share_pct", 14.29),
            ("customers_missing_channel_dim", 0.0),
            ("orders_missing_channel_dim", 1.0),
            ("customers_missing_month_dim", 0.0),
        ],
    )
