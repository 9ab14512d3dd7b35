"""Tests that sampling, holdout assignment and bootstrapping are unbiased and deterministic."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from cohortlab import Warehouse
from cohortlab.operators.mail import audiences, bootstrap, queries, response
from cohortlab.plans.mail_drops import mail_drop_build
from cohortlab.relational.lookups import union_by_name
from cohortlab.session import overridden
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows


def draw(warehouse, customers, **options):
    buyers = audiences.buyer_file(customers)
    sizes = audiences.compute_audience_sizes(buyers, warehouse.drops)
    sample = audiences.sample_audience(
        audiences.audience(buyers, warehouse.drops), sizes, **options
    )
    return sorted(collect_rows(sample, "drop_id", "sample_no", "customer_id"))


def test_samples_are_full_size_uniform_and_distinct_per_drop(spark, medium_dir):
    pools = (
        queries.buyer_audience(spark, medium_dir)
        .toPandas()
        .groupby("drop_id")
        .customer_id
    )
    samples = queries.sample_audience(spark, medium_dir).toPandas().groupby("drop_id")
    for drop_id, pool in pools:
        sample = samples.get_group(drop_id)
        size = min(400, len(pool))
        assert sorted(sample.sample_no) == list(range(1, size + 1))
        assert set(sample.pool_size) == {len(pool)}
        assert len(set(sample.customer_id) & set(pool)) == size
        assert (
            abs((sample.customer_id < pool.median()).sum() - size / 2)
            <= 2.5 * sqrt(size) + 1
        )
    assert samples.customer_id.agg(frozenset).is_unique


def test_sampling_is_deterministic_per_seed(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    expected = draw(warehouse, warehouse.customers, size=20)
    assert (
        draw(
            warehouse,
            warehouse.customers.union(warehouse.customers).repartition(5),
            size=20,
        )
        == expected
    )
    assert draw(warehouse, warehouse.customers, size=20, headroom=-3) == expected
    with overridden(spark, LARGE_DATA_CONF):
        assert draw(warehouse, warehouse.customers, size=20) == expected
    assert draw(warehouse, warehouse.customers, size=20, seed=7) != expected


def test_arm_assignment_is_independent_across_customers_and_drops(spark, medium_dir):
    arms = queries.assign_holdout(spark, medium_dir).toPandas()
    arms = arms.pivot(index="customer_id", columns="drop_id", values="is_mailed")
    for subset in (arms, arms[arms.index % 2 == 0]):
        assert (
            (subset.sum() - 0.8 * subset.count()).abs() <= 2 * subset.count() ** 0.5 + 1
        ).all()
    for index, drop_a in enumerate(arms):
        for drop_b in arms.columns[:index]:
            mailed_in_both = (arms[drop_a] * arms[drop_b]).dropna()
            assert (
                abs(mailed_in_both.sum() - 0.64 * len(mailed_in_both))
                <= 2.5 * sqrt(len(mailed_in_both)) + 1
            )


def test_arm_assignment_does_not_depend_on_other_audience_members(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    pool = audiences.audience(
        audiences.buyer_file(warehouse.customers), warehouse.drops
    )
    subset_assignments = audiences.assign_holdout(
        pool.where("customer_id % 7 = 0").repartition(3)
    )
    assert set(subset_assignments.collect()) < set(
        audiences.assign_holdout(pool).collect()
    )


def test_mail_drop_build_splits_80_20_and_supports_lift_measurement(
    spark, medium_dir, tmp_path
):
    drops = (
        mail_drop_build(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("drop_id")
    )
    pools = union_by_name(
        [
            queries.buyer_audience(spark, medium_dir),
            queries.prospect_audience(spark, medium_dir),
        ]
    )
    assert drops.pool_size.to_dict() == dict(pools.groupBy("drop_id").count().collect())
    assert (drops.assigned == drops.pool_size.clip(upper=400)).all()
    assert (
        (drops.mailed - 0.8 * drops.assigned).abs() <= 2 * drops.assigned**0.5 + 1
    ).all()
    assert (
        abs(drops.mailed.sum() - 0.8 * drops.assigned.sum())
        <= 2 * sqrt(drops.assigned.sum()) + 1
    )
    assignments = Warehouse(spark, str(tmp_path)).assignments
    lifts = response.holdout_incrementality(
        assignments, Warehouse(spark, medium_dir).orders
    )
    assert lifts.where(F.isnotnull("incremental_cvr_pp")).count() == len(drops)


def test_bootstrap_is_deterministic_on_edge_case_data(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    first_run = queries.holdout_bootstrap_interval(spark, awkward_dir).collect()
    rerun = bootstrap.holdout_bootstrap_interval(
        warehouse.assignments.repartition(5), warehouse.orders.repartition(3)
    )
    assert_same_rows(rerun.collect(), first_run)
    assert all(row.lift_low <= row.lift_high for row in first_run)
