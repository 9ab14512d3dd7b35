"""Tests that the skew-aware relational helpers match their naive equivalents and balance rows across partitions."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlab.relational.components import connected_components
from cohortlab.relational.grids import build_daily_calendar
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.sequences import (
    RunningWindowSpec,
    top_n_per_group,
    with_row_number,
)
from cohortlab.relational.skew import HotKeys, repeat_rows
from cohortlab.session import overridden
from cohortlab.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(600).selectExpr(
        "id", "if(id % 3 > 0, 0, id div 9) AS key", "nullif(id % 7, 0) AS value"
    )


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_detection_respects_row_threshold(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    assert not HotKeys.find(df, "key")
    with overridden(spark, {HOT_KEY_ROWS.conf_key: 5000}):
        non_hot_df, hot_df = HotKeys.find(df, "key").split(df)
    assert hot_df.distinct().collect() == [(7,)]
    assert non_hot_df.count() + hot_df.count() == 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_data_paths, how):
    lookup = spark.range(60).selectExpr("id div 2 AS key", "id AS detail")
    joined = HotKeys.find(skewed, "key").join(skewed, lookup, how)
    assert_same_rows(joined.collect(), skewed.join(lookup, "key", how).collect())


def test_salted_join_reduces_partition_skew(spark, skewed, large_data_paths):
    lookup = spark.range(100).toDF("key")
    assert max_partition_share(skewed.join(lookup, "key")) > 0.66
    assert max_partition_share(HotKeys.find(skewed, "key").join(skewed, lookup)) < 0.45


def test_sliced_window_matches_native_window(skewed, large_data_paths):
    spec = RunningWindowSpec(
        ["id"],
        totals={"total": "id"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    expected = spec.windowed(skewed, "key")
    for result in (
        spec.sliced(skewed, "key"),
        spec.per_key(skewed, HotKeys.find(skewed, "key")),
    ):
        assert_same_rows(result.select(expected.columns).collect(), expected.collect())


def test_with_row_number_assigns_global_positions(skewed, large_data_paths):
    rows = with_row_number(skewed, [F.desc("id")]).collect()
    assert len(rows) == 600
    assert {(row.id + row.position, row.length) for row in rows} == {(600, 600)}


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, "key", ["id"], 3, "place"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_is_broadcast_only_within_row_threshold(spark, skewed, large_data_paths):
    with overridden(spark, {BROADCAST_ROWS.conf_key: 10}):
        plans = [
            get_physical_plan(skewed.join(broadcast_if_small(spark.range(size)), "id"))
            for size in (10, 11)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_repeat_rows_distributes_copies_across_partitions(spark, large_data_paths):
    counts = spark.createDataFrame(
        [("none", 0), ("one", 1), ("chunk", 3), ("many", 200)],
        "name string, times long",
    )
    repeated = repeat_rows(counts, "times")
    assert dict(repeated.groupBy("name").count().collect()) == {
        "one": 1,
        "chunk": 3,
        "many": 200,
    }
    assert max_partition_share(repeated) < 0.5


def test_daily_calendar_has_one_row_per_day_with_outlier_year(spark):
    start, end = date(2026, 1, 1), date(2926, 1, 1)
    days = build_daily_calendar(
        spark.createDataFrame([(end,), (None,), (start,)], "day date"), "day"
    )
    n_days = (end - start).days + 1
    summary = days.agg(
        F.min("day"), F.max("day"), F.count("*"), F.count_distinct("day")
    )
    assert summary.first() == (start, end, n_days, n_days)


def expected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return {node: label for node, label in labels.items() if node != label}


@pytest.mark.parametrize("across_tasks", [False, True])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, request, across_tasks
):
    if across_tasks:
        request.getfixturevalue("large_data_paths")
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [(n, n + 1) for n in range(-20, 20)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2**62, spoke) for spoke in range(200, 230)] + [
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (9, 9),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one long, other long"), "one", "other"
    )
    assert_same_rows(components.collect(), expected_components(edges).items())
