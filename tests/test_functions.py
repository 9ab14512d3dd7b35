"""Tests for exact rounding, strict CSV parsing, key normalization and calendar generation."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortlab.functions import csv_records
from cohortlab.functions.money import sum_amounts, rounded_ratio
from cohortlab.functions.text import normalize_key
from cohortlab.operators.prepare.costs import estimate_cogs
from cohortlab.operators.prepare.dimensions import month_dimension
from cohortlab.relational.grids import build_daily_spine
from tests.support import collect_rows


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    pairs = [
        (Decimal(cents) / 100, divisor)
        for cents in range(-260, 261, 5)
        for divisor in (-8, 1, 2, 3, 200)
    ]
    pairs += [
        (Decimal(100), 20_001),
        (Decimal(10**15), 2 * 10**17 + 1),
        (Decimal(10**24) + Decimal("0.05"), 2),
    ]
    df = spark.createDataFrame(pairs, "amount decimal(38,2), divisor long")
    for amount, divisor, rounded in df.withColumn(
        "rounded", rounded_ratio("amount", "divisor", places)
    ).collect():
        scaled_ratio = Fraction(amount) / divisor * 10**places
        assert Fraction(rounded) * 10**places == int(
            scaled_ratio + Fraction(1 if scaled_ratio > 0 else -1, 2)
        )


def test_rounded_ratio_is_null_for_zero_or_null_denominator(spark):
    ratios = [
        rounded_ratio(F.lit(1), F.lit(denominator), 2) for denominator in (0, None)
    ]
    assert spark.range(1).select(*ratios).first() == (None, None)


def test_sum_amounts_is_exact_beyond_long_range(table):
    amounts = {
        1: ["9999999999999999.99"] * 20 + ["-0.01"],
        2: ["-10000.01", "9999.99", None],
        3: [None],
    }
    orders = table(
        "shop_orders",
        [(0, buyer, None, amount) for buyer in amounts for amount in amounts[buyer]],
    )
    sums = (
        orders.groupBy("customer_id")
        .agg(sum_amounts("gross_revenue"), F.sum("gross_revenue"))
        .collect()
    )
    assert [actual for _, actual, _ in sums] == [expected for _, _, expected in sums]


def test_csv_parsing_requires_valid_quoting_and_field_count(spark):
    expected = {
        "a,b,c": ["a", "b", "c"],
        ",,": [None, None, None],
        '"a,1","say ""hi""",""': ["a,1", 'say "hi"', None],
        ' a ,"""",\\': [" a ", '"', "\\"],
        'a,"line\nbreak",c': ["a", "line\nbreak", "c"],
        "a,b": None,
        "a,b,c,": None,
        'a,b"b,c': None,
        'a, "b",c': None,
        'a,b,"c': None,
        None: None,
    }
    line = F.col("line")
    parsed = F.when(
        csv_records.is_valid_record(line, 3),
        F.transform(csv_records.split_record(line), csv_records.unquote),
    )
    lines = spark.createDataFrame([(text,) for text in expected], "line string")
    assert dict(lines.select(line, parsed).collect()) == expected


def test_normalize_key_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {"  Ab C ": "ab c", "\tA": "\ta", "ÉA": "Éa", "   ": None, None: None}
    keys = spark.createDataFrame([(key,) for key in expected], "key string")
    assert dict(keys.select("key", normalize_key("key")).collect()) == expected


def test_month_dimension_covers_whole_months(spark):
    assert collect_rows(
        month_dimension(spark, date(2024, 1, 31), date(2024, 2, 1))
    ) == [
        (1, "2024-01-01", "2024-01-31", 2024, 1, "2024-01"),
        (2, "2024-02-01", "2024-02-29", 2024, 2, "2024-02"),
    ]
    assert month_dimension(spark, date(2024, 1, 20), date(2024, 1, 10)).isEmpty()


def test_daily_spine_includes_start_and_end_dates(spark):
    assert (
        build_daily_spine(spark.range(2), date(2024, 2, 28), date(2024, 3, 1))
        .distinct()
        .count()
        == 6
    )
    assert build_daily_spine(
        spark.range(2), date(2024, 3, 1), date(2024, 2, 28)
    ).isEmpty()


def test_estimate_cogs_uses_custom_cost_rates(table):
    orders = table(
        "shop_orders",
        [
            (1, 1, None, "-0.05", None, 0),
            (2, 1, None, 10, None, 1),
            (3, 1, None, 10, 7, 0),
        ],
    )
    assert collect_rows(estimate_cogs(orders, {0: 0.5}).orderBy("order_id")) == [
        (1, -0.03, -0.03, True),
        (2, None, None, False),
        (3, 5.0, 7.0, False),
    ]
