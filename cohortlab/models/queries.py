"""Entry points that run the models against a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.models import (
    budget,
    chains,
    elasticity,
    forecast,
    mix,
    propensity,
    repeat_purchase,
    segments,
    selection,
    uplift,
)
from cohortlab.operators.economics.queries import channel_incrementality
from cohortlab.settings import AS_OF, SEED
from cohortlab.sources.warehouse import Warehouse


def channel_long_run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state order channel mix of repeat buyers."""
    wh = Warehouse(spark, data_dir)
    return chains.channel_long_run_mix(wh.orders, wh.channels)


def recency_state_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate a buyer's expected future margin by months since the last purchase."""
    return chains.recency_state_value(Warehouse(spark, data_dir).orders, as_of)


def rebuy_propensity(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Predict the probability of a repeat purchase within 180 days for new buyers in the first half of ``year``.

    The training period ends six months earlier so that all labels are known by the start of the year.
    """
    wh = Warehouse(spark, data_dir)
    split_dates = date(year - 1, 7, 1), date(year, 1, 1), date(year, 6, 30)
    return cast_decimals_to_double(
        propensity.rebuy_propensity(wh.orders, wh.customers, *split_dates)
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Return each buyer's predicted and actual revenue for ``year``, forecast as of the previous year end."""
    orders = Warehouse(spark, data_dir).orders
    return cast_decimals_to_double(
        forecast.customer_value_forecast(orders, date(year - 1, 12, 31))
    )


def mail_uplift_scores(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Score each customer's catalog uplift for drops from ``year`` onwards, training on earlier tests."""
    wh = Warehouse(spark, data_dir)
    return uplift.mail_uplift_scores(
        wh.assignments, wh.orders, wh.customers, date(year, 1, 1)
    )


def mail_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each planned drop's recipients, one per household, by comparing uplift times margin with catalog cost."""
    wh = Warehouse(spark, data_dir)
    return selection.mail_selection(
        wh.drops, wh.drop_costs, wh.assignments, wh.customers, wh.orders, wh.contacts
    )


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    count: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Cluster buyers by recency, frequency and revenue."""
    return cast_decimals_to_double(
        segments.buyer_segments(Warehouse(spark, data_dir).orders, as_of, count, seed)
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that each buyer is still active using a BG/NBD model."""
    return repeat_purchase.repeat_purchase_model(
        Warehouse(spark, data_dir).orders, as_of
    )


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each paid channel's spend elasticity and marginal customer acquisition cost."""
    wh = Warehouse(spark, data_dir)
    return elasticity.spend_elasticity(
        wh.customers, wh.months, wh.channels, wh.monthly_spend
    )


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue into baseline, seasonality and channel effects, calibrated with the mail holdouts."""
    wh = Warehouse(spark, data_dir)
    return mix.marketing_mix_model(
        wh.orders,
        wh.assignments,
        wh.months,
        wh.channels,
        wh.monthly_spend,
        wh.social_spend,
    )


def budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    max_shift: float = 0.5,
    default_incremental_share: float = budget.DEFAULT_INCREMENTAL_SHARE,
) -> DataFrame:
    """Reallocate next year's monthly channel budgets to maximise incremental margin at the same total spend."""
    wh = Warehouse(spark, data_dir)
    tables = (
        wh.customers,
        wh.orders,
        wh.assignments,
        wh.months,
        wh.channels,
        wh.monthly_spend,
        wh.budgets,
    )
    incrementality = (
        channel_incrementality(spark, data_dir) if wh.has("channel_tests") else None
    )
    return budget.budget_reallocation(
        *tables, incrementality, as_of, max_shift, default_incremental_share
    )
