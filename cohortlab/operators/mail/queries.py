"""Entry points that run the direct-mail analyses against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.operators.mail import (
    audiences,
    bootstrap,
    design,
    households,
    inference,
    matchback,
    response,
)
from cohortlab.settings import (
    MAILED_SHARE,
    MIN_TENURE_DAYS,
    RESPONSE_DAYS,
    SAMPLE_SIZE,
    SEED,
)
from cohortlab.sources.scratch import materialize
from cohortlab.sources.warehouse import Warehouse


def buyer_audience(
    spark: SparkSession, data_dir: str, min_tenure_days: int = MIN_TENURE_DAYS
) -> DataFrame:
    """Return the customers who meet the minimum tenure for each buyer-file drop."""
    wh = Warehouse(spark, data_dir)
    return audiences.audience(
        audiences.buyer_file(wh.customers), wh.drops, min_tenure_days
    ).drop("audience_type")


def prospect_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rented contacts who were not yet customers at each prospect drop."""
    wh = Warehouse(spark, data_dir)
    audience = audiences.audience(
        audiences.build_prospect_file(wh.contacts, wh.customers), wh.drops
    )
    return audience.select("drop_id", "drop_date", "customer_id")


def sample_audience(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample from each buyer-file audience."""
    wh = Warehouse(spark, data_dir)
    buyers = audiences.buyer_file(wh.customers)
    audience_sizes = materialize(audiences.compute_audience_sizes(buyers, wh.drops))
    sample = audiences.sample_audience(
        audiences.audience(buyers, wh.drops), audience_sizes, size, seed
    )
    return sample.select("drop_id", "sample_no", "customer_id", "pool_size")


def assign_holdout(
    spark: SparkSession,
    data_dir: str,
    mailed_share: float = MAILED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split each full buyer-file audience reproducibly into mailed and holdout arms."""
    wh = Warehouse(spark, data_dir)
    audience = audiences.audience(audiences.buyer_file(wh.customers), wh.drops)
    return audiences.assign_holdout(audience, mailed_share, seed)


def prospect_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rented contacts into households by shared emails and addresses."""
    return households.prospect_households(Warehouse(spark, data_dir).contacts)


def mail_response(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return each assigned person's conversion flag and revenue after the drop."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        response.mail_response(wh.assignments, wh.orders, window_days)
    )


def mail_arm_summary(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Summarize size, conversion and revenue per drop and arm."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        response.mail_arm_summary(wh.assignments, wh.orders, window_days)
    )


def holdout_incrementality(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute each drop's incremental conversion and revenue over its holdout."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        response.holdout_incrementality(wh.assignments, wh.orders, window_days)
    )


def mail_lift_curve(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute the cumulative conversion of both arms by day after each drop."""
    wh = Warehouse(spark, data_dir)
    return response.mail_lift_curve(wh.assignments, wh.orders, window_days)


def prospect_list_response(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute conversion lift per rented list, to show which are worth renting again."""
    wh = Warehouse(spark, data_dir)
    return response.prospect_list_response(
        wh.assignments, wh.contacts, wh.orders, window_days
    )


def mail_fatigue(
    spark: SparkSession, data_dir: str, memory_days: int = 365
) -> DataFrame:
    """Compute conversion lift by the number of catalogs received in the lookback period."""
    wh = Warehouse(spark, data_dir)
    return response.mail_fatigue(wh.assignments, wh.orders, memory_days=memory_days)


def mail_matchback(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Attribute each purchase to a single drop, the last one mailed before it."""
    wh = Warehouse(spark, data_dir)
    return matchback.mail_matchback(wh.assignments, wh.orders, window_days)


def holdout_significance(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Test each drop's lift for statistical significance."""
    wh = Warehouse(spark, data_dir)
    return inference.holdout_significance(wh.assignments, wh.orders, window_days)


def holdout_adjusted_lift(
    spark: SparkSession, data_dir: str, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute each drop's revenue lift, adjusted for pre-drop revenue (CUPED)."""
    wh = Warehouse(spark, data_dir)
    return inference.holdout_adjusted_lift(wh.assignments, wh.orders, window_days)


def holdout_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Compute a bootstrap confidence interval for each drop's revenue lift."""
    wh = Warehouse(spark, data_dir)
    return bootstrap.holdout_bootstrap_interval(
        wh.assignments, wh.orders, resamples=resamples, seed=seed
    )


def holdout_design_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each mail test for sample ratio mismatch, arm overlap, ineligible people and contaminated holdouts."""
    wh = Warehouse(spark, data_dir)
    return design.holdout_design_audit(wh.assignments, wh.customers)


def household_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per drop, duplicate catalogs sent to a household and holdouts whose household was mailed."""
    wh = Warehouse(spark, data_dir)
    return design.household_leakage(
        wh.assignments, households.prospect_households(wh.contacts)
    )


def holdout_power_plan(
    spark: SparkSession, data_dir: str, mailed_share: float = MAILED_SHARE
) -> DataFrame:
    """Compute the minimum detectable lift for each scheduled drop."""
    wh = Warehouse(spark, data_dir)
    audience_sizes = audiences.compute_audience_sizes(
        audiences.get_mail_candidates(wh.customers, wh.contacts), wh.drops
    )
    return design.holdout_power_plan(
        wh.drops, audience_sizes, wh.assignments, wh.orders, mailed_share
    )


def mail_incremental_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's direct-mail spend with its incremental margin."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        inference.mail_incremental_return(
            wh.assignments, wh.orders, wh.months, wh.channels, wh.monthly_spend
        )
    )
