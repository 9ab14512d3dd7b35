"""Experiment design checks for mail tests: assignment audit, household leakage and power analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide, total, fill_nulls_with_zero
from cohortlab.operators import facts
from cohortlab.operators.mail.audiences import is_eligible
from cohortlab.operators.mail.inference import Z_95
from cohortlab.operators.mail.windows import (
    EXPOSURE_KEYS,
    HOLDOUT,
    MAILED,
    TEST_KEYS,
    when_in_arm,
    members,
    responses,
)
from cohortlab.relational.lookups import union_by_name
from cohortlab.settings import MAILED_SHARE, MIN_TENURE_DAYS, RESPONSE_DAYS

Z_POWER_80 = 0.8416


def holdout_design_audit(
    assignments: DataFrame,
    customers: DataFrame,
    mailed_share: float = MAILED_SHARE,
    min_tenure_days: int = MIN_TENURE_DAYS,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Count design violations per drop and compute ``split_z``, the z-score for sample ratio mismatch.

    Violations are people in both arms or neither, people ineligible for the audience, and holdouts who
    were mailed another drop within ``window_days`` before or after.
    """
    arm_flags = assignments.groupBy(*TEST_KEYS, "customer_id").agg(
        (F.count(when_in_arm(MAILED)) > 0).alias("in_mailed"),
        (F.count(when_in_arm(HOLDOUT)) > 0).alias("in_holdout"),
    )
    in_mailed = F.col("in_mailed")
    in_holdout = F.col("in_holdout")
    drop_id = F.col("drop_id")
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("drop_date")
    )
    overlap_window = customer_window.rangeBetween(-window_days, window_days)
    # The person was mailed another drop if the min or max mailed drop id in the window differs from this one.
    mailed_drop_id = F.when(in_mailed, drop_id)
    has_other_mailing = (F.min(mailed_drop_id).over(overlap_window) != drop_id) | (
        F.max(mailed_drop_id).over(overlap_window) != drop_id
    )
    allocation_ratio = round(mailed_share / (1 - mailed_share), 12)
    excess_mailed = F.count_if(in_mailed) - allocation_ratio * F.count_if(in_holdout)
    return (
        arm_flags.withColumn("got_another", has_other_mailing)
        .join(facts.first_order_dates(customers), "customer_id", "left")
        .groupBy(*TEST_KEYS)
        .agg(
            F.count("*").alias("people"),
            F.count_if(in_mailed).alias("mailed"),
            F.count_if(in_holdout).alias("holdout"),
            F.count_if(in_mailed & in_holdout).alias("both_arms"),
            F.count_if(~in_mailed & ~in_holdout).alias("no_arm"),
            safe_divide(
                excess_mailed,
                F.sqrt(
                    allocation_ratio * (F.count_if(in_mailed) + F.count_if(in_holdout))
                ),
            ).alias("split_z"),
            F.count_if(~is_eligible(min_tenure_days)).alias("ineligible"),
            F.count_if(in_holdout & F.col("got_another")).alias("contaminated_holdout"),
        )
    )


def household_leakage(assignments: DataFrame, households: DataFrame) -> DataFrame:
    """Count, per drop, duplicate catalogs sent to a household and holdouts who live with a recipient.

    These holdouts are also exposed to the catalog, which biases the measured lift downward. ``households`` maps
    each contact to a ``household_id``. Members with no contact row are ``unmatched`` and count as living alone.
    """
    household_counts = (
        members(assignments)
        .join(households, "customer_id", "left")
        .groupBy(*TEST_KEYS, F.coalesce("household_id", "customer_id"))
        .agg(
            F.count(when_in_arm(MAILED)).alias("catalogs"),
            F.count(when_in_arm(HOLDOUT)).alias("held_out"),
            F.count_if(F.isnull("household_id")).alias("unmatched"),
        )
    )
    is_exposed = F.col("catalogs") > 0
    return (
        household_counts.groupBy(*TEST_KEYS)
        .agg(
            F.count("*").alias("households"),
            F.sum("catalogs").alias("mailed"),
            (F.sum("catalogs") - F.count_if(is_exposed)).alias("surplus_catalogs"),
            F.sum("held_out").alias("holdout"),
            total(F.when(is_exposed, F.col("held_out"))).alias("exposed_holdout"),
            F.sum("unmatched").alias("unmatched"),
        )
        .withColumn("exposed_share", safe_divide("exposed_holdout", "holdout"))
    )


def holdout_power_plan(
    drops: DataFrame,
    audience_sizes: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    mailed_share: float = MAILED_SHARE,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compute the minimum detectable conversion lift for a test on each scheduled drop's full audience.

    Assumes 80% power at the 5% significance level. The baseline is the audience type's holdout conversion
    rate over all response windows that closed before the drop; the lift is null if there are none.
    """
    holdouts = assignments.where(F.col("is_mailed") == HOLDOUT)
    # A test's results become available on the day after its response window closes.
    results = (
        holdouts.distinct()
        .join(responses(holdouts, orders, window_days), EXPOSURE_KEYS, "left")
        .groupBy(
            "audience_type", F.date_add("drop_date", window_days + 1).alias("drop_date")
        )
        .agg(F.count("*").alias("observed"), F.count("response_day").alias("converted"))
    )
    history_window = Window.partitionBy("audience_type").orderBy("drop_date")
    planned_drops = (
        union_by_name([drops, results])
        .select(
            *TEST_KEYS,
            F.sum("observed").over(history_window).alias("past_holdout"),
            safe_divide(
                F.sum("converted").over(history_window),
                F.sum("observed").over(history_window),
            ).alias("baseline_cvr"),
        )
        .where(F.isnotnull("drop_id"))
        .join(audience_sizes, "drop_id", "left")
    )
    baseline = F.col("baseline_cvr")
    variance = safe_divide(
        baseline * (1 - baseline),
        F.col("pool_size") * (mailed_share * (1 - mailed_share)),
    )
    min_detectable_lift = (Z_95 + Z_POWER_80) * F.sqrt(variance)
    return fill_nulls_with_zero(planned_drops, "past_holdout", "pool_size").withColumn(
        "detectable_lift", min_detectable_lift
    )
