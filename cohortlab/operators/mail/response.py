"""Response metrics for mail drops, comparing the mailed arm with the holdout.

A response is a sale on any channel from the drop date through ``window_days`` later. Responders
do not need a customer row, so prospects are included.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import ascending_sequence
from cohortlab.functions.money import (
    coalesce_zero,
    percent,
    safe_divide,
    rounded_ratio,
    total,
)
from cohortlab.operators import facts
from cohortlab.operators.mail.windows import (
    EXPOSURE_KEYS,
    HOLDOUT,
    MAILED,
    TEST_KEYS,
    when_in_arm,
    members,
    responses,
)
from cohortlab.settings import PROSPECT, RESPONSE_DAYS
from cohortlab.sources.schemas import ASSIGNMENTS_SCHEMA


def mail_response(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return each distinct assignment with its conversion flag and revenue.

    Every stored row is counted, so duplicate assignments or orders multiply the revenue.
    """
    return (
        facts.count_copies(assignments.select(ASSIGNMENTS_SCHEMA.names))
        .join(responses(assignments, orders, window_days), EXPOSURE_KEYS, "left")
        .select(
            *ASSIGNMENTS_SCHEMA.names,
            F.isnotnull("response_day").cast("int").alias(f"converted_{window_days}d"),
            (coalesce_zero("revenue") * F.col("row_count")).alias(
                f"revenue_{window_days}d"
            ),
        )
    )


def mail_arm_summary(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Summarize size, conversion and revenue per arm. Means are over everyone assigned, not just converters."""
    arm_size = F.count("*")
    converters = F.sum(f"converted_{window_days}d")
    revenue = F.sum(f"revenue_{window_days}d")
    return (
        mail_response(assignments, orders, window_days)
        .groupBy(*TEST_KEYS, "is_mailed")
        .agg(
            arm_size.alias("customers"),
            converters.alias("converters"),
            percent(converters, arm_size, 2).alias("cvr_pct"),
            rounded_ratio(revenue, arm_size, 2).alias(f"avg_revenue_{window_days}d"),
            revenue.alias(f"total_revenue_{window_days}d"),
        )
    )


def holdout_incrementality(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return mailed minus holdout conversion and revenue per drop, or null where an arm is missing.

    Differences are computed from the rounded values so that each reported row is internally consistent.
    """

    def compare_arms(metric: str, suffix: str, lift_alias: str) -> list[Column]:
        mailed = F.max(when_in_arm(MAILED, metric))
        holdout = F.max(when_in_arm(HOLDOUT, metric))
        lift = (mailed - holdout).alias(lift_alias)
        return [
            mailed.alias(f"mailed_{suffix}"),
            holdout.alias(f"holdout_{suffix}"),
            lift,
        ]

    return (
        mail_arm_summary(assignments, orders, window_days)
        .groupBy(*TEST_KEYS)
        .agg(
            *compare_arms("cvr_pct", "cvr_pct", "incremental_cvr_pp"),
            *compare_arms(
                f"avg_revenue_{window_days}d", "avg_rev", "incremental_avg_rev"
            ),
        )
        .orderBy("drop_date", "audience_type", "drop_id")
    )


def mail_lift_curve(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute the cumulative conversion of both arms on each day after a drop, to show when the lift accrues."""
    by_response_day = (
        members(assignments)
        .join(responses(assignments, orders, window_days), EXPOSURE_KEYS, "left")
        .groupBy(*TEST_KEYS, "is_mailed", "response_day")
        .count()
    )
    converted = F.when(F.col("response_day") <= F.col("day_no"), F.col("count"))
    mailed = total(when_in_arm(MAILED, converted))
    holdout = total(when_in_arm(HOLDOUT, converted))
    return (
        by_response_day.withColumn(
            "day_no", F.explode(ascending_sequence(F.lit(0), F.lit(window_days)))
        )
        .groupBy(*TEST_KEYS, "day_no")
        .agg(
            mailed.alias("mailed_converters"),
            holdout.alias("holdout_converters"),
            safe_divide(mailed, F.sum(when_in_arm(MAILED, "count"))).alias(
                "mailed_cvr"
            ),
            safe_divide(holdout, F.sum(when_in_arm(HOLDOUT, "count"))).alias(
                "holdout_cvr"
            ),
        )
        .withColumn("cvr_lift", F.col("mailed_cvr") - F.col("holdout_cvr"))
    )


def _compute_conversion_lift(
    member_responses: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute arm sizes, converters and conversion lift per group. A non-null ``response_day`` marks a converter."""
    counts = member_responses.groupBy(*group_cols).agg(
        F.count(when_in_arm(MAILED)).alias("mailed"),
        F.count(when_in_arm(HOLDOUT)).alias("holdout"),
        F.count(when_in_arm(MAILED, "response_day")).alias("mailed_converters"),
        F.count(when_in_arm(HOLDOUT, "response_day")).alias("holdout_converters"),
    )
    return counts.withColumn(
        "cvr_lift",
        safe_divide("mailed_converters", "mailed")
        - safe_divide("holdout_converters", "holdout"),
    )


def mail_fatigue(
    assignments: DataFrame,
    orders: DataFrame,
    window_days: int = RESPONSE_DAYS,
    memory_days: int = 365,
) -> DataFrame:
    """Compute the conversion lift of an additional catalog, by catalogs received in the preceding ``memory_days``.

    Arms are re-randomized for every drop, so they remain comparable within each catalog count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("drop_date")
    )
    member_responses = (
        members(assignments)
        .withColumn(
            "prior_catalogs",
            F.count(when_in_arm(MAILED)).over(
                customer_window.rangeBetween(-memory_days, -1)
            ),
        )
        .join(responses(assignments, orders, window_days), EXPOSURE_KEYS, "left")
    )
    return _compute_conversion_lift(member_responses, "audience_type", "prior_catalogs")


def prospect_list_response(
    assignments: DataFrame,
    contacts: DataFrame,
    orders: DataFrame,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compute conversion lift per rented list, pooled over drops on or after the date each contact was added to it."""
    prospects = assignments.where(F.col("audience_type") == PROSPECT)
    list_memberships = (
        contacts.where(F.isnotnull("list_name"))
        .groupBy("customer_id", "list_name")
        .agg(F.min("added_date").alias("listed_since"))
    )
    member_responses = (
        members(prospects)
        .join(list_memberships, "customer_id")
        .where(F.col("listed_since") <= F.col("drop_date"))
        .join(responses(prospects, orders, window_days), EXPOSURE_KEYS, "left")
    )
    return _compute_conversion_lift(member_responses, "list_name")
