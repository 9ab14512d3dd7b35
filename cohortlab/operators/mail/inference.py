"""Statistical significance, CUPED adjustment and incremental return for mail tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide, fill_nulls_with_zero
from cohortlab.operators import facts
from cohortlab.operators.mail.windows import (
    HOLDOUT,
    MAILED,
    TEST_KEYS,
    when_in_arm,
    compute_member_outcomes,
)
from cohortlab.relational.partitions import (
    materialize_in_tasks,
    estimate_partition_count,
)
from cohortlab.settings import DIRECT_MAIL, RESPONSE_DAYS

Z_95 = 1.96


def arm_mean(arm: int, metric: str) -> Column:
    return safe_divide(F.sum(when_in_arm(arm, metric)), F.count(when_in_arm(arm)))


def lift(metric: str) -> Column:
    """Return the mailed mean minus the holdout mean, or null if either arm is empty."""
    return arm_mean(MAILED, metric) - arm_mean(HOLDOUT, metric)


def _has_variance(values: Column | str) -> Column:
    """Check whether values vary using min and max, since the floating-point variance of equal values may not be 0."""
    return F.min(values) < F.max(values)


def lift_variance(metric: str) -> Column:
    """Return Welch's variance of the lift, or null if either arm has fewer than two members."""
    mailed, holdout = (
        safe_divide(
            F.var_samp(values) * _has_variance(values).cast("int"), F.count(values)
        )
        for values in (when_in_arm(MAILED, metric), when_in_arm(HOLDOUT, metric))
    )
    return mailed + holdout


def _aggregate_per_test(
    agg_exprs: list[Column],
    assignments: DataFrame,
    orders: DataFrame,
    window_days: int,
    prior_days: int = 0,
) -> DataFrame:
    """Aggregate ``compute_member_outcomes`` per test. For large inputs, materialize eagerly in small tasks."""
    test_stats = (
        compute_member_outcomes(assignments, orders, window_days, prior_days)
        .groupBy(*TEST_KEYS)
        .agg(*agg_exprs)
    )
    num_partitions = estimate_partition_count(assignments, orders)
    return (
        materialize_in_tasks(test_stats, num_partitions)
        if num_partitions
        else test_stats
    )


def holdout_significance(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return each drop's conversion lift with a 95% CI and z-score, and its revenue lift with Welch's t-statistic."""
    agg_exprs = [
        F.count(when_in_arm(MAILED)).alias("mailed"),
        F.count(when_in_arm(HOLDOUT)).alias("holdout"),
        arm_mean(MAILED, "converted").alias("mailed_cvr"),
        arm_mean(HOLDOUT, "converted").alias("holdout_cvr"),
        F.avg("converted").alias("pooled_cvr"),
        lift("revenue").alias("revenue_lift"),
        lift_variance("revenue").alias("revenue_variance"),
    ]
    test_stats = _aggregate_per_test(agg_exprs, assignments, orders, window_days)

    def standard_error(mailed_rate: str, holdout_rate: str) -> Column:
        mailed = F.col(mailed_rate)
        holdout = F.col(holdout_rate)
        return F.sqrt(
            safe_divide(mailed * (1 - mailed), "mailed")
            + safe_divide(holdout * (1 - holdout), "holdout")
        )

    cvr_lift = F.col("mailed_cvr") - F.col("holdout_cvr")
    margin_of_error = Z_95 * standard_error("mailed_cvr", "holdout_cvr")
    return test_stats.select(
        *TEST_KEYS,
        "mailed",
        "holdout",
        cvr_lift.alias("cvr_lift"),
        (cvr_lift - margin_of_error).alias("cvr_lift_low"),
        (cvr_lift + margin_of_error).alias("cvr_lift_high"),
        safe_divide(cvr_lift, standard_error("pooled_cvr", "pooled_cvr")).alias(
            "cvr_z"
        ),
        "revenue_lift",
        safe_divide("revenue_lift", F.sqrt("revenue_variance")).alias("revenue_t"),
    )


def holdout_adjusted_lift(
    assignments: DataFrame,
    orders: DataFrame,
    window_days: int = RESPONSE_DAYS,
    prior_days: int = 180,
) -> DataFrame:
    """Compute the CUPED-adjusted revenue lift, using pre-drop revenue as the covariate.

    Arms differ by chance in their share of heavy buyers. Adjusting for this reduces the lift's variance
    by the fraction ``variance_reduction``. Only drops with both arms are returned.
    """
    covariate, outcome = "prior_revenue", "revenue"
    both_vary = _has_variance(covariate) & _has_variance(outcome)
    slope = safe_divide(F.covar_pop(covariate, outcome), F.var_pop(covariate))
    r_squared = safe_divide(slope * F.covar_pop(covariate, outcome), F.var_pop(outcome))
    agg_exprs = [
        F.count("*").alias("members"),
        lift(outcome).alias("raw_lift"),
        lift(covariate).alias("prior_gap"),
        F.when(both_vary, slope).otherwise(0.0).alias("theta"),
        F.when(both_vary, r_squared).otherwise(0.0).alias("variance_reduction"),
    ]
    return (
        _aggregate_per_test(agg_exprs, assignments, orders, window_days, prior_days)
        .where(F.isnotnull("raw_lift"))
        .withColumn("adjusted_lift", F.expr("raw_lift - theta * prior_gap"))
        .select(
            *TEST_KEYS,
            "members",
            "raw_lift",
            "prior_gap",
            "theta",
            "adjusted_lift",
            "variance_reduction",
        )
    )


def compute_incremental_totals(
    assignments: DataFrame, orders: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return the mailed arm's total and incremental outcomes for each drop with both arms."""
    mailed_count = F.count(when_in_arm(MAILED))
    agg_exprs = [
        mailed_count.alias("mailed"),
        F.sum(when_in_arm(MAILED, "converted")).alias("mailed_converters"),
        F.sum(when_in_arm(MAILED, "margin")).alias("mailed_margin"),
        (lift("converted") * mailed_count).alias("incremental_converters"),
        (lift("margin") * mailed_count).alias("incremental_margin"),
        (lift("revenue") * mailed_count).alias("incremental_revenue"),
        (lift_variance("revenue") * mailed_count * mailed_count).alias(
            "incremental_revenue_variance"
        ),
    ]
    return _aggregate_per_test(agg_exprs, assignments, orders, window_days).where(
        F.isnotnull("incremental_converters")
    )


def yearly_mail_spend(
    monthly_spend: DataFrame, months: DataFrame, channels: DataFrame
) -> DataFrame:
    """Sum booked direct-mail spend per ``drop_year``."""
    return (
        monthly_spend.join(facts.lookup_channel_id(channels, DIRECT_MAIL), "channel_id")
        .join(months.selectExpr("month_id", "calendar_year AS drop_year"), "month_id")
        .groupBy("drop_year")
        .agg(F.sum("spend").alias("spend"))
    )


def mail_incremental_return(
    assignments: DataFrame,
    orders: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compare each year's direct-mail spend with the mailed arm's total margin and incremental margin."""
    yearly_totals = (
        compute_incremental_totals(assignments, orders, window_days)
        .groupBy(F.year("drop_date").alias("drop_year"))
        .agg(
            F.count("*").alias("tests"),
            *(
                F.sum(name).alias(name)
                for name in ("mailed", "mailed_margin", "incremental_margin")
            ),
        )
        .join(yearly_mail_spend(monthly_spend, months, channels), "drop_year", "left")
    )
    return (
        fill_nulls_with_zero(yearly_totals, "spend")
        .withColumn("apparent_return", safe_divide("mailed_margin", "spend"))
        .withColumn("incremental_return", safe_divide("incremental_margin", "spend"))
    )
