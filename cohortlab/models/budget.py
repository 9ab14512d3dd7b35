"""Optimise next year's budget allocation across channels and months.

A channel's monthly acquisitions are modelled as ``scale * demand * spend ** elasticity``. With diminishing
returns, the optimal allocation equalises the marginal return across channels and months.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero, safe_divide
from cohortlab.models import calibration
from cohortlab.models.elasticity import fit_elasticities, spend_and_customers
from cohortlab.operators.cohorts.projection import margin_rates
from cohortlab.operators.cohorts.value import cohort_triangle
from cohortlab.operators.economics.spend import spend_plan
from cohortlab.operators.prepare.dimensions import month_dimension
from cohortlab.relational.lookups import collect_summary, create_local_df
from cohortlab.session import run_concurrently
from cohortlab.settings import BUYER_FILE, DIRECT_MAIL, PROSPECT
from cohortlab.sources.schemas import DATE, DOUBLE, LONG, build_schema
from cohortlab.sources.scratch import materialize

# Elasticity estimates from a few dozen months are noisy, so shrink them towards a square-root response.
PRIOR_ELASTICITY = 0.5
PRIOR_VARIANCE = 0.2**2
ELASTICITY_RANGE = (0.05, 0.95)
# The share of a channel's customers assumed to be incremental when no test result is available.
DEFAULT_INCREMENTAL_SHARE = 0.6
INCREMENTAL_SHARE_VARIANCE = 0.25**2

_ALLOCATION_SCHEMA = build_schema(
    month_start=DATE, channel_id=LONG, recommended_spend=DOUBLE
)


def estimate_lifetime_margins(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each channel's lifetime margin per new customer, summed over all observed cohort ages.

    Ages that a channel has not yet reached are imputed with the median of the other channels.
    """
    rates = margin_rates(materialize(cohort_triangle(customers, orders, as_of)))
    return rates.groupBy("channel_id").agg(F.sum("rate").alias("lifetime_margin"))


def estimate_seasonal_demand(channel_months: DataFrame) -> DataFrame:
    """Estimate demand by ``month_number`` relative to the average month, using channels that never had spend."""
    max_spend = F.max("spend").over(Window.partitionBy("channel_id"))
    organic = channel_months.withColumn("most_spend", max_spend).where(
        "most_spend <= 0"
    )
    avg_customers = organic.agg(F.avg("customers")).scalar()
    by_month = (
        organic.groupBy("month_number")
        .agg(F.avg("customers").alias("customers"))
        .where("customers > 0")
    )
    return by_month.select(
        "month_number", safe_divide("customers", avg_customers).alias("demand")
    )


def fit_acquisition_curves(channel_months: DataFrame, demand: DataFrame) -> DataFrame:
    """Fit the seasonally adjusted ``elasticity`` and ``scale`` of each channel with historical spend."""
    adjusted = (
        channel_months.where("spend > 0")
        .join(demand, "month_number", "left")
        .withColumn("customers", F.expr("customers / coalesce(demand, 1)"))
    )
    data_weight = PRIOR_VARIANCE / (PRIOR_VARIANCE + F.col("elasticity_variance"))
    posterior_mean = PRIOR_ELASTICITY + coalesce_zero(
        data_weight * (F.col("elasticity") - PRIOR_ELASTICITY)
    )
    lower, upper = ELASTICITY_RANGE
    return (
        adjusted.join(fit_elasticities(adjusted), "channel_id", "left")
        .withColumn(
            "elasticity",
            F.least(F.greatest(posterior_mean, F.lit(lower)), F.lit(upper)),
        )
        .groupBy("channel_id", "elasticity")
        .agg(
            safe_divide(F.sum("customers"), F.sum(F.pow("spend", "elasticity"))).alias(
                "scale"
            )
        )
    )


def _estimate_mail_incrementality(
    assignments: DataFrame, orders: DataFrame
) -> tuple[float, float]:
    """Return direct mail's incremental share of new customers and incremental margin from existing customers."""
    pieces = (
        calibration.count_pieces_mailed(assignments)
        .groupBy("audience_type")
        .agg(F.sum("pieces").alias("pieces"))
    )
    audience = F.col("audience_type")
    incremental_share, retention_margin = (
        calibration.estimate_effect_per_piece(assignments, orders)
        .join(pieces, "audience_type")
        .agg(
            F.max(F.when(audience == PROSPECT, F.col("caused_share"))),
            F.max(
                F.when(
                    audience == BUYER_FILE, F.col("margin_per_piece") * F.col("pieces")
                )
            ),
        )
        .first()
    )
    return 1.0 if incremental_share is None else max(incremental_share, 0.0), max(
        retention_margin or 0.0, 0.0
    )


def estimate_incremental_shares(
    incrementality: DataFrame, prior_share: float
) -> DataFrame:
    """Shrink each tested channel's ``caused_share`` towards ``prior_share``; noisier estimates shrink more."""
    data_weight = INCREMENTAL_SHARE_VARIANCE / (
        INCREMENTAL_SHARE_VARIANCE + safe_divide("standard_error", "exposed_won") ** 2
    )
    posterior_mean = prior_share + coalesce_zero(
        data_weight * (F.col("caused_share") - prior_share)
    )
    return incrementality.select(
        "channel_id", F.greatest(posterior_mean, F.lit(0.0)).alias("caused_share")
    )


def allocate_budget(
    planned: np.ndarray,
    margin_scale: np.ndarray,
    elasticity: np.ndarray,
    max_shift: float,
) -> np.ndarray:
    """Allocate the planned total, in whole cents, to maximise the sum of ``margin_scale * spend ** elasticity``.

    Each entry changes by at most the fraction ``max_shift``. The common marginal return is found by bisection.
    """
    lower = planned * (1 - max_shift)
    upper = planned * (1 + max_shift)
    over_budget, under_budget = upper, lower
    low, high = -50.0, 50.0
    for _ in range(100):
        log_return = (low + high) / 2
        with np.errstate(divide="ignore", over="ignore"):
            spend = np.clip(
                np.exp(
                    (np.log(margin_scale * elasticity) - log_return) / (1 - elasticity)
                ),
                lower,
                upper,
            )
        if spend.sum() > planned.sum():
            low, over_budget = log_return, spend
        else:
            high, under_budget = log_return, spend
    gap = (over_budget - under_budget).sum()
    spend = under_budget + (over_budget - under_budget) * (
        (planned.sum() - under_budget.sum()) / gap if gap else 0
    )
    return np.diff(np.round(np.cumsum(spend) * 100), prepend=0) / 100


def budget_reallocation(
    customers: DataFrame,
    orders: DataFrame,
    assignments: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
    budgets: DataFrame,
    incrementality: DataFrame | None,
    as_of: date,
    max_shift: float = 0.5,
    default_incremental_share: float = DEFAULT_INCREMENTAL_SHARE,
) -> DataFrame:
    """Return planned and recommended spend per funded channel and month for the year after ``as_of``.

    Customer value is lifetime margin multiplied by the channel's incremental share. For direct mail,
    holdout tests provide that share and also credit the channel with incremental margin from existing
    customers. Other channels use their ``incrementality`` results, falling back to ``default_incremental_share``
    if untested. Budget changes are capped at ``max_shift`` because the curves do not extrapolate reliably far from
    historical spend.
    """
    if not 0 <= max_shift <= 1:
        raise ValueError(f"max_shift is a fraction from 0 to 1, not {max_shift}")
    spark = orders.sparkSession
    past_months = months.where(F.col("month_end") <= as_of)
    tasks = [
        lambda: materialize(
            spend_and_customers(customers, past_months, channels, monthly_spend)
        ),
        lambda: materialize(estimate_lifetime_margins(customers, orders, as_of)),
        lambda: _estimate_mail_incrementality(
            assignments.where(F.col("drop_date") <= as_of), orders
        ),
    ]
    channel_months, margins, (mail_incremental_share, retention_margin) = (
        run_concurrently(spark, tasks)
    )

    if incrementality is not None:
        margins = margins.join(
            materialize(
                estimate_incremental_shares(incrementality, default_incremental_share)
            ),
            "channel_id",
            "left",
        )
    measured_share = F.lit(None) if incrementality is None else F.col("caused_share")
    incremental_share = F.coalesce(measured_share, F.lit(default_incremental_share))
    is_mail = F.col("channel_code") == DIRECT_MAIL
    margin = coalesce_zero("lifetime_margin")
    retention_credit = coalesce_zero(
        safe_divide(
            F.lit(retention_margin),
            channel_months.where(is_mail).agg(F.sum("customers")).scalar(),
        )
    )
    customer_value = F.when(
        is_mail, margin * mail_incremental_share + retention_credit
    ).otherwise(margin * incremental_share)
    demand = estimate_seasonal_demand(channel_months)
    next_year = month_dimension(
        spark, date(as_of.year + 1, 1, 1), date(as_of.year + 1, 12, 31)
    )
    candidates = materialize(
        spend_plan(next_year, channels, budgets)
        .where("planned_spend > 0")
        .join(fit_acquisition_curves(channel_months, demand), "channel_id", "left")
        .join(margins, "channel_id", "left")
        .join(demand, "month_number", "left")
        .fillna({"elasticity": PRIOR_ELASTICITY, "scale": 0.0, "demand": 1.0})
        .withColumns(
            {
                "planned_spend": F.col("planned_spend").cast("double"),
                "margin_per_customer": customer_value,
            }
        )
        .withColumn(
            "worth", F.expr("greatest(margin_per_customer, 0) * scale * demand")
        )
    )

    rows = sorted(
        collect_summary(
            candidates.select(
                "month_start", "channel_id", "planned_spend", "worth", "elasticity"
            )
        )
    )
    recommended = allocate_budget(
        *np.array([row[2:] for row in rows]).reshape(-1, 3).T, max_shift
    )
    allocation = create_local_df(
        spark,
        [(*row[:2], spend) for row, spend in zip(rows, recommended)],
        _ALLOCATION_SCHEMA,
    )
    return candidates.join(allocation, ["month_start", "channel_id"]).selectExpr(
        "month_start",
        "channel_id",
        "channel_code",
        "planned_spend",
        "recommended_spend",
        "round(elasticity, 6) AS elasticity",
        "round(margin_per_customer, 2) AS incremental_margin_per_customer",
        "round(worth * pow(planned_spend, elasticity), 2) AS planned_margin",
        "round(worth * pow(recommended_spend, elasticity), 2) AS recommended_margin",
        "round(try_divide(worth * elasticity, pow(recommended_spend, 1 - elasticity)), 4) AS marginal_return",
    )
