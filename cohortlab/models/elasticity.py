"""Spend elasticity of customer acquisition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide, fill_nulls_with_zero
from cohortlab.operators import facts
from cohortlab.relational.grids import build_month_channel_grid


def spend_and_customers(
    customers: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
) -> DataFrame:
    """Return booked ``spend`` and the count of distinct new ``customers`` for every month and channel."""
    join_keys = ["month_id", "channel_id"]
    acquisitions = (
        facts.count_rows_by_customer_cohort(customers)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("customers"))
    )
    grid = build_month_channel_grid(months, channels)
    channel_months = grid.join(acquisitions, join_keys, "left").join(
        facts.booked_spend(monthly_spend), join_keys, "left"
    )
    return fill_nulls_with_zero(channel_months, "spend", "customers")


def fit_elasticities(channel_months: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(customers) on ln(spend) per channel, using months where both are positive.

    A channel needs at least three such months with some variation in spend.
    """
    x, y = F.log("spend"), F.log("customers")
    customers_vary = F.min("customers") < F.max("customers")
    slope = F.when(customers_vary, F.regr_slope(y, x)).otherwise(0.0)
    residual_sum_squares = F.regr_syy(y, x) - slope * F.regr_sxy(y, x)
    return (
        channel_months.where("spend > 0 AND customers > 0")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("months_used"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            slope.alias("elasticity"),
            safe_divide(
                residual_sum_squares, (F.count("*") - 2) * F.regr_sxx(y, x)
            ).alias("elasticity_variance"),
            F.when(customers_vary, F.regr_r2(y, x)).alias("r_squared"),
            safe_divide(F.sum("spend"), F.sum("customers")).alias("average_cac"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .where("months_used >= 3 AND spend_varies")
        .drop("spend_varies")
    )


def spend_elasticity(
    customers: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
) -> DataFrame:
    """Estimate each paid channel's elasticity and the implied marginal customer acquisition cost (CAC).

    The fit does not control for seasonality, a confounder that affects both spend and demand.
    """
    fits = fit_elasticities(
        spend_and_customers(customers, months, channels, monthly_spend)
    )
    marginal_cac = F.when(
        F.col("elasticity") > 0, safe_divide("average_cac", "elasticity")
    )
    return fits.drop("elasticity_variance").withColumn("marginal_cac", marginal_cac)
