"""Margin projections that complete the cohort triangle, making cohorts and channels of different ages comparable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero, safe_divide
from cohortlab.operators.cohorts.value import cohort_triangle
from cohortlab.operators.facts import COHORT_KEY
from cohortlab.sources.scratch import materialize


def margin_rates(triangle: DataFrame) -> DataFrame:
    """Return each channel's margin per customer (``rate``) at every age that any cohort has reached.

    Rates use the channel's cohorts that have reached that age, falling back to the median of the other channels.
    """
    channel_rates = triangle.groupBy("channel_id", "age_months").agg(
        safe_divide(F.sum("margin"), F.sum("customers")).alias("rate")
    )
    pooled_rates = channel_rates.groupBy("age_months").agg(
        F.median("rate").alias("pooled_rate")
    )
    ages = F.explode(F.sequence(F.lit(0), triangle.agg(F.max("age_months")).scalar()))
    grid = triangle.select("channel_id").distinct().withColumn("age_months", ages)
    joined = grid.join(channel_rates, ["channel_id", "age_months"], "left").join(
        pooled_rates, "age_months"
    )
    return joined.select(
        "channel_id", "age_months", F.coalesce("rate", "pooled_rate").alias("rate")
    )


def cohort_margin_projection(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return each cohort's margin per customer, both to date and projected to the age of the oldest cohort."""
    triangle = materialize(cohort_triangle(customers, orders, as_of))
    observed = triangle.groupBy(*COHORT_KEY, "customers").agg(
        safe_divide(F.sum("margin"), "customers").alias("observed_margin"),
        F.max("age_months").alias("reached"),
    )
    future_margin = coalesce_zero(
        F.sum(F.when(F.col("age_months") > F.col("reached"), F.col("rate")))
    )
    cohorts = observed.join(margin_rates(triangle), "channel_id").groupBy(
        *COHORT_KEY, "customers", "observed_margin"
    )
    return cohorts.agg(
        (F.col("observed_margin") + future_margin).alias("projected_margin")
    )
