"""Forecast next year's revenue per buyer."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import sum_amounts, safe_divide
from cohortlab.functions.orders import revenue
from cohortlab.operators import facts
from cohortlab.sources.scratch import materialize

# Buyer value decays with days since the last purchase; the model combines these two half-lives.
HALF_LIVES = (45, 90)
# Smoothing term added to buyer tenure so that a few early purchases do not inflate the purchase rate.
SETTLING_DAYS = 90


def _build_buyer_snapshots(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Build buyer snapshots at the cutoff and one year earlier, each labelled with the following year's revenue."""
    order_date = F.col("order_date")

    def shift_snapshot_date(years: int) -> Column:
        return F.add_months(F.lit(cutoff), 12 * (years - F.col("years_back")))

    def sum_revenue_if(condition: Column) -> Column:
        return sum_amounts(F.when(condition, revenue()).otherwise(0))

    is_past = order_date <= shift_snapshot_date(0)
    days_ago = F.when(is_past, F.datediff(shift_snapshot_date(0), order_date))
    return (
        purchases.withColumn("years_back", F.explode(F.lit([0, 1])))
        .groupBy("customer_id", "years_back")
        .agg(
            F.count_if(is_past).alias("past_purchases"),
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("age_days"),
            sum_revenue_if(is_past).alias("past_revenue"),
            sum_revenue_if(is_past & (order_date > shift_snapshot_date(-1))).alias(
                "prior_year_revenue"
            ),
            sum_revenue_if(~is_past & (order_date <= shift_snapshot_date(1))).alias(
                "actual_revenue"
            ),
        )
        .where(F.col("past_purchases") > 0)
    )


def _build_features() -> dict[str, Column]:
    """Build average order value and annualised repeat revenue features, both exponentially decayed by recency."""
    avg_order_value = F.greatest(
        safe_divide("past_revenue", "past_purchases"), F.lit(0.0)
    )
    run_rate = (
        avg_order_value
        * (F.col("past_purchases") - 1)
        * 365
        / (F.col("age_days") + SETTLING_DAYS)
    )
    return {
        f"{name}_{half_life}": value * F.pow(0.5, F.col("recency_days") / half_life)
        for name, value in (("basket", avg_order_value), ("run_rate", run_rate))
        for half_life in HALF_LIVES
    }


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return its prediction expression, or prior-year revenue if there is no usable training data."""
    avg_order_value = train_df.agg(
        safe_divide(F.sum(F.abs("past_revenue")), F.sum("past_purchases"))
    ).first()[0]
    if not avg_order_value:
        return F.col("prior_year_revenue").cast("double")
    features = _build_features()
    # Scale errors by buyer revenue so that wholesale accounts contribute without dominating the fit.
    weight = F.pow(1 + F.abs("past_revenue") / avg_order_value, -2)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LinearRegression(
        labelCol="actual_revenue",
        weightCol="weight",
        fitIntercept=False,
        solver="normal",
    )
    model = estimator.fit(
        assembler.transform(train_df.withColumns({**features, "weight": weight}))
    )
    return sum(
        round(float(coef), 6) * feature
        for coef, feature in zip(model.coefficients, features.values())
    )


def customer_value_forecast(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual revenue over the following year for each buyer known at the cutoff.

    The model is trained on snapshots from a year earlier, so orders after the cutoff do not leak into training.
    """
    snapshots = materialize(
        facts.aggregate_per_buyer(
            orders, lambda purchases: _build_buyer_snapshots(purchases, cutoff)
        )
    )
    forecast = F.greatest(_fit(snapshots.where("years_back = 1")), F.lit(0.0))
    return snapshots.where("years_back = 0").select(
        "customer_id",
        "past_purchases",
        "prior_year_revenue",
        "actual_revenue",
        forecast.alias("predicted_revenue"),
    )
