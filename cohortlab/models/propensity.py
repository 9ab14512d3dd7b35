"""Repeat purchase propensity for new buyers, using only features known on their first purchase date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import sum_amounts
from cohortlab.functions.orders import revenue
from cohortlab.functions.text import normalize_key
from cohortlab.models.classifier import ProbabilityModel
from cohortlab.operators import facts
from cohortlab.sources.scratch import materialize


def label_first_purchases(orders: DataFrame, horizon_days: int) -> DataFrame:
    """Return each buyer's first purchase day, labelled by whether another followed within ``horizon_days``."""
    purchase_days = (
        facts.purchases(orders)
        .groupBy("customer_id", F.col("order_date").alias("first_purchase_date"))
        .agg(
            sum_amounts(revenue()).alias("first_day_revenue"),
            F.count("*").alias("first_day_purchases"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_purchase_date")
    days_to_next = F.datediff(
        F.lead("first_purchase_date").over(customer_window), "first_purchase_date"
    )
    rebought = F.when(days_to_next <= horizon_days, 1).otherwise(0)
    ranked = purchase_days.withColumns(
        {"day_no": F.row_number().over(customer_window), "rebought": rebought}
    )
    return ranked.where("day_no = 1").drop("day_no")


def _get_acquisition_sources(customers: DataFrame) -> DataFrame:
    """Return one channel/subtype label per customer, preferring a non-null channel and then the minimum label."""
    source = F.concat_ws(
        "/", "acquisition_channel_id", normalize_key("paid_social_subtype")
    ).alias("origin")
    preferred_source = F.min(F.struct(F.isnull("acquisition_channel_id"), source))
    return customers.groupBy("customer_id").agg(
        preferred_source["origin"].alias("origin")
    )


def rebuy_propensity(
    orders: DataFrame,
    customers: DataFrame,
    train_before: date,
    score_from: date,
    score_through: date,
    horizon_days: int = 180,
) -> DataFrame:
    """Return the repeat purchase probability and actual outcome for first-time buyers in the scoring period.

    The model is trained on buyers whose first purchase precedes ``train_before``. Features are limited to
    first-day basket size and acquisition channel, so later activity does not leak into them.
    """
    first_day_revenue = F.col("first_day_revenue")
    first_purchase_date = F.col("first_purchase_date")
    features = {
        "log_revenue": F.round(F.log1p(F.greatest(first_day_revenue, F.lit(0))), 2),
        "basket": F.when(first_day_revenue <= 0, "unpriced")
        .when(F.col("first_day_purchases") > 1, "several")
        .otherwise("one"),
        "origin": F.coalesce("origin", F.lit("no customer row")),
    }
    joined = label_first_purchases(orders, horizon_days).join(
        _get_acquisition_sources(customers), "customer_id", "left"
    )
    buyers = materialize(joined.withColumns(features))
    model = ProbabilityModel.fit(
        buyers.where(first_purchase_date < train_before), "rebought", list(features)
    )
    scored = model.predict(
        buyers.where(first_purchase_date.between(score_from, score_through)),
        "rebuy_score",
    )
    return scored.select(
        "customer_id", first_purchase_date, first_day_revenue, "rebought", "rebuy_score"
    )
