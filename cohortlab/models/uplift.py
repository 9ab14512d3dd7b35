"""Uplift modelling: the incremental effect of mailing a catalog on purchase probability."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero
from cohortlab.models.classifier import ProbabilityModel
from cohortlab.operators import facts
from cohortlab.operators.mail.windows import HOLDOUT, MAILED, members
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.partitions import (
    repartition_by_key,
    sort_merge_join,
    estimate_partition_count,
)
from cohortlab.session import run_concurrently
from cohortlab.settings import BUYER_FILE, RESPONSE_DAYS
from cohortlab.sources.scratch import materialize

MEMBER_COLUMNS = ["drop_id", "drop_date", "customer_id", "is_mailed"]
FEATURES = ["channel", "history", "log_recency", "log_frequency", "log_tenure"]


def _coarse_log(value: Column) -> Column:
    return F.round(F.log1p(coalesce_zero(value)) * 4) / 4


def with_history_features(
    drop_members: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    window_days: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each drop member's conversion label and point-in-time features from strictly before the drop.

    Drops and purchase days are unioned and windowed by customer, to avoid joining each drop to a full history.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date(F.coalesce("drop_date", "order_date"))
    )
    history_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    response_window = customer_window.rangeBetween(0, window_days)
    prior_purchase_days = F.count("order_date").over(history_window)
    histories = (
        repartition_by_key(
            union_by_name([drop_members, facts.purchase_days(orders)]),
            ["customer_id"],
            num_partitions,
        )
        .select(
            *drop_members.columns,
            (F.count("order_date").over(response_window) > 0)
            .cast("int")
            .alias("converted"),
            F.least(prior_purchase_days, F.lit(2)).cast("string").alias("history"),
            _coarse_log(
                F.datediff("drop_date", F.max("order_date").over(history_window)) / 30
            ).alias("log_recency"),
            _coarse_log(
                F.datediff("drop_date", F.min("order_date").over(history_window)) / 30
            ).alias("log_tenure"),
            _coarse_log(prior_purchase_days).alias("log_frequency"),
        )
        .where(F.isnotnull("drop_id"))
    )
    return (
        sort_merge_join(
            histories,
            facts.cohort_members(customers),
            ["customer_id"],
            "left",
            num_partitions,
        )
        .withColumn(
            "channel", F.coalesce(F.col("channel_id").cast("string"), F.lit("unknown"))
        )
        .select(*drop_members.columns, "converted", *FEATURES)
    )


def predict_uplift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``uplift`` to ``scoring_df`` using a two-model approach (T-learner).

    One model is trained on the mailed arm and one on the holdout arm. The uplift is the
    difference between their predictions, or 0 if either arm has no training examples.
    """
    fit_jobs = [
        partial(
            ProbabilityModel.fit,
            training_df.where(F.col("is_mailed") == arm),
            "converted",
            features,
        )
        for arm in (MAILED, HOLDOUT)
    ]
    mailed_model, holdout_model = run_concurrently(training_df.sparkSession, fit_jobs)
    scored = holdout_model.predict(
        mailed_model.predict(scoring_df, "if_mailed"), "if_held_out"
    )
    has_both_arms = mailed_model.examples > 0 and holdout_model.examples > 0
    uplift = F.col("if_mailed") - F.col("if_held_out") if has_both_arms else F.lit(0.0)
    return scored.select(*scoring_df.columns, uplift.alias("uplift"))


def mail_uplift_scores(
    assignments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    score_from: date,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Predict uplift for buyer-file members of drops on or after ``score_from``, training on earlier drops."""
    buyers = members(assignments.where(F.col("audience_type") == BUYER_FILE)).select(
        MEMBER_COLUMNS
    )
    num_partitions = estimate_partition_count(assignments, orders, customers)
    histories = materialize(
        with_history_features(buyers, orders, customers, window_days, num_partitions)
    )
    training_df, scoring_df = (
        histories.where((F.col("drop_date") < score_from) == is_training)
        for is_training in (True, False)
    )
    return predict_uplift(training_df, scoring_df, FEATURES).select(
        *MEMBER_COLUMNS, "converted", "uplift"
    )
