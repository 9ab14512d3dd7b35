"""Mail selection: candidates whose expected incremental margin exceeds the catalog cost, at most one per household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero, safe_divide
from cohortlab.models import uplift
from cohortlab.operators import facts
from cohortlab.operators.mail import audiences
from cohortlab.operators.mail.households import prospect_households
from cohortlab.operators.mail.windows import compute_member_outcomes, members
from cohortlab.relational.lookups import broadcast_if_small, union_by_name
from cohortlab.relational.partitions import (
    sort_merge_join,
    materialize_in_tasks,
    estimate_partition_count,
)
from cohortlab.relational.skew import aggregate_by_key
from cohortlab.session import run_concurrently
from cohortlab.settings import BUYER_FILE, PROSPECT, RESPONSE_DAYS
from cohortlab.sources.scratch import materialize

FEATURES = {BUYER_FILE: uplift.FEATURES, PROSPECT: ["list_name", "history"]}
# Weight of the prior, in purchases, when shrinking a customer's margin per purchase towards the median.
PRIOR_PURCHASES = 3


def _predict_candidate_uplift(
    candidates: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    contacts: DataFrame,
    window_days: int,
    num_partitions: int | None,
) -> DataFrame:
    """Predict each candidate's ``uplift``, training on past holdout tests of the same audience type."""
    list_names = contacts.groupBy("customer_id").agg(
        F.min("list_name").alias("list_name")
    )
    features_df = uplift.with_history_features(
        union_by_name([members(assignments), candidates]),
        orders,
        customers,
        window_days,
        num_partitions,
    )
    features_df = materialize(
        sort_merge_join(
            features_df, list_names, ["customer_id"], "left", num_partitions
        ).fillna({"list_name": ""})
    )

    def score_audience(audience_type: str) -> DataFrame:
        audience = features_df.where(F.col("audience_type") == audience_type)
        return uplift.predict_uplift(
            audience, audience.where(F.isnull("is_mailed")), FEATURES[audience_type]
        )

    return union_by_name(map(score_audience, FEATURES)).select(
        "drop_id", "audience_type", "customer_id", "uplift"
    )


def _with_expected_margin(
    candidates: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    window_days: int,
    num_partitions: int | None,
) -> DataFrame:
    """Add the median margin of the audience's past converters, scaled by the candidate's relative margin per purchase.

    Medians prevent wholesale accounts from inflating every estimate.
    """
    converters = compute_member_outcomes(assignments, orders, window_days).where(
        "converted = 1"
    )
    audience_medians = converters.groupBy("audience_type").agg(
        F.median("margin").alias("usual_response")
    )
    buyers = materialize(
        facts.buyer_totals(orders).select("customer_id", "purchases", "margin")
    )
    # Rounding to cents limits the number of distinct values the median aggregate holds in memory.
    prior_margin = F.lit(
        buyers.agg(
            coalesce_zero(F.median(F.round(safe_divide("margin", "purchases"), 2)))
        ).first()[0]
    )
    smoothed_margin = (coalesce_zero("margin") + PRIOR_PURCHASES * prior_margin) / (
        coalesce_zero("purchases") + PRIOR_PURCHASES
    )
    expected_margin = F.greatest(
        smoothed_margin
        * F.coalesce(safe_divide("usual_response", prior_margin), F.lit(1.0)),
        F.lit(0.0),
    )
    joined = sort_merge_join(
        candidates, buyers, ["customer_id"], "left", num_partitions
    )
    joined = joined.join(
        broadcast_if_small(materialize_in_tasks(audience_medians, num_partitions)),
        "audience_type",
        "left",
    )
    return joined.select(*candidates.columns, expected_margin.alias("expected_margin"))


def choose_one_per_household(candidates: DataFrame) -> DataFrame:
    """Set ``is_selected`` for the highest positive ``expected_profit`` per drop and household, breaking ties by lowest id."""
    sort_key = F.struct(-F.col("expected_profit"), "customer_id")

    def select_most_profitable(df: DataFrame) -> DataFrame:
        by_household = df.where("expected_profit > 0").groupBy(
            "drop_id", "household_id"
        )
        return by_household.agg(
            F.min(sort_key)["customer_id"].alias("customer_id"),
            F.lit(True).alias("is_selected"),
        )

    num_partitions = estimate_partition_count(candidates)
    selected = aggregate_by_key(
        candidates, "household_id", select_most_profitable, num_partitions
    ).drop("household_id")
    return sort_merge_join(
        candidates, selected, ["drop_id", "customer_id"], "left", num_partitions
    ).fillna({"is_selected": False})


def mail_selection(
    drops: DataFrame,
    costs: DataFrame,
    assignments: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    contacts: DataFrame,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Return the candidates for every drop without assignments, with their expected profit and selection flag.

    Expected profit is uplift times expected margin, minus catalog cost. No one is selected for a drop without costs.
    """
    planned_drops = materialize(
        drops.join(assignments.select("drop_id").distinct(), "drop_id", "left_anti")
    )
    audience = audiences.audience(
        audiences.get_mail_candidates(customers, contacts), planned_drops
    )
    candidates = materialize(audience.drop("tenure_days"))
    num_partitions = estimate_partition_count(
        candidates, assignments, orders, customers, contacts
    )
    steps = [
        lambda: _predict_candidate_uplift(
            candidates,
            assignments,
            orders,
            customers,
            contacts,
            window_days,
            num_partitions,
        ),
        lambda: prospect_households(contacts),
    ]
    uplift_scores, households = run_concurrently(orders.sparkSession, steps)
    catalog_cost = (F.col("print_cost") + F.col("postage_cost")).cast("double")
    with_margin = _with_expected_margin(
        uplift_scores, assignments, orders, window_days, num_partitions
    )
    scored_candidates = (
        sort_merge_join(
            with_margin, households, ["customer_id"], "left", num_partitions
        )
        .join(broadcast_if_small(costs), "drop_id", "left")
        .select(
            "drop_id",
            "customer_id",
            F.coalesce("household_id", "customer_id").alias("household_id"),
            "uplift",
            "expected_margin",
            catalog_cost.alias("catalog_cost"),
            (F.col("uplift") * F.col("expected_margin") - catalog_cost).alias(
                "expected_profit"
            ),
        )
    )
    return choose_one_per_household(materialize(scored_candidates))
