"""Mailing audience eligibility, sampling and holdout assignment."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.draws import seeded_uniform
from cohortlab.functions.money import total
from cohortlab.operators import facts
from cohortlab.relational.grids import cross_join_dates
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.partitions import sort_merge_join, estimate_partition_count
from cohortlab.relational.sequences import top_n_per_group
from cohortlab.settings import (
    BUYER_FILE,
    MAILED_SHARE,
    MIN_TENURE_DAYS,
    PROSPECT,
    SAMPLE_SIZE,
    SEED,
)
from cohortlab.sources.schemas import ASSIGNMENTS_SCHEMA
from cohortlab.sources.scratch import materialize


def tenure_days() -> Column:
    return F.datediff("drop_date", "first_order_date")


def is_eligible(min_tenure_days: int = MIN_TENURE_DAYS) -> Column:
    """Return whether a candidate is eligible for a drop's audience; null for audience types without a rule.

    Buyer-file candidates need tenure above ``min_tenure_days``. Prospects must have no order before the drop date.
    """
    tenure = tenure_days()
    audience_type = F.col("audience_type")
    exceeds_min_tenure = tenure.isNotNull() & (tenure > min_tenure_days)
    is_prospect = tenure.isNull() | (tenure <= 0)
    return F.when(audience_type == BUYER_FILE, exceeds_min_tenure).when(
        audience_type == PROSPECT, is_prospect
    )


def _join_eligible_drops(
    candidates: DataFrame, drops: DataFrame, min_tenure_days: int
) -> DataFrame:
    """Join rows with ``audience_type`` and ``first_order_date`` columns to the drops they are eligible for."""
    eligible = cross_join_dates(candidates, drops, "drop_date").where(
        is_eligible(min_tenure_days)
    )
    return eligible.join(broadcast_if_small(drops), ["drop_date", "audience_type"])


def buyer_file(customers: DataFrame) -> DataFrame:
    """Return deduplicated customers as candidates for buyer-file drops."""
    return facts.first_order_dates(customers).withColumn(
        "audience_type", F.lit(BUYER_FILE)
    )


def build_prospect_file(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return deduplicated rented-list contacts, with the first order date for those who became customers."""
    contact_ids = contacts.select("customer_id").distinct()
    num_partitions = estimate_partition_count(contacts, customers)
    prospects = sort_merge_join(
        contact_ids,
        facts.first_order_dates(customers),
        ["customer_id"],
        "left",
        num_partitions,
    )
    return prospects.withColumn("audience_type", F.lit(PROSPECT))


def get_mail_candidates(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the union of buyer-file and prospect candidates."""
    return buyer_file(customers).unionByName(build_prospect_file(contacts, customers))


def audience(
    candidates: DataFrame, drops: DataFrame, min_tenure_days: int = MIN_TENURE_DAYS
) -> DataFrame:
    """Return one row per drop and eligible candidate from a buyer file, a prospect file or both."""
    return _join_eligible_drops(candidates, drops, min_tenure_days).select(
        "drop_id",
        "drop_date",
        "audience_type",
        "customer_id",
        tenure_days().alias("tenure_days"),
    )


def compute_audience_sizes(
    candidates: DataFrame, drops: DataFrame, min_tenure_days: int = MIN_TENURE_DAYS
) -> DataFrame:
    """Compute the size of each non-empty audience from candidate counts pre-aggregated by first order date."""
    candidate_counts = candidates.groupBy("audience_type", "first_order_date").count()
    eligible = _join_eligible_drops(candidate_counts, drops, min_tenure_days)
    return eligible.groupBy("drop_id").agg(F.sum("count").alias("pool_size"))


def sample_audience(
    pool: DataFrame,
    pool_sizes: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    headroom: float = 8.0,
) -> DataFrame:
    """Sample ``size`` candidates per drop without replacement, or all if there are fewer, and add ``sample_no``.

    Selects the rows with the lowest seeded random keys. To limit sorting, rows are prefiltered by a key threshold
    derived from each drop's ``pool_size`` in ``pool_sizes``, oversampling by ``headroom`` standard deviations.
    If too few rows pass the filter, falls back to ranking the full pool. The sample does not depend on the path taken.
    """
    random_key = seeded_uniform("sample", seed, "drop_id", "customer_id")
    candidates = pool.join(broadcast_if_small(pool_sizes), "drop_id").withColumn(
        "ticket", random_key
    )

    def select_sample(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, "drop_id", ["ticket", "customer_id"], size, "sample_no"
        ).drop("ticket")

    prefiltered = candidates.where(
        F.col("ticket") * F.col("pool_size") < size + headroom * sqrt(size)
    )
    sample = materialize(select_sample(prefiltered))
    expected_count = pool_sizes.agg(total(F.least("pool_size", F.lit(size)))).scalar()
    is_complete = (
        sample.agg(F.count("*").alias("drawn"))
        .select(F.col("drawn") == expected_count)
        .first()[0]
    )
    return sample if is_complete else select_sample(candidates)


def assign_holdout(
    members: DataFrame, mailed_share: float = MAILED_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each member to the mailed or holdout arm, deterministically by seed, drop id and customer id."""
    if not 0 <= mailed_share <= 1:
        raise ValueError(f"mailed_share is a fraction from 0 to 1, not {mailed_share}")
    is_mailed = seeded_uniform("arm", seed, "drop_id", "customer_id") < mailed_share
    return members.withColumn("is_mailed", is_mailed.cast("int")).select(
        ASSIGNMENTS_SCHEMA.names
    )
