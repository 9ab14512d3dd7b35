"""Incremental customer acquisition per channel, estimated from holdout tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.operators import facts
from cohortlab.relational.lookups import broadcast_if_small, union_by_name
from cohortlab.settings import DIRECT_MAIL, PROSPECT, RESPONSE_DAYS

_TEST_KEY = ["channel_id", "test_id", "drop_id", "start_date", "end_date"]


def channel_incrementality(
    tests: DataFrame,
    test_assignments: DataFrame,
    mail_assignments: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    window_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Estimate each channel's incremental customers over the holdout rate, and their share of exposed conversions.

    A member converts if their first-ever purchase, on any channel, falls within the test period. Prospect mailings
    serve as the direct mail tests. Tests missing an arm are excluded, and a member of both arms counts in both.
    """
    prospects = mail_assignments.where(F.col("audience_type") == PROSPECT).select(
        facts.lookup_channel_id(channels, DIRECT_MAIL).scalar().alias("channel_id"),
        "drop_id",
        F.col("drop_date").alias("start_date"),
        F.date_add("drop_date", window_days).alias("end_date"),
        "customer_id",
        F.col("is_mailed").alias("is_exposed"),
    )
    assignments = union_by_name(
        [test_assignments.join(broadcast_if_small(tests), "test_id"), prospects]
    )
    members = assignments.where(
        F.isnotnull("channel_id") & F.col("is_exposed").isin(0, 1)
    ).distinct()
    first_purchases = (
        facts.filter_purchases(orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("won_on"))
    )

    is_exposed = F.col("is_exposed") == 1
    is_converted = F.col("won_on").between(F.col("start_date"), F.col("end_date"))
    arm_counts = (
        members.join(first_purchases, "customer_id", "left")
        .groupBy(*_TEST_KEY)
        .agg(
            F.count_if(is_exposed).alias("exposed"),
            F.count_if(~is_exposed).alias("holdout"),
            F.count_if(is_exposed & is_converted).alias("exposed_won"),
            F.count_if(~is_exposed & is_converted).alias("holdout_won"),
        )
        .where("exposed > 0 AND holdout > 0")
    )
    exposed = F.col("exposed")
    exposed_rate = safe_divide("exposed_won", "exposed")
    holdout_rate = safe_divide("holdout_won", "holdout")
    variance = exposed_rate * (1 - exposed_rate) / exposed + holdout_rate * (
        1 - holdout_rate
    ) / F.col("holdout")
    incremental_customers = F.sum(exposed * (exposed_rate - holdout_rate))
    return arm_counts.groupBy("channel_id").agg(
        F.count("*").alias("tests"),
        *(F.sum(name).alias(name) for name in ("exposed", "holdout", "exposed_won")),
        incremental_customers.alias("incremental_customers"),
        F.sqrt(F.sum(F.pow(exposed, 2) * variance)).alias("standard_error"),
        safe_divide(incremental_customers, F.sum("exposed_won")).alias("caused_share"),
    )
