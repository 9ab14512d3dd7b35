"""Audience overlap between mail drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import ascending_sequence
from cohortlab.functions.money import safe_divide
from cohortlab.operators.mail.windows import MAILED
from cohortlab.relational.sequences import with_row_number

# Theta sketches with 2^15 entries: exact up to that many recipients, with a standard error of 0.6% above it.
LG_ENTRIES = 15


def audience_overlap(assignments: DataFrame) -> DataFrame:
    """Compute exact audience sizes and the estimated union and intersection for each pair of drops.

    Each drop is aggregated into one sketch before the join, which avoids a customer-level self-join.
    """
    audiences = (
        assignments.where(F.col("is_mailed") == MAILED)
        .select("drop_id", "customer_id")
        .distinct()
        .groupBy("drop_id")
        .agg(
            F.count("*").alias("audience"),
            F.theta_sketch_agg("customer_id", LG_ENTRIES).alias("sketch"),
        )
    )
    drops = with_row_number(audiences, ["drop_id"])
    drops_a = drops.selectExpr(
        "position", "drop_id AS drop_a", "audience AS audience_a", "sketch AS a"
    )
    drops_b = drops.selectExpr(
        "position", "drop_id AS drop_b", "audience AS audience_b", "sketch AS b"
    )
    preceding_positions = F.explode(ascending_sequence(F.lit(1), F.col("position") - 1))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        drops_b.withColumn("position", preceding_positions)
        .join(drops_a, "position")
        .select(
            "drop_a",
            "drop_b",
            "audience_a",
            "audience_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", LG_ENTRIES)).alias(
                "approx_reach"
            ),
            F.least(intersection_size, "audience_a", "audience_b").alias(
                "approx_overlap"
            ),
        )
        .withColumn("overlap_share", safe_divide("approx_overlap", "approx_reach"))
    )
