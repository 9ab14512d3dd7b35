"""Exact rankings over all buyers, computed without sorting them in a single partition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.operators import facts
from cohortlab.relational.lookups import collect_summary
from cohortlab.relational.sequences import with_row_number
from cohortlab.sources.scratch import materialize

RFM_LEVELS = 5
PERCENTILES = 100
# Relative width of a log-scale band, which keeps both the number of bands and the values per band small.
BAND_WIDTH = 0.004


def _compute_score_thresholds(
    buyers: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """Return the minimum qualifying value (``merit``) for each measure and score.

    A score is 1 + floor(levels * lower-ranked buyers / all buyers). It is computed on a histogram of each
    measure, with one row per distinct value. The lower-ranked buyers are those in
    lower bands plus those with lower values in the same band.
    """
    band = F.floor(F.signum("merit") * F.log1p(F.abs("merit")) / BAND_WIDTH)
    histogram = (
        buyers.unpivot(
            [],
            [column.alias(name) for name, column in measures.items()],
            "measure",
            "merit",
        )
        .groupBy("measure", "merit")
        .count()
        .withColumn("band", band)
    )
    count = F.col("count")
    measure_window = Window.partitionBy("measure")
    bands = (
        histogram.groupBy("measure", "band")
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "in_lower_bands", F.sum(count).over(measure_window.orderBy("band")) - count
        )
        .withColumn("buyers", F.sum(count).over(measure_window))
        .drop("count")
    )
    lower_in_band = (
        F.sum(count).over(Window.partitionBy("measure", "band").orderBy("merit"))
        - count
    )
    return (
        histogram.withColumn("lower_in_band", lower_in_band)
        .join(bands, ["measure", "band"])
        .groupBy(
            "measure",
            F.expr(
                f"1 + {RFM_LEVELS} * (in_lower_bands + lower_in_band) div buyers AS score"
            ),
        )
        .agg(F.min("merit").alias("merit"))
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue. Ties get the same score."""
    buyers = materialize(facts.buyer_rfm(orders, as_of))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchases"),
        "m_score": F.col("revenue"),
    }
    scores = dict.fromkeys(measures, F.lit(1))
    for measure, score, threshold in sorted(
        collect_summary(_compute_score_thresholds(buyers, measures))
    ):
        scores[measure] = F.when(measures[measure] >= threshold, score).otherwise(
            scores[measure]
        )
    return buyers.withColumns(scores).withColumn(
        "rfm_cell", F.format_string("%d%d%d", *scores)
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Group buyers into percentiles by descending revenue, with totals and cumulative revenue share."""
    buyers = facts.buyer_totals(orders).select("customer_id", "revenue", "margin")
    percentile_totals = (
        with_row_number(buyers, [F.desc("revenue"), "customer_id"])
        .withColumn(
            "percentile_no",
            F.expr(f"int(({PERCENTILES} * position + length - 1) div length)"),
        )
        .groupBy("percentile_no")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
            F.min("revenue").alias("lowest_revenue"),
        )
    )
    # An unpartitioned window is safe here because there are at most 100 rows.
    cumulative_window = Window.orderBy("percentile_no")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("revenue").over(cumulative_window), F.sum("revenue").over(total_window)
    )
    return percentile_totals.withColumn("cumulative_revenue_share", share)
