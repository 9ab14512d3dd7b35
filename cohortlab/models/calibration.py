"""Direct mail holdout test results used to calibrate the spend models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.operators.mail.inference import compute_incremental_totals
from cohortlab.operators.mail.windows import MAILED


def count_pieces_mailed(assignments: DataFrame) -> DataFrame:
    """Count catalogs mailed per drop date and audience type, including drops without a holdout."""
    mailed = assignments.where(F.col("is_mailed") == MAILED).distinct()
    return mailed.groupBy("drop_date", "audience_type").agg(
        F.count("*").alias("pieces")
    )


def estimate_effect_per_piece(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate incremental revenue and margin per catalog, pooled across each audience type's tests.

    Inverse-variance weighting limits the influence of tests with outliers such as wholesale accounts.
    ``caused_share`` is the fraction of the mailed arm's converters that are incremental.
    """
    mailed = F.col("mailed").cast("double")
    precision = safe_divide(mailed * mailed, "incremental_revenue_variance")

    def pool_per_piece(measure: str) -> Column:
        return safe_divide(F.sum(precision * F.col(measure) / mailed), F.sum(precision))

    return (
        compute_incremental_totals(assignments, orders)
        .groupBy("audience_type")
        .agg(
            F.count("*").alias("tests"),
            pool_per_piece("incremental_revenue").alias("revenue_per_piece"),
            F.sqrt(safe_divide(F.lit(1), F.sum(precision))).alias(
                "revenue_per_piece_se"
            ),
            pool_per_piece("incremental_margin").alias("margin_per_piece"),
            safe_divide(
                F.sum("incremental_converters"), F.sum("mailed_converters")
            ).alias("caused_share"),
        )
    )
