"""Convert monthly channel spend to daily exposure using adstock and saturation transforms."""

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide, fill_nulls_with_zero
from cohortlab.operators import facts
from cohortlab.relational.grids import cross_join_dates
from cohortlab.relational.lookups import union_by_name
from cohortlab.settings import DIRECT_MAIL, PAID_SOCIAL
from cohortlab.sources.schemas import DOUBLE, build_schema

CURVE_KEY = ["channel_id", "half_life_days", "saturation"]
# Parameter grid for the response curves: adstock half-lives in days, and half-saturation points as
# multiples of the channel's mean adstock.
HALF_LIVES = (2, 7, 14)
SATURATIONS = (1.0, 4.0, 16.0)


def allocate_daily_spend(
    days: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
    social_spend: DataFrame,
    pieces: DataFrame,
) -> DataFrame:
    """Allocate each channel's booked spend to the days on which the media was delivered.

    Paid social is weighted within each month by the platform's daily report. Direct mail is weighted within each
    year by catalogs sent per drop date. Other spend is spread evenly over its month. Net credits count as 0.
    """
    activity = union_by_name(
        [
            social_spend.select(
                F.lit(PAID_SOCIAL), "spend_date", F.greatest("spend", F.lit(0))
            ).toDF("channel_code", "day", "weight"),
            pieces.select(F.lit(DIRECT_MAIL), "drop_date", "pieces").toDF(
                "channel_code", "day", "weight"
            ),
        ]
    )
    weights = activity.groupBy("channel_code", "day").agg(
        F.sum("weight").alias("weight")
    )
    grid = (
        cross_join_dates(channels, days, "day")
        .join(days, "day")
        .join(facts.booked_spend(monthly_spend), ["month_id", "channel_id"], "left")
        .join(weights, ["channel_code", "day"], "left")
    )
    uniform_spend = safe_divide(
        F.greatest("spend", F.lit(0)), F.dayofmonth(F.last_day("day"))
    )
    period_start = F.when(
        F.col("channel_code") == DIRECT_MAIL, F.trunc("day", "year")
    ).otherwise(F.col("month_start"))
    period_window = Window.partitionBy("channel_id", period_start)
    weighted_spend = F.sum(uniform_spend).over(period_window) * safe_divide(
        "weight", F.sum("weight").over(period_window)
    )
    return fill_nulls_with_zero(grid, "weight").select(
        "channel_id",
        "channel_code",
        "month_start",
        "day",
        F.coalesce(weighted_spend, uniform_spend).alias("spend"),
    )


def build_response_curves(spend: DataFrame) -> DataFrame:
    """Compute each paid channel's daily ``exposure`` for every combination of half-life and saturation.

    Geometric adstock is applied first, then saturation. Each curve is scaled to sum to the channel's
    spend, so its regression coefficient is the channel's revenue per unit of spend.
    """

    def apply_adstock(pdf: pd.DataFrame) -> pd.DataFrame:
        """Add one channel's geometric adstock as ``pressure``. Group size is bounded by the number of calendar days."""
        pdf = pdf.sort_values("day")
        day_gaps = np.diff([day.toordinal() for day in pdf.day], prepend=0)
        decay_spend_pairs = zip(0.5 ** (day_gaps / pdf.half_life_days), pdf.spend)
        adstock_values = accumulate(
            decay_spend_pairs, lambda acc, pair: acc * pair[0] + pair[1], initial=0.0
        )
        return pdf.assign(pressure=list(adstock_values)[1:])

    candidates = spend.select(
        "channel_id",
        "day",
        "spend",
        F.explode(F.lit(list(HALF_LIVES))).alias("half_life_days"),
    )
    adstock = candidates.groupBy("channel_id", "half_life_days").applyInPandas(
        apply_adstock, build_schema(candidates.schema, pressure=DOUBLE)
    )
    adstock_window = Window.partitionBy("channel_id", "half_life_days")
    curve_window = Window.partitionBy(*CURVE_KEY)
    return (
        adstock.withColumn(
            "level", safe_divide("pressure", F.avg("pressure").over(adstock_window))
        )
        .where(F.isnotnull("level"))
        .withColumn("saturation", F.explode(F.lit(list(SATURATIONS))))
        .withColumn("response", F.expr("level / (level + saturation)"))
        .withColumn(
            "exposure",
            F.col("response")
            * F.sum("spend").over(curve_window)
            / F.sum("response").over(curve_window),
        )
        .select(*CURVE_KEY, "day", "spend", "exposure")
    )
