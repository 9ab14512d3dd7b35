"""Marketing mix model that decomposes daily revenue into baseline, seasonality and channel contributions.

Spend is collinear with seasonality, so a plain regression cannot separate their effects. Each channel's
return therefore has a prior. Direct mail uses the estimate and standard error from its holdout tests.
Other channels use a weakly informative prior with the same mean, so the data can override it.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_of
from cohortlab.functions.money import total
from cohortlab.functions.orders import is_sale
from cohortlab.models import calibration, exposure
from cohortlab.models.convergence import passes
from cohortlab.models.exposure import CURVE_KEY
from cohortlab.operators import facts
from cohortlab.relational.grids import build_daily_calendar
from cohortlab.relational.lookups import collect_summary, create_local_df, union_by_name
from cohortlab.session import run_concurrently
from cohortlab.settings import DIRECT_MAIL
from cohortlab.sources.schemas import DATE, DOUBLE, INT, LONG, build_schema
from cohortlab.sources.scratch import materialize

SEASON_HARMONICS = 6
# Ridge penalty on the trend and yearly harmonics, in days of zero-effect pseudo-observations. It only matters
# with less than a year of data, where trend and seasonality are not separately identifiable.
SEASON_PRIOR_DAYS = 7
# Without a usable holdout test, assume one unit of revenue per unit of spend.
DEFAULT_RETURN_ON_SPEND = 1.0

_EFFECTS_SCHEMA = build_schema(
    channel_id=LONG, half_life_days=INT, saturation=DOUBLE, return_on_spend=DOUBLE
)
_ORGANIC_REVENUE_SCHEMA = build_schema(
    month_start=DATE, baseline=DOUBLE, season=DOUBLE, unexplained=DOUBLE
)


class Prior(NamedTuple):
    """Normal prior on a channel's revenue per unit of spend."""

    mean: float
    deviation: float


def daily_revenue(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Return revenue for every calendar day from the first sale to the last, including anonymous sales."""
    sales = orders.where(is_sale() & F.isnotnull("order_date"))
    return (
        union_by_name(
            [
                facts.deduplicate_by_key(sales, "order_id"),
                build_daily_calendar(sales, "order_date"),
            ]
        )
        .groupBy(F.col("order_date").alias("day"))
        .agg(total("gross_revenue").alias("revenue"))
        .withColumn("month_start", month_of("day"))
        .join(months, "month_start")
        .select("day", "month_id", "month_start", "revenue")
    )


def _build_priors(
    spend: DataFrame, pieces: DataFrame, mail_effects: DataFrame
) -> dict[int, Prior]:
    """Build a return-on-spend prior for each channel with spend."""
    channel_spend = (
        spend.groupBy("channel_id", "channel_code")
        .agg(F.sum("spend").alias("spend"))
        .where("spend > 0")
    )
    pieces_in_period = pieces.join(
        spend.selectExpr("day AS drop_date"), "drop_date", "left_semi"
    )
    mail_revenue = (
        pieces_in_period.groupBy("audience_type")
        .agg(F.sum("pieces").alias("pieces"))
        .join(mail_effects, "audience_type")
        .selectExpr(
            "(sum(pieces * revenue_per_piece), sqrt(sum(pow(pieces * revenue_per_piece_se, 2))))"
        )
    )
    paid_channels = collect_summary(
        channel_spend.withColumn("mail_revenue", mail_revenue.scalar())
    )
    mail_priors = {
        channel_id: Prior(max(revenue, 0.0) / total_spend, std_error / total_spend)
        for channel_id, channel_code, total_spend, (revenue, std_error) in paid_channels
        if channel_code == DIRECT_MAIL and std_error
    }
    prior_mean = next(
        (prior.mean for prior in mail_priors.values()), DEFAULT_RETURN_ON_SPEND
    )
    return {
        row.channel_id: Prior(prior_mean, max(prior_mean, DEFAULT_RETURN_ON_SPEND))
        for row in paid_channels
    } | mail_priors


def _build_controls(series: list[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a quadratic trend for the baseline and Fourier terms for weekly and yearly seasonality.

    The third result is the combined design matrix, augmented with rows encoding the prior as zero observations.
    """
    day = np.array([row.day.toordinal() for row in series])
    years = (day - day.mean()) / 365.25
    weekly = [k / 7 for k in (1, 2, 3)]
    yearly = [k / 365.25 for k in range(1, SEASON_HARMONICS + 1)]
    angles = 2 * np.pi * np.outer(day, weekly + yearly)
    trend = np.vander(years, 3)
    fourier_terms = np.hstack([np.sin(angles), np.cos(angles)])
    fourier_terms -= fourier_terms.mean(axis=0)
    penalties = [SEASON_PRIOR_DAYS, SEASON_PRIOR_DAYS, 0] + 2 * (
        [0] * len(weekly) + [SEASON_PRIOR_DAYS] * len(yearly)
    )
    augmented_design = np.vstack(
        [np.hstack([trend, fourier_terms]), np.diag(np.sqrt(penalties))]
    )
    return trend, fourier_terms, augmented_design


def _estimate_noise_variance(residual: np.ndarray) -> float:
    """Estimate the residual variance, inflated to account for lag-1 autocorrelation between days."""
    sum_squares = max(residual @ residual, 1e-9)
    autocorrelation = np.clip(residual[1:] @ residual[:-1] / sum_squares, 0, 0.9)
    return sum_squares / len(residual) * (1 + autocorrelation) / (1 - autocorrelation)


def fit_returns(
    revenue: np.ndarray,
    controls: np.ndarray,
    curves: dict[int, np.ndarray],
    priors: dict[int, Prior],
) -> dict[int, tuple[int, float]]:
    """Return MAP estimates of each channel's curve, as a column index into ``curves``, and non-negative return.

    The controls are projected out, and the channels are then fitted by coordinate descent on the residuals.
    """
    n_days = len(revenue)
    controls_pinv = np.linalg.pinv(controls)

    def residualize(values: np.ndarray) -> np.ndarray:
        result = -controls @ (controls_pinv[:, :n_days] @ values)
        result[:n_days] += values
        return result

    residual, curves = residualize(revenue), {
        channel: residualize(candidates) for channel, candidates in curves.items()
    }
    fits = dict.fromkeys(sorted(curves), (0, 0.0))
    for _ in passes("The mix model"):
        prev_residual = residual
        noise_variance = _estimate_noise_variance(residual[:n_days])
        for channel, (curve_idx, slope) in fits.items():
            candidates, (prior_mean, prior_std) = curves[channel], priors[channel]
            residual = residual + slope * candidates[:, curve_idx]
            precision = (candidates**2).sum(axis=0) / noise_variance + prior_std**-2
            slopes = np.maximum(
                (residual @ candidates / noise_variance + prior_mean * prior_std**-2)
                / precision,
                0,
            )
            best_idx = int((precision * slopes**2).argmax())
            fits[channel] = best_idx, float(slopes[best_idx])
            residual = residual - slopes[best_idx] * candidates[:, best_idx]
        if np.allclose(
            residual, prev_residual, rtol=0, atol=1e-9 * max(np.abs(revenue).max(), 1)
        ):
            break
    return fits


def _decompose_revenue(
    days: DataFrame, curves: DataFrame, priors: dict[int, Prior]
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted channel effects and daily organic revenue split into baseline, seasonality and residual."""
    spark = days.sparkSession
    series = sorted(collect_summary(days))
    if not series:
        return create_local_df(spark, [], _EFFECTS_SCHEMA), create_local_df(
            spark, [], _ORGANIC_REVENUE_SCHEMA
        )
    daily_exposure = F.sort_array(F.collect_list(F.struct("day", "exposure")))[
        "exposure"
    ].alias("exposure")
    candidates: dict[int, list[Row]] = {}
    for curve in sorted(
        collect_summary(curves.groupBy(*CURVE_KEY).agg(daily_exposure))
    ):
        candidates.setdefault(curve.channel_id, []).append(curve)
    exposures = {
        channel: np.array([curve.exposure for curve in rows]).T
        for channel, rows in candidates.items()
    }

    revenue = np.array([float(row.revenue) for row in series])
    trend, fourier_terms, controls = _build_controls(series)
    fits = fit_returns(revenue, controls, exposures, priors)
    organic = revenue - sum(
        slope * exposures[channel][:, curve_idx]
        for channel, (curve_idx, slope) in fits.items()
    )
    trend_coefs, fourier_coefs = np.split(
        np.linalg.pinv(controls)[:, : len(series)] @ organic, [trend.shape[1]]
    )
    baseline = trend @ trend_coefs
    season = fourier_terms @ fourier_coefs

    effects = [
        (*candidates[channel][curve_idx][: len(CURVE_KEY)], slope)
        for channel, (curve_idx, slope) in fits.items()
    ]
    components = zip(
        (row.month_start for row in series),
        baseline,
        season,
        organic - baseline - season,
    )
    return create_local_df(spark, effects, _EFFECTS_SCHEMA), create_local_df(
        spark, components, _ORGANIC_REVENUE_SCHEMA
    )


def marketing_mix_model(
    orders: DataFrame,
    assignments: DataFrame,
    months: DataFrame,
    channels: DataFrame,
    monthly_spend: DataFrame,
    social_spend: DataFrame,
) -> DataFrame:
    """Decompose each month's revenue into additive components.

    The components are ``baseline``, ``season``, ``unexplained`` and the code of each paid channel.
    Channel rows also include the spend delivered in the month and the channel's fitted return
    on spend, half-life and saturation point.
    """
    tasks = [
        lambda: materialize(daily_revenue(orders, months)),
        lambda: materialize(calibration.count_pieces_mailed(assignments)),
        lambda: materialize(calibration.estimate_effect_per_piece(assignments, orders)),
    ]
    days, pieces, mail_effects = run_concurrently(orders.sparkSession, tasks)
    spend = materialize(
        exposure.allocate_daily_spend(
            days, channels, monthly_spend, social_spend, pieces
        )
    )
    curves = materialize(exposure.build_response_curves(spend))
    effects, organic = _decompose_revenue(
        days, curves, _build_priors(spend, pieces, mail_effects)
    )

    paid = (
        curves.join(effects, CURVE_KEY)
        .join(
            channels.selectExpr("channel_id", "channel_code AS component"), "channel_id"
        )
        .withColumns(
            {
                "month_start": month_of("day"),
                "revenue": F.expr("exposure * return_on_spend"),
            }
        )
    )
    components = union_by_name(
        [paid, organic.unpivot("month_start", None, "component", "revenue")]
    )
    sums = [F.round(F.sum(name), 2).alias(name) for name in ("revenue", "spend")]
    param_cols = [
        F.round("return_on_spend", 6).alias("return_on_spend"),
        "half_life_days",
        "saturation",
    ]
    return (
        components.groupBy("month_start", "component", "channel_id", *param_cols)
        .agg(*sums)
        .select(
            "month_start",
            "component",
            "channel_id",
            "revenue",
            "spend",
            "return_on_spend",
            "half_life_days",
            "saturation",
        )
    )
