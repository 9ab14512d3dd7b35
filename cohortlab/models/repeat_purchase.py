"""The BG/NBD model of Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005).

Buyers purchase at gamma(r, alpha) distributed weekly rates, and churn after each repeat purchase
with a beta(a, b) distributed probability. A buyer's history reduces to three statistics: the number of
repeat purchase days, the time from first to last purchase, and the time since the first purchase.
"""

from collections.abc import Callable
from datetime import date
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models.convergence import passes
from cohortlab.operators import facts
from cohortlab.relational.lookups import collect_summary
from cohortlab.sources.scratch import materialize

PARAMETER_COLUMNS = ["fit_r", "fit_alpha", "fit_a", "fit_b"]
HISTORY_COLUMNS = ["repeat_days", "span_weeks", "age_weeks"]
# The fit has converged when the predicted relative improvement in log-likelihood falls below this.
TOLERANCE = 1e-7

# The log-odds that a repeat buyer churned after their last purchase, versus being alive with no purchases since.
_CHURN_LOG_ODDS_SQL = """ln(fit_a) - ln(fit_b + (repeat_days - 1))
    + (fit_r + repeat_days) * log1p((age_weeks - span_weeks) / (fit_alpha + span_weeks))"""
# -ln(P(alive)) = ln(1 + odds), in a numerically stable form that cannot overflow.
_NEG_LOG_P_ALIVE_SQL = (
    "if(repeat_days = 0, 0, greatest(log_odds, 0) + log1p(exp(-abs(log_odds))))"
)
# The terms of a buyer's log-likelihood that depend on purchase dates.
_TIMING_TERMS_SQL = "surprise - fit_r * log1p(age_weeks / fit_alpha) - repeat_days * ln(fit_alpha + age_weeks)"

LogLikelihood = Callable[[np.ndarray], np.ndarray]


def purchase_histories(orders: DataFrame, as_of: date) -> DataFrame:
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    return (
        facts.purchase_days(orders, as_of)
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            (F.datediff(last_date, first_date) / 7).alias("span_weeks"),
            (F.datediff(F.lit(as_of), first_date) / 7).alias("age_weeks"),
        )
    )


def _with_neg_log_p_alive(df: DataFrame) -> DataFrame:
    return df.withColumn("log_odds", F.expr(_CHURN_LOG_ODDS_SQL)).withColumn(
        "surprise", F.expr(_NEG_LOG_P_ALIVE_SQL)
    )


def _build_log_likelihood(
    history_counts: DataFrame, buyers_by_repeats: np.ndarray
) -> LogLikelihood:
    """Return a log-likelihood function that evaluates a batch of log-parameter vectors in one Spark pass.

    The gamma and beta ratios are products over a buyer's repeat days, so summing their logs over all
    buyers needs only the number of buyers who exceed each repeat count.
    """
    tail_counts = np.cumsum(buyers_by_repeats[::-1])[::-1][1:]
    repeats = np.arange(len(tail_counts))
    timing_sum = F.expr(f"sum(row_count * ({_TIMING_TERMS_SQL}))")

    def evaluate(log_candidates: np.ndarray) -> np.ndarray:
        candidates = np.exp(log_candidates)
        candidates_sql = ", ".join(
            "({!r}D, {!r}D, {!r}D, {!r}D)".format(*values)
            for values in candidates.tolist()
        )
        exploded = history_counts.selectExpr(
            "*", f"posexplode(array({candidates_sql})) AS (candidate, fit)"
        )
        flattened = exploded.select("*", "fit.*").toDF(
            *exploded.columns, *PARAMETER_COLUMNS
        )
        sums = sorted(
            _with_neg_log_p_alive(flattened)
            .groupBy("candidate")
            .agg(timing_sum)
            .collect()
        )
        r, _, a, b = candidates.T[:, :, None]
        return (
            np.array([value for _, value in sums])
            + (np.log(r + repeats) - np.log1p(a / (b + repeats))) @ tail_counts
        )

    return evaluate


def _estimate_derivatives(
    objective: LogLikelihood, point: np.ndarray, h: float = 1e-3
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian, using central differences over a single batch of evaluations."""
    num_params = len(point)
    basis = np.eye(num_params)
    pairs = list(combinations(range(num_params), 2))
    directions = np.vstack([basis, [basis[i] + basis[j] for i, j in pairs]])
    values = objective(
        np.vstack([point, point + h * directions, point - h * directions])
    )
    centre, (forward, backward) = values[0], values[1:].reshape(2, -1)
    curvatures = (forward + backward - 2 * centre) / h**2
    hessian = np.diag(curvatures[:num_params])
    for (i, j), pair_curvature in zip(pairs, curvatures[num_params:]):
        hessian[i, j] = hessian[j, i] = (
            pair_curvature - curvatures[i] - curvatures[j]
        ) / 2
    return centre, (forward - backward)[:num_params] / (2 * h), hessian


def _maximise(objective: LogLikelihood, initial_points: np.ndarray) -> np.ndarray:
    """Maximise the objective with a trust-region Newton method, starting from the best initial point."""
    point = initial_points[objective(initial_points).argmax()]
    trust_radius = 1.0
    value, gradient, hessian = _estimate_derivatives(objective, point)
    for _ in passes("The repeat-purchase model"):
        scale = max(abs(value), 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9 * scale)
        )
        if gradient @ step < TOLERANCE * scale or trust_radius < 1e-6:
            break
        step *= min(1.0, trust_radius / np.abs(step).max())
        trial = _estimate_derivatives(objective, point + step)
        if trial[0] > value:
            point, (value, gradient, hessian), trust_radius = (
                point + step,
                trial,
                min(2 * trust_radius, 2.0),
            )
        else:
            trust_radius = np.abs(step).max() / 4
    return point


def fit_parameters(histories: DataFrame) -> list[float]:
    """Return maximum-likelihood estimates of r, alpha, a and b. Identical histories are evaluated only once."""
    history_counts = materialize(facts.count_copies(histories.select(HISTORY_COLUMNS)))
    by_repeats = history_counts.groupBy("repeat_days").agg(
        F.sum("row_count"), F.expr("sum(row_count * age_weeks)")
    )
    summary = np.array(sorted(collect_summary(by_repeats)))
    if len(summary) == 0:
        return [1.0] * len(PARAMETER_COLUMNS)
    repeats, buyer_counts, observed_weeks = summary.T
    weekly_rate = (repeats @ buyer_counts + 1) / (observed_weeks.sum() + 1)
    grid = product((0.2, 0.5, 1.2), (1, 3, 9), (0.3, 1.0), (1.0, 4.0))
    initial_points = np.log(
        [(r, r / (weekly_rate * multiplier), a, b) for r, multiplier, a, b in grid]
    )
    log_params = _maximise(
        _build_log_likelihood(
            history_counts, np.bincount(repeats.astype(int), buyer_counts)
        ),
        initial_points,
    )
    return [float(f"{value:.6g}") for value in np.exp(log_params)]


def repeat_purchase_model(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's history, the fitted parameters and ``p_alive``, the probability of not having churned."""
    histories = materialize(purchase_histories(orders, as_of))
    fitted = histories.withColumns(
        {
            name: F.lit(value)
            for name, value in zip(PARAMETER_COLUMNS, fit_parameters(histories))
        }
    )
    return _with_neg_log_p_alive(fitted).select(
        *fitted.columns, F.exp(-F.col("surprise")).alias("p_alive")
    )
