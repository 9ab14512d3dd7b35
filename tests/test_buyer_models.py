"""Tests for buyer models against brute-force implementations and held-out outcomes."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from math import lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab import Warehouse
from cohortlab.models import forecast, propensity, queries, segments, uplift
from cohortlab.operators.mail.windows import compute_member_outcomes
from cohortlab.settings import AS_OF
from tests.support import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_long_run_mix_matches_power_iteration(spark, data_dir):
    paths = run_reference_sql(queries.channel_long_run_mix, "channel_paths", data_dir)
    transitions = Counter(
        transition for (path,) in paths for transition in zip(path, path[1:])
    )
    ids = [
        channel.channel_id for channel in Warehouse(spark, data_dir).channels.collect()
    ]
    counts = np.array(
        [[transitions[source, target] for target in ids] for source in ids]
    )
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(ids), 1 / len(ids))
            for row in counts
        ]
    )
    shares = np.full(len(ids), 1 / len(ids))
    for _ in range(5000):
        shares = 0.01 / len(ids) + 0.99 * shares @ transition_matrix
    stay_rates = [
        transition_matrix[i, i] if counts[i].any() else None for i in range(len(ids))
    ]
    expected = zip(ids, counts.sum(axis=1), counts.sum(axis=0), stay_rates, shares)
    assert_same_rows(queries.channel_long_run_mix(spark, data_dir).collect(), expected)


def test_recency_state_values_match_value_iteration(spark, data_dir):
    monthly_margins = run_reference_sql(
        queries.recency_state_value, "monthly_buyer_margins", data_dir
    )
    margins_by_buyer = defaultdict(dict)
    outcomes_by_state = defaultdict(list)
    for buyer, month, margin in monthly_margins:
        margins_by_buyer[buyer][month] = float(margin)
    for margins in margins_by_buyer.values():
        for month in range(min(margins), 12 * 2026 + 12):
            state = min(
                month
                - max(
                    purchase_month
                    for purchase_month in margins
                    if purchase_month <= month
                ),
                12,
            )
            outcomes_by_state[state].append(
                (month + 1 in margins, margins.get(month + 1, 0.0))
            )
    means = {
        state: np.mean(outcomes, axis=0)
        for state, outcomes in outcomes_by_state.items()
    }
    value = np.zeros(13)
    for _ in range(5000):
        for state, (rate, margin) in means.items():
            value[state] = margin + 0.99 * (
                rate * value[0] + (1 - rate) * value[min(state + 1, 12)]
            )
    expected = [
        (state, len(outcomes_by_state[state]), *means[state], value[state])
        for state in means
    ]
    assert_same_rows(queries.recency_state_value(spark, data_dir).collect(), expected)


def log_likelihood_terms(history, r, alpha, a, b):
    """Return a buyer's BG/NBD log-likelihood terms for the alive and churned cases."""

    def log_beta(x, y):
        return lgamma(x) + lgamma(y) - lgamma(x + y)

    frequency, recency, age = history
    common = lgamma(r + frequency) - lgamma(r) + r * log(alpha) - log_beta(a, b)
    alive = common + log_beta(a, b + frequency) - (r + frequency) * log(alpha + age)
    churned = (
        common
        + log_beta(a + 1, b + frequency - 1)
        - (r + frequency) * log(alpha + recency)
        if frequency
        else -np.inf
    )
    return alive, churned


def test_repeat_purchase_fit_is_local_likelihood_maximum(spark, data_dir):
    rows = queries.repeat_purchase_model(spark, data_dir).collect()
    histories = run_reference_sql(
        queries.repeat_purchase_model, "purchase_histories", data_dir
    )
    assert_same_rows([row[:4] for row in rows], histories)
    (fitted_params,) = {row[4:8] for row in rows}

    def log_likelihood(params):
        return sum(
            np.logaddexp(*log_likelihood_terms(row[1:4], *params)) for row in rows
        )

    fitted_ll = log_likelihood(fitted_params)
    for step in (1.02, 1.5):
        for factors in product((1 / step, 1, step), repeat=4):
            assert log_likelihood(
                np.multiply(fitted_params, factors)
            ) <= fitted_ll + 1e-5 * abs(fitted_ll)
    for row in rows:
        alive, churned = log_likelihood_terms(row[1:4], *fitted_params)
        assert row.p_alive == pytest.approx(
            np.exp(alive - np.logaddexp(alive, churned)), abs=1e-8
        )
        assert row.repeat_days > 0 or row.p_alive == 1


def roc_auc(scores, outcomes):
    n_positives = outcomes.sum()
    return (scores.rank()[outcomes == 1].mean() - (n_positives + 1) / 2) / (
        len(outcomes) - n_positives
    )


def test_rebuy_scores_outperform_basket_size_baseline_on_later_cohorts(
    spark, medium_dir
):
    scored_pdf = queries.rebuy_propensity(spark, medium_dir).toPandas()
    score = scored_pdf.rebuy_score
    outcome = scored_pdf.rebought
    assert roc_auc(score, outcome) > roc_auc(scored_pdf.first_day_revenue, outcome)
    assert abs(score.mean() - outcome.mean()) < 0.06
    assert ((score - outcome) ** 2).mean() < outcome.var(ddof=0)


def test_later_orders_do_not_leak_into_rebuy_scores(spark, data_dir):
    expected = run_reference_sql(
        queries.rebuy_propensity, "first_purchase_outcomes", data_dir
    )
    scored_df = queries.rebuy_propensity(spark, data_dir)
    assert_same_rows(scored_df.drop("rebuy_score").collect(), expected)

    warehouse = Warehouse(spark, data_dir)
    is_later_order = (F.col("customer_id") == F.col("buyer")) & (
        F.col("order_date") > F.col("first_purchase_date")
    )
    censored_orders_df = warehouse.orders.join(
        scored_df.selectExpr("customer_id AS buyer", "first_purchase_date"),
        is_later_order,
        "left_anti",
    )
    split_dates = date(2025, 7, 1), date(2026, 1, 1), date(2026, 6, 30)
    rescored_df = propensity.rebuy_propensity(
        censored_orders_df, warehouse.customers, *split_dates
    )
    assert_same_rows(
        *(
            collect_rows(df, "customer_id", "rebuy_score")
            for df in (rescored_df, scored_df)
        )
    )


def test_forecast_outperforms_mean_and_prior_year_baselines(spark, medium_dir):
    buyers_pdf = (
        queries.customer_value_forecast(spark, medium_dir)
        .where("past_purchases < 100")
        .toPandas()
    )
    error = buyers_pdf.predicted_revenue - buyers_pdf.actual_revenue
    assert (error**2).mean() <= 0.85 * buyers_pdf.actual_revenue.var(ddof=0)
    assert (
        error.abs().mean()
        <= 0.95
        * (buyers_pdf.prior_year_revenue - buyers_pdf.actual_revenue).abs().mean()
    )


def test_forecast_ignores_orders_after_cutoff(spark, data_dir):
    expected = run_reference_sql(
        queries.customer_value_forecast, "yearly_buyer_revenue", data_dir
    )
    forecast_df = queries.customer_value_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted_revenue").collect(), expected)
    assert all(0 <= row.predicted_revenue < np.inf for row in forecast_df.collect())

    censored_orders_df = Warehouse(spark, data_dir).orders.where(
        "year(order_date) <= 2025"
    )
    censored_forecast_df = forecast.customer_value_forecast(
        censored_orders_df, date(2025, 12, 31)
    )
    assert_same_rows(
        *(
            collect_rows(df, "customer_id", "predicted_revenue")
            for df in (censored_forecast_df, forecast_df)
        )
    )


def test_top_uplift_quartile_has_higher_observed_lift(spark, medium_dir):
    def compute_lift(members_pdf):
        rates = members_pdf.groupby("is_mailed").converted.mean()
        return rates[1] - rates[0]

    scored_df = queries.mail_uplift_scores(spark, medium_dir)
    ranked_pdf = scored_df.orderBy(
        F.desc("uplift"), "customer_id", "drop_id"
    ).toPandas()
    quartile_size = len(ranked_pdf) // 4
    assert (
        compute_lift(ranked_pdf[:quartile_size])
        >= compute_lift(ranked_pdf[quartile_size:]) + 0.02
    )
    assert abs(ranked_pdf.uplift.mean() - compute_lift(ranked_pdf)) <= 0.04


def test_member_treatment_and_outcome_do_not_leak_into_uplift(spark, awkward_dir):
    expected = run_reference_sql(
        queries.mail_uplift_scores, "buyer_file_conversions", awkward_dir
    )
    scored_df = queries.mail_uplift_scores(spark, awkward_dir)
    assert_same_rows(scored_df.drop("uplift").collect(), expected)

    warehouse = Warehouse(spark, awkward_dir)
    swapped_arms_df = warehouse.assignments.withColumn(
        "is_mailed", F.expr("if(year(drop_date) >= 2026, 1 - is_mailed, is_mailed)")
    )
    pre_drop_orders_df = warehouse.orders.where("order_date < DATE '2026-10-02'")
    rescored_df = uplift.mail_uplift_scores(
        swapped_arms_df, pre_drop_orders_df, warehouse.customers, date(2026, 1, 1)
    )
    assert_same_rows(
        *(
            collect_rows(df, "drop_id", "customer_id", "uplift")
            for df in (rescored_df, scored_df)
        )
    )


def test_segments_are_compact_converged_and_ordered_by_revenue(spark, medium_dir):
    buyers_pdf = queries.buyer_segments(spark, medium_dir).toPandas()
    features = np.log1p(
        buyers_pdf[["recency_days", "purchases", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(buyers_pdf)), buyers_pdf.segment_no - 1
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.3 * (features.to_numpy() ** 2).sum()
    assert buyers_pdf.groupby("segment_no").revenue.mean().is_monotonic_increasing


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir):
    repartitioned_df = segments.buyer_segments(
        Warehouse(spark, awkward_dir).orders.repartition(7), AS_OF
    )
    assert_same_rows(
        collect_rows(repartitioned_df),
        collect_rows(queries.buyer_segments(spark, awkward_dir)),
    )


def test_fewer_distinct_buyers_than_segments(table):
    orders_df = table(
        "shop_orders",
        [
            (n, n, "2026-01-01", amount, 0, 0)
            for n, amount in enumerate([9000, 5, 5, "5.01"])
        ],
    )
    segmented_df = segments.buyer_segments(orders_df, AS_OF).orderBy("customer_id")
    assert collect_rows(segmented_df, "segment_no") == [(3,), (1,), (1,), (2,)]


def test_mail_selection_is_calibrated_on_past_experiments_and_identifies_persuadables(
    spark, medium_dir
):
    warehouse = Warehouse(spark, medium_dir)
    outcomes_pdf = compute_member_outcomes(
        warehouse.assignments, warehouse.orders, 45
    ).toPandas()
    selection_pdf = (
        queries.mail_selection(spark, medium_dir)
        .join(warehouse.drops, "drop_id")
        .toPandas()
    )

    def compute_lift(members_pdf):
        rates = members_pdf.groupby("is_mailed").converted.mean()
        return rates[1] - rates[0]

    assert set(selection_pdf.drop_id) == {
        row.drop_id for row in warehouse.drops.collect()
    } - set(outcomes_pdf.drop_id)
    assert (
        selection_pdf.is_selected.any()
        and selection_pdf.groupby(["drop_id", "household_id"]).is_selected.sum().max()
        == 1
    )
    for (_, audience_type), audience_pdf in selection_pdf.groupby(
        ["drop_id", "audience_type"]
    ):
        history_pdf = outcomes_pdf[outcomes_pdf.audience_type == audience_type]
        assert abs(audience_pdf.uplift.mean() - compute_lift(history_pdf)) <= 0.03
        assert (
            0.5
            <= audience_pdf.expected_margin.median()
            / history_pdf[history_pdf.converted == 1].margin.astype(float).median()
            <= 2
        )
        if audience_type == "buyer_file":
            top_quartile_pdf = audience_pdf.sort_values(
                ["uplift", "customer_id"], ascending=[False, True]
            )[: len(audience_pdf) // 4]
            history_pdf = history_pdf[
                history_pdf.customer_id.isin(audience_pdf.customer_id)
            ]
            is_top_quartile = history_pdf.customer_id.isin(top_quartile_pdf.customer_id)
            assert (
                compute_lift(history_pdf[is_top_quartile])
                >= compute_lift(history_pdf[~is_top_quartile]) + 0.05
            )
