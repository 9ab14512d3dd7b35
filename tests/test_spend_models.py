"""Tests that the marketing mix model recovers a known effect and the budget optimiser finds the optimum."""

from datetime import date, timedelta

import numpy as np
import pytest

from cohortlab import Warehouse
from cohortlab.models import budget, calibration, convergence, exposure, queries
from tests.awkward import CHANNELS, make_calendar_rows
from tests.support import run_reference_sql, collect_rows, write_warehouse


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_mix_components_sum_to_monthly_revenue(spark, data_dir):
    revenue = dict(
        run_reference_sql(queries.marketing_mix_model, "monthly_revenue", data_dir)
    )
    components = queries.marketing_mix_model(spark, data_dir).toPandas()
    assert not components.duplicated(["month_start", "component"]).any()
    assert set(revenue) <= set(components.month_start)
    for month_start, total in components.groupby("month_start").revenue.sum().items():
        assert total == pytest.approx(revenue.get(month_start, 0), abs=0.1)
    assert (components.dropna(subset="channel_id").revenue >= 0).all()


def test_mix_model_recovers_known_return_and_half_life(spark, tmp_path):
    """Synthetic revenue is weekly seasonality and noise, plus a 3x return on adstocked social spend."""
    rng = np.random.default_rng(5)
    months = make_calendar_rows(2024, 2025)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(731)]
    spend = np.repeat(rng.integers(0, 400, 147), 5)[:731]
    adstock = np.convolve(spend, 0.5 ** (np.arange(36) / 7))[:731]
    response = adstock / (adstock + 4 * adstock.mean())
    baseline = 2000 + 300 * (np.arange(731) % 7 == 5) + rng.normal(0, 20, 731)
    revenue = baseline + 3 * response * spend.sum() / response.sum()
    monthly_spend = {
        start: sum(int(s) for day, s in zip(days, spend) if start <= day <= end)
        for _, start, end, *_ in months
    }
    data_dir = write_warehouse(
        tmp_path,
        calendar_months=months,
        marketing_channels=CHANNELS,
        shop_orders=[
            (n, n, day, round(revenue[n], 2), 0, 0, 5) for n, day in enumerate(days)
        ],
        social_spend=[
            (day, "acquisition", None, amount) for day, amount in zip(days, spend)
        ],
        channel_monthly_spend=[
            (month_id, "", 1, "", "", monthly_spend[start])
            for month_id, start, *_ in months
        ],
    )
    social = (
        queries.marketing_mix_model(spark, data_dir)
        .where("component = 'paid_social'")
        .first()
    )
    assert social.half_life_days == 7
    assert social.return_on_spend == pytest.approx(3, rel=0.1)


def test_mix_model_mail_revenue_matches_holdout_estimate(spark, medium_dir):
    warehouse = Warehouse(spark, medium_dir)
    effects = calibration.estimate_effect_per_piece(
        warehouse.assignments, warehouse.orders
    )
    estimates = calibration.count_pieces_mailed(warehouse.assignments).join(
        effects, "audience_type"
    )
    incremental_revenue, std_error = estimates.selectExpr(
        "sum(pieces * revenue_per_piece)", "sum(pieces * revenue_per_piece_se)"
    ).first()
    mail = queries.marketing_mix_model(spark, medium_dir).where(
        "component = 'direct_mail'"
    )
    assert mail.groupBy().sum("revenue").first()[0] == pytest.approx(
        incremental_revenue, abs=2 * std_error
    )


def test_reallocation_preserves_total_and_bounds_without_reducing_margin(
    spark, data_dir
):
    plan = queries.budget_reallocation(spark, data_dir, max_shift=0.3).toPandas()
    warehouse = Warehouse(spark, data_dir)
    num_funded_channels = (
        warehouse.budgets.where("monthly_budget > 0")
        .join(warehouse.channels, "channel_code")
        .count()
    )
    assert len(plan) == 12 * num_funded_channels and {
        start.year for start in plan.month_start
    } == {2027}
    assert plan.recommended_spend.sum() == pytest.approx(
        plan.planned_spend.sum(), abs=1e-6
    )
    assert (
        (plan.recommended_spend - plan.planned_spend).abs()
        <= 0.3 * plan.planned_spend + 0.011
    ).all()
    assert plan.recommended_margin.sum() >= plan.planned_margin.sum()


def test_allocation_is_at_least_as_good_as_grid_search():
    planned = np.array([100.0, 100.0, 50.0])
    scale = np.array([9.0, 2.0, 0.0])
    elasticity = np.array([0.3, 0.5, 0.5])
    allocation = budget.allocate_budget(planned, scale, elasticity, max_shift=0.5)
    splits = [
        np.array([a, b, 250 - a - b])
        for a in range(50, 151)
        for b in range(50, 151)
        if 175 <= a + b <= 225
    ]
    assert allocation.sum() == pytest.approx(250) and allocation[2] == 25
    assert scale @ allocation**elasticity >= max(
        scale @ split**elasticity for split in splits
    )


def test_plan_is_unchanged_when_all_returns_are_zero():
    planned = np.array([10.01, 30.0])
    assert budget.allocate_budget(
        planned, np.zeros(2), np.full(2, 0.5), max_shift=0.5
    ) == pytest.approx(planned)


def test_reallocation_includes_margin_earned_after_two_years(spark, tmp_path):
    def get_recommended_spend(subdir, late_orders):
        data_dir = write_warehouse(
            tmp_path / subdir,
            calendar_months=make_calendar_rows(2024, 2026),
            marketing_channels=CHANNELS,
            channel_budgets=[("paid_social", 100), ("affiliate", 100)],
            channel_monthly_spend=[(1, "", channel, "", "", 100) for channel in (1, 3)],
            shop_customers=[(channel, "2024-01-05", channel, 1) for channel in (1, 3)],
            shop_orders=[
                (channel, channel, "2024-01-05", 50, 0, 0) for channel in (1, 3)
            ]
            + late_orders,
        )
        plan = queries.budget_reallocation(spark, data_dir).where(
            "month(month_start) = 6"
        )
        return dict(collect_rows(plan, "channel_code", "recommended_spend"))

    baseline = get_recommended_spend("even", [])
    with_late_order = get_recommended_spend("tilted", [(9, 3, "2026-08-01", 500, 0, 0)])
    assert baseline["affiliate"] == pytest.approx(baseline["paid_social"], abs=0.011)
    assert with_late_order == pytest.approx(
        {"affiliate": 150, "paid_social": 50}, abs=0.011
    )


def test_adstock_carries_over_to_end_of_series(spark):
    daily_spend = spark.range(41).selectExpr(
        "1L channel_id", "DATE '2026-01-01' + int(id) day", "if(id = 0, 8D, 0D) spend"
    )
    curve = (
        exposure.build_response_curves(daily_spend)
        .where("half_life_days = 2 AND saturation = 1")
        .orderBy("day")
    )
    exposures = [row.exposure for row in curve.collect()]
    assert (
        exposures[40] == pytest.approx(exposures[38] / 2, rel=1e-3)
        and exposures[40] > 0
    )


def test_mix_model_fits_yearly_seasonality_on_six_months_of_anonymous_orders(
    spark, tmp_path
):
    """Synthetic revenue is 1,000 a day plus a sine wave with four cycles a year."""
    days = [date(2026, 1, 1) + timedelta(n) for n in range(181)]
    seasonality = [round(400 * np.sin(8 * np.pi * n / 365.25), 2) for n in range(181)]
    orders = [
        (n, None, day, round(1000 + effect, 2), 0, 0)
        for n, (day, effect) in enumerate(zip(days, seasonality))
    ]
    data_dir = write_warehouse(
        tmp_path, calendar_months=make_calendar_rows(2026, 2026), shop_orders=orders
    )
    january = queries.marketing_mix_model(spark, data_dir).where(
        "month(month_start) = 1"
    )
    components = dict(collect_rows(january, "component", "revenue"))
    assert sum(components.values()) == pytest.approx(
        31_000 + sum(seasonality[:31]), abs=0.1
    )
    assert components["season"] == pytest.approx(sum(seasonality[:31]), rel=0.25)


@pytest.mark.parametrize(
    "model",
    [
        queries.buyer_segments,
        queries.repeat_purchase_model,
        queries.marketing_mix_model,
    ],
)
def test_fit_raises_when_not_converged(spark, small_dir, monkeypatch, model):
    monkeypatch.setattr(convergence, "MOST_PASSES", 1)
    with pytest.raises(convergence.ConvergenceError):
        model(spark, small_dir)
