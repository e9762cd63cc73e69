"""Test order reports and score metrics against hand-computed results on small datasets."""

from datetime import date, datetime

import pytest

from doorstep.operators import cohorts, score_quality, trends
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.tables import ORDERS
from tests.support import collect_by_key, create_df, collect_rows


def make_cohort(tier, size, rto_count, order_value=None):
    return [
        {"city_tier": tier, "rto_status": i < rto_count, "order_value_inr": order_value}
        for i in range(size)
    ]


def test_top_cohorts_require_minimum_volume_and_break_ties_by_name(spark):
    cohort_specs = [
        ("small", 999, 999),
        (None, 1000, 500),
        ("b", 6400, 3200, -3),
        ("B", 1000, 500),
        ("c", 1000, 100),
    ]
    orders = [
        order
        for spec in [*cohort_specs, ("d", 1000, 90), ("e", 1000, 80)]
        for order in make_cohort(*spec)
    ]
    top_cohorts = collect_rows(
        cohorts.top_risk_cohorts(create_df(spark, ORDERS, orders))
    )
    assert [row["city_tier"] for row in top_cohorts] == ["B", "b", None, "c", "d"]
    # 50 - 196 * sqrt(0.25 / 6400) is exactly 48.775.
    assert top_cohorts[1]["rto_rate_lower_bound_95ci_pct"] == 48.78
    assert [row["avg_order_value"] for row in top_cohorts[:2]] == [None, -3]


def test_loss_report(spark):
    payment_outcomes = [("CoD", True), ("CoD", None), ("Prepaid", False)]
    orders = [
        {"city_tier": "Tier 1", "payment_method": method, "rto_status": status}
        for method, status in payment_outcomes
    ]
    assert {
        tuple(row.values())
        for row in collect_rows(
            cohorts.build_loss_report(create_df(spark, ORDERS, orders))
        )
    } == {
        ("Overall", None, 3, 1, 33.33, 100, 33.33),
        ("By City Tier", "Tier 1", 3, 1, 33.33, 100, 33.33),
        ("By Payment Method", "CoD", 2, 1, 50.0, 100, 50.0),
        ("By Payment Method", "Prepaid", 1, 0, 0.0, 0, 0.0),
    }


def test_trading_and_calendar_day_windows_differ_across_date_gap(spark):
    days = (1, 2, 3, 4, 5, 6, 20)
    orders = create_df(
        spark,
        ORDERS,
        [
            {"order_date": datetime(2025, 1, day), "rto_status": day == 20}
            for day in days
        ],
    )
    trading = collect_by_key(
        trends.compute_rolling_rate_by_trading_day(orders), "order_day"
    )
    calendar = collect_by_key(
        trends.compute_rolling_rate_by_calendar_day(orders), "order_day"
    )
    assert (
        trading[date(2025, 1, 20)]["rolling_7d_orders"],
        calendar[date(2025, 1, 20)]["rolling_7d_orders"],
    ) == (7, 1)
    assert trading[date(2025, 1, 1)]["rolling_rate_change_vs_prior_day_pp"] is None
    assert (
        len(calendar) == 20
        and calendar[date(2025, 1, 15)]["rolling_7d_rto_rate_pct"] is None
    )
    assert [
        row["rolling_rate_change_vs_prior_day_pp"]
        for row in collect_rows(trends.detect_rate_spikes(orders))
    ] == [14.29]


@pytest.fixture
def sweep(spark):
    rows = [
        ("m", 0.9, True),
        ("m", 0.8, False),
        ("m", 0.7, True),
        ("m", 0.6, False),
        ("none returned", 0.2, False),
    ]
    return score_quality.sweep_thresholds(
        create_small_dataframe(
            spark, rows, "model string, probability double, rto_status boolean"
        ),
        ["model"],
    )


def test_quality_metrics(sweep):
    metrics = collect_by_key(
        score_quality.compute_quality_metrics(sweep, ["model"]), "model"
    )
    assert list(metrics["m"].values())[1:] == pytest.approx(
        [4, 2, 0.75, 5 / 6, 0.5, 1.0, 2 / 3, 0.275]
    )
    assert list(metrics["none returned"].values())[1:] == pytest.approx(
        [1, 0, None, None, 0.0, 0.0, 0.0, 0.04]
    )


def test_operating_threshold_handles_non_monotonic_precision(sweep):
    thresholds = collect_by_key(
        score_quality.operating_threshold(sweep, ["model"], min_precision=0.6), "model"
    )
    assert list(thresholds["m"].values())[1:] == [0.7, 2 / 3, 1.0, True]
    assert list(thresholds["none returned"].values())[1:] == [0.5, None, None, False]
