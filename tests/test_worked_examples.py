"""Test named queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from doorstep.jobs.checkout import publish_decisions
from doorstep.plans import checkouts, experiment, orders, policy, risk, scores
from doorstep.sources.tables import (
    ALL_TABLES,
    BAND_CALENDAR,
    EVENTS,
    ORDERS,
    PROFILES,
    REQUESTS,
    RETURN_REASONS,
    REVIEWED_MESSAGES,
    SCORES,
    SIGNALS,
    TICKETS,
)
from tests.support import append_data_file, collect_rows

EVENT_IDS = count(1)
REASONS = [
    {"rto_reason_code": "LOST", "cause": "courier"},
    {"rto_reason_code": "DOOR", "cause": "refusal"},
]


def day(day_number):
    """Convert an experiment day to a timestamp: 1 is the start of the first day and 1.5 is noon that day."""
    return datetime(2025, 8, 31) + timedelta(day_number)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_event(
    session_id,
    event_name,
    event_day,
    user_id=None,
    score=None,
    band=None,
    arm=None,
    received=None,
    **payload,
):
    values = (
        next(EVENT_IDS),
        event_name,
        day(event_day),
        day(received or event_day),
        session_id,
        user_id,
        score,
        band,
        arm,
    )
    return dict(zip(EVENTS.columns, (*values, json.dumps(payload))))


def make_checkout_events(
    session_id,
    user_id,
    arm,
    start_day,
    value=None,
    outcome=None,
    fee=None,
    reason=None,
    refund=None,
    band="High",
):
    """Yield the events for one checkout session. The checkout is abandoned if ``value`` is None."""
    yield make_event(session_id, "rto_risk_scored", start_day, user_id, 60.0, band, arm)
    event_name = "checkout_abandoned" if value is None else "checkout_completed"
    yield make_event(
        session_id,
        event_name,
        start_day + 0.01,
        order_id=f"O{session_id}",
        order_value_inr=value,
        fee_charged_inr=fee,
    )
    if outcome:
        yield make_event(
            session_id,
            "order_delivery_outcome",
            start_day + 5,
            outcome=outcome,
            rto_reason_code=reason,
        )
    if refund:
        yield make_event(
            session_id, "fee_refund_issued", start_day + 6, refund_amount_inr=refund
        )


def make_event_log(*sessions):
    return [event for session in sessions for event in make_checkout_events(*session)]


def make_scored_orders(columns, *rows):
    """Build order and score tables from rows containing ``order_id``, ``live_score`` and the given columns."""
    order_rows = make_rows(f"order_id live_score {columns}", *rows)
    return {ORDERS: order_rows, SCORES: order_rows}


def roughly(value):
    return pytest.approx(value, abs=1e-4) if isinstance(value, float) else value


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query, selects and sorts by the given columns, and asserts the expected rows."""

    def assert_query_result(query, tables, columns, *expected_rows):
        for table in () if any(tmp_path.iterdir()) else ALL_TABLES:
            append_data_file(tmp_path, table, tables.get(table, []))
        column_names = columns.split()
        actual_rows = collect_rows(
            query(spark, str(tmp_path)).select(*column_names).orderBy(*column_names)
        )
        assert [tuple(map(roughly, row.values())) for row in actual_rows] == list(
            expected_rows
        )

    return assert_query_result


def test_checkout_rules_apply_in_priority_order(spark, tmp_path, expect):
    # Each session also matches a lower-priority rule than the one applied.
    sessions = make_rows(
        "order_session_id user_id app_version score order_value_inr",
        ("a", "refuser", "6.12.0", None, 500),
        ("b", "refuser", "7.1.0-beta", 90.0, 500),
        ("c", "refuser", "10.1.0", 70.1, 500),
        ("d", "refuser", "7.0", 70.0, 500),
        ("e", "new", "7", 45.0, 500),
        ("f", "stranger", "7", 45.1, 500),
        ("g", "regular", "7", 50.0, 500),
        ("h", "valuable", "7", 50.0, 500),
        ("i", "regular", "7", 99.0, 150),
        ("j", "regular", "7", 50.0, None),
    )
    profiles = make_rows(
        "user_id historical_orders previous_cod_rtos customer_lifetime_value",
        *[
            ("regular", 5, 2, 100),
            ("refuser", 1, 3, 200),
            ("new", 1, 0, 300),
            ("valuable", 5, 0, 400),
        ],
    )
    events = [
        make_event(row["order_session_id"], "rto_risk_scored", 2, score=row["score"])
        for row in sessions
    ]
    events += [
        make_event("e", "rto_risk_scored", 1),
        make_event("e", "rto_risk_scored", 3, score=99.0),
    ]
    expect(
        checkouts.checkout_decisions,
        {REQUESTS: sessions, PROFILES: profiles, EVENTS: events},
        "order_session_id decision_rule intervention_type needs_review",
        ("a", "no_score", "No_Friction", False),
        ("b", "unsupported_app", "No_Friction", False),
        ("c", "repeat_refuser", "COD_Restriction", True),
        ("d", "new_user", "Prepaid_Incentive", False),
        ("e", "low_risk", "No_Friction", False),
        ("f", "new_user", "Prepaid_Incentive", False),
        ("g", "best_profit", "Fee_50_COD", False),
        ("h", "best_profit", "Prepaid_Incentive", False),
        ("i", "best_profit", "Fee_50_COD", False),
        ("j", "best_profit", "No_Friction", False),
    )
    input_dfs = (table.read(spark, tmp_path) for table in (REQUESTS, EVENTS, PROFILES))
    review_rows = collect_rows(
        publish_decisions(*input_dfs, tmp_path / "out")["manual_review"]
    )
    assert [
        (row["order_session_id"], row["user_id"], row["risk_score"])
        for row in review_rows
    ] == [("c", "refuser", 70.1)]


def test_session_log_keeps_first_order_and_latest_intervention_and_outcome(expect):
    refund_event = make_event("a", "fee_refund_issued", 9, refund_amount_inr=20)
    events = [
        make_event("a", "checkout_abandoned", 1),
        make_event(
            "a",
            "intervention_assigned",
            2,
            "first",
            50.0,
            intervention_type="Fee_50_COD",
        ),
        make_event(
            "a",
            "intervention_assigned",
            2,
            "second",
            80.0,
            "High",
            intervention_type="Fee_20_COD",
        ),
        make_event("a", "checkout_completed", 4, order_id="later", order_value_inr=2),
        make_event(
            "a",
            "checkout_completed",
            3,
            received=30,
            order_id="earlier",
            order_value_inr="1",
        ),
        make_event("a", "order_delivery_outcome", 8, outcome="Delivered"),
        make_event(
            "a", "order_delivery_outcome", 7, outcome="RTO", rto_reason_code="DOOR"
        ),
        make_event("a", "fee_refund_issued", 9, refund_amount_inr=10),
        make_event("b", "checkout_abandoned", 5),
        make_event(None, "checkout_completed", 5),
    ]
    expect(
        checkouts.checkout_session_log,
        {EVENTS: [refund_event, *events[::-1], refund_event]},
        "started_at user_id risk_score risk_band intervention_type abandoned order_id order_value_inr outcome "
        "rto_reason_code refunded_inr",
        (
            day(1),
            "first",
            50.0,
            "High",
            "Fee_20_COD",
            False,
            "earlier",
            None,
            "Delivered",
            None,
            30,
        ),
        (day(5), None, None, None, None, True, None, None, None, None, 0),
    )


def test_heuristic_and_logit_risk_scores(expect):
    order_rows = make_rows(
        "order_id payment_method city_tier item_category order_date time_of_day is_first_order historical_rto_rate "
        "delivery_attempts seller_type delivery_distance_km order_value_inr historical_orders",
        (
            "a",
            "CoD",
            "Tier 3",
            "Electronics",
            day(1.95),
            "Late_Night",
            True,
            0.6,
            3,
            "Local_SmallSeller",
            50,
            6000,
            1,
        ),
        (
            "b",
            "COD",
            "Tier 1",
            "Fashion",
            day(1),
            "Morning",
            False,
            0.2,
            1,
            "Flagship_1P",
            0,
            150,
            50,
        ),
        ("c",),
    )
    expected_heuristic = [("a", 0.96, 0.9), ("b", 0.02, 0.020833), ("c", 0.0, 0.01)]
    expect(
        risk.heuristic_risk_score,
        {ORDERS: order_rows},
        "order_id raw_score rto_prob",
        *expected_heuristic,
    )
    expected_logit = [("a", 3.05, 0.92), ("b", -4.49, 0.011096), ("c", -3.05, 0.045217)]
    expect(
        risk.rule_logit_risk,
        {ORDERS: order_rows},
        "order_id logit rto_prob",
        *expected_logit,
    )


def test_user_history_counts_only_prior_dated_orders(expect):
    order_rows = make_rows(
        "order_id user_id order_date payment_method order_value_inr rto_status",
        ("d", "U", day(1), "CoD", 100, True),
        ("b", "U", day(2), "CoD", None, None),
        ("a", "U", day(2), "Prepaid", 30, True),
        ("c", "U", day(3), "CoD", 5, True),
        ("e", "U", None, "CoD", 7, True),
        ("f", None, day(9), "CoD", 7, True),
    )
    expect(
        orders.user_history_before_order,
        {ORDERS: order_rows},
        "order_id prior_orders prior_rtos prior_rto_rate prior_value_inr prior_cod_orders prior_cod_rtos user_stage",
        ("a", 1, 1, 1.0, 100, 1, 1, "Returning"),
        ("b", 2, 2, 1.0, 130, 1, 1, "Returning"),
        ("c", 3, 2, 0.66667, 130, 2, 1, "Returning"),
        *((order_id, 0, 0, 0.0, 0, 0, 0, "New") for order_id in "def"),
    )


def test_derived_fields_correct_order_value_and_cod_rto_count(expect):
    order_rows = make_rows(
        "order_id order_value_inr previous_cod_rtos previous_cod_orders historical_rto_count",
        *[
            ("a", 0, 5, 4, 3),
            ("b", 245, 5, 2, 3),
            ("c", 255, 1, 2, 3),
            ("d", 2**62, 1, None, 3),
            ("e",),
        ],
    )
    expected = [
        ("a", 150, 3),
        ("b", 240, 2),
        ("c", 260, 1),
        ("d", 150_000, None),
        ("e", None, None),
    ]
    expect(
        orders.order_derived_fields,
        {ORDERS: order_rows},
        "order_id order_value_inr previous_cod_rtos",
        *expected,
    )


def test_segment_rules_apply_in_priority_order(expect):
    order_rows = [
        ("a", 90, 900, 1),
        ("b", 70, None, 1),
        ("c", 30, 500, 1),
        ("d", 20, 100, 1),
        ("e", 10, 0, 2),
    ]
    segments = [
        "High RTO / High LTV",
        "High RTO / Low LTV",
        "Low RTO / High LTV",
        "New Users",
        "Returning / Core",
    ]
    expect(
        policy.order_segments,
        make_scored_orders(
            "customer_lifetime_value historical_orders",
            *order_rows,
            ("f", 10, 0),
            ("unscored", None, 9_999, 1),
        ),
        "order_id rto_prob_p75 ltv_p75 segment",
        *(
            (order_id, 0.6, 500.0, segment)
            for order_id, segment in zip("abcdef", [*segments, "Other"])
        ),
    )


def test_flags_two_riskiest_cohorts_and_breaks_ties_by_name(expect):
    tables = make_scored_orders(
        "payment_method city_tier item_category",
        ("a", 80, "Prepaid", "Tier 1", "Toys"),
        ("b", 40, "CoD", "Tier 2", "Books"),
        ("c", 60, "CoD", "Tier 2", "Books"),
        ("d", 50, "CoD", "Tier 1", "Shoes"),
        ("e", 99, "CoD", None, "Shoes"),
    )
    expected = [
        (1, "Toys", 1, 0.8, True),
        (2, "Shoes", 1, 0.5, True),
        (3, "Books", 2, 0.5, False),
    ]
    expect(
        policy.static_fee_cohorts,
        tables,
        "risk_rank item_category orders mean_rto_prob in_top2_cohort",
        *expected,
    )


def test_band_gated_policy_and_rollout_steps(expect):
    # For an INR 500 order with an RTO probability of 0.5, the five interventions have expected profits of 0, 22.1, 47.7, 33 and 7.5.
    tables = make_scored_orders(
        "user_id payment_method order_value_inr customer_lifetime_value",
        ("a", 50, "U", "CoD", 500, 0),
        ("b", 50, "V", "CoD", 500, 900),
        ("c", 50, None, "Prepaid", 500, 0),
        ("d", 20, "U", "CoD", 1000, 0),
        ("e", 80, "W", "CoD", None, None),
    )
    expect(
        policy.band_gated_policy,
        tables,
        "order_id risk_band gated_intervention profit_gated profit_given_up",
        ("a", "High", "Fee_50_COD", 47.7, 0.0),
        ("b", "High", "Prepaid_Incentive", 33.0, 0.0),
        ("c", "High", "No_Friction", 0.0, 47.7),
        ("d", "Low", "No_Friction", 92.0, 20.86),
        ("e", "Very High", "No_Friction", None, None),
    )
    expect(
        policy.band_rollout_steps,
        tables,
        "rollout_step added_band eligible_orders treated_orders friction_orders friction_users expected_lost_orders "
        "expected_returns_avoided gain_inr step_gain_inr",
        (1, "Very High", 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (2, "High", 3, 3, 2, 1, 0.2, 0.645, 128.4, 128.4),
        (3, "Medium", 3, 3, 2, 1, 0.2, 0.645, 128.4, 0.0),
        (4, "Low", 4, 4, 3, 1, 0.3, 0.719, 149.26, 20.86),
    )


def test_refund_status_rules_apply_in_priority_order(expect):
    cases = {
        "a": ("RTO", 20, "LOST", 40),
        "b": ("RTO", 50, "LOST", 25),
        "c": ("RTO", 20, "LOST", 20),
        "d": ("RTO", 20, "DOOR", 10),
        "e": ("Delivered", 20, "LOST"),
        "f": ("RTO", 0, "LOST"),
    }
    expect(
        checkouts.fee_refund_reconciliation,
        {
            EVENTS: make_event_log(
                *(
                    (session_id, "U", None, 1, 500, *case)
                    for session_id, case in cases.items()
                )
            ),
            RETURN_REASONS: REASONS,
        },
        "order_session_id cause refund_due_inr outstanding_inr refund_status",
        ("a", "courier", 20, 0, "over_refunded"),
        ("b", "courier", 50, 25, "owed"),
        ("c", "courier", 20, 0, "settled"),
        ("d", "refusal", 0, 0, "goodwill"),
        ("e", None, 0, 0, "kept"),
    )


def test_return_losses_by_cause(expect):
    events = make_event_log(
        ("a", "U", None, 1, 1000, "RTO", 0, "LOST"),
        ("b", "U", None, 1, 4000, "RTO", 0, "lost"),
        ("c", "U", None, 1, 1000, "Delivered", 0, "DOOR"),
        ("d", "U", None, 1, 1000, "Delivered"),
        ("e", "U", None, 1, 1000, "Cancelled"),
        ("f", "U", None, 1, None, "RTO", 0, "DOOR"),
        ("g", "U", None, 1, "unreadable", "RTO", 0, "DOOR"),
    )
    requests = make_rows(
        "order_session_id item_category",
        *((session_id, "Toys") for session_id in "abcdef"),
    )
    expect(
        checkouts.return_loss_by_cause,
        {EVENTS: events, REQUESTS: requests, RETURN_REASONS: REASONS},
        "item_category cause rto_count resolved_orders rto_rate loss_inr loss_share",
        (None, "refusal", 1, 1, 1.0, 100.0, 0.2),
        ("Toys", None, 1, 4, 0.25, 260.0, 0.52),
        ("Toys", "courier", 1, 4, 0.25, 140.0, 0.28),
    )


def test_fee_audit_uses_latest_notice_at_or_before_order(expect):
    notices_by_session = {
        "a": [(1, "Fee_20_COD"), (2, "Fee_50_COD")],
        "b": [(1, "Fee_50_COD"), (1, "Fee_20_COD")],
        "c": [(1, "Fee_50_COD"), (1.5, 50)],
        "d": [(2.5, "Fee_50_COD")],
    }
    events = [make_event("free", "checkout_completed", 2, fee_charged_inr=0)]
    for session_id, notices in notices_by_session.items():
        events += [
            make_event(session_id, "checkout_completed", event_day, fee_charged_inr=50)
            for event_day in (2, 3)
        ]
        events += [
            make_event(
                session_id,
                "friction_ui_shown",
                event_day,
                intervention_type=intervention,
            )
            for event_day, intervention in notices
        ]
    expect(
        checkouts.undisclosed_fee_audit,
        {EVENTS: events},
        "order_session_id shown_intervention disclosure undisclosed_inr",
        ("a", "Fee_50_COD", "disclosed", 0),
        ("b", "Fee_20_COD", "above_shown", 30),
        ("c", None, "unreadable", None),
        ("d", None, "not_shown", 50),
    )


def test_seasonal_bands_use_latest_active_sale_period(expect):
    calendar = make_rows(
        "period_id valid_from valid_to low_max medium_max high_max",
        *[
            (9, day(2), None, 30, 60, 80),
            (1, day(4), day(6), 10, 20, 30),
            (2, day(4), day(5), 50, 70, 90),
        ],
    )
    order_rows = [
        (f"O{day_number}", 50, day(day_number)) for day_number in (1, 2, 4, 5, 6)
    ]
    expect(
        scores.seasonal_risk_bands,
        make_scored_orders("order_date", *order_rows, ("undated", 50))
        | {BAND_CALENDAR: calendar},
        "order_id period_id seasonal_band",
        *[
            ("O1", None, "High"),
            ("O2", 9, "Medium"),
            ("O4", 2, "Low"),
            ("O5", 1, "Very High"),
            ("O6", 9, "Medium"),
        ],
        ("undated", None, "High"),
    )


def test_experiment_population_keeps_users_in_first_assigned_arm(expect):
    events = make_event_log(
        ("a", "U", "Unassigned", 1),
        ("b", "U", "Variant", 2.9),
        ("c", "U", "Control", 3, 1000, "RTO", 50, None, 20),
        ("d", "V", "Control", 4, 1000, "Delivered"),
        ("e", "V", "Variant", 4, 1000, "Cancelled", 50),
        ("f", "V", "Control", 5, 1000),
        ("g", None, "Control", 5),
    )
    expect(
        experiment.experiment_population,
        {
            EVENTS: [
                *events,
                *make_checkout_events("h", "V", "Variant", 1, band="Medium"),
            ]
        },
        "order_session_id arm experiment_day in_readout net_profit_inr",
        ("b", "Variant", 2, False, 0.0),
        ("c", "Variant", 3, True, 10.0),
        ("d", "Control", 4, True, 120.0),
        ("e", "Control", 4, True, 0.0),
        ("f", "Control", 5, True, None),
    )


def test_repeat_purchase_requires_another_order_and_full_observation_window(expect):
    events = make_event_log(
        ("a", "U", "Control", 3, 500),
        ("b", "V", "Control", 3, 500),
        ("c", "W", "Variant", 20),
    )
    order_rows = make_rows(
        "order_id user_id order_date",
        *[
            ("Oa", "U", day(3.1)),
            ("x", "U", day(33.5)),
            ("y", "V", day(33)),
            ("z", "W", day(63)),
        ],
    )
    expect(
        experiment.repeat_purchase_rates,
        {EVENTS: events, ORDERS: order_rows},
        "arm horizon_days observed_users repeat_users repeat_rate",
        *[
            ("Control", 30, 2, 1, 0.5),
            ("Control", 60, 2, 2, 1.0),
            ("Variant", 30, 1, 0, 0.0),
        ],
        ("Variant", 60, 0, 0, None),
    )


def test_planned_sample_sizes(expect):
    # The four eligible orders have expected profits of 50, 150, 250 and 350.
    eligible_orders = [
        (f"O{i}", 50, f"U{i // 3}", 1000 * i, day(1)) for i in (1, 2, 3, 4)
    ]
    tables = make_scored_orders(
        "user_id order_value_inr order_date",
        *eligible_orders,
        ("safe", 45, "U0", 1000, day(2)),
    )
    size_columns = "eligible_orders orders_per_arm eligible_per_day duration_days"
    expected_independent = (4, 2617, 2, 2617, 129.0994, 10)
    expected_clustered = (4, 6280, 2, 6280, 2, 2.4)
    expect(
        experiment.sample_size_and_duration,
        tables,
        f"{size_columns} sd_profit_inr mde_inr",
        expected_independent,
    )
    expect(
        experiment.clustered_sample_size,
        tables,
        f"{size_columns} eligible_users design_effect",
        expected_clustered,
    )


def test_resizing_uses_all_eligible_traffic_but_only_control_profits(expect):
    # The control sessions have profits of 120, 240, 360 and 480.
    control_sessions = [
        (f"c{i}", f"U{i // 3}", "Control", 3, 1000 * i, "Delivered")
        for i in (1, 2, 3, 4)
    ]
    other_sessions = [
        ("a", "V", "Variant", 1, 90_000, "RTO"),
        ("b", "U0", "Unassigned", 1),
        ("c", "V", "Control", 14),
    ]
    expect(
        experiment.experiment_resizing,
        {
            EVENTS: make_event_log(
                *control_sessions, *other_sessions, ("too early", "U0", "Control", 0)
            )
        },
        "basis eligible_sessions eligible_per_day baseline_sessions baseline_users mean_profit_inr sd_profit_inr "
        "mde_inr design_effect sessions_per_arm duration_days end_date",
        ("day_3", 6, 2.0, 4, 2, 300, 154.9193, 15, 2.4, 4019, 4019, date(2036, 9, 3)),
        (
            "whole_log",
            7,
            0.5,
            4,
            2,
            300,
            154.9193,
            15,
            2.4,
            4019,
            16076,
            date(2069, 9, 7),
        ),
    )


@pytest.mark.parametrize(
    ("received", "abandoned", "gate"), [(2.9, 0, "WIDEN"), (3, 1, "HOLD")]
)
def test_ramp_gate_uses_only_data_received_before_cutoff(
    expect, received, abandoned, gate
):
    events = make_event_log(
        ("a", "U", "Control", 1.5, 500),
        ("b", "V", "Variant", 2),
        ("c", "W", "Variant", 3),
    )
    uninstalls = [(1, "U", "uninstall", day(2)), (2, "V", "uninstall", day(3))]
    tables = {
        EVENTS: [
            *events,
            make_event("b", "checkout_completed", 2.1, received=received),
        ],
        SIGNALS: make_rows("signal_id user_id signal_type signal_time", *uninstalls),
        TICKETS: make_rows(
            "ticket_id user_id topic opened_at",
            (1, "U", "cod_fee", day(1)),
            (2, "V", "cod_fee", day(2)),
        ),
    }
    expect(
        experiment.ramp_gate,
        tables,
        "guardrail control_units control_hits variant_units variant_hits z_score breached gate",
        ("abandonment", 1, 0, 1, abandoned, None, gate == "HOLD", gate),
        ("fee_contact", 1, 0, 1, 1, None, False, gate),
        ("uninstall", 1, 1, 1, 0, -1.41421, False, gate),
    )


def test_ramp_gate_requires_both_arms(expect):
    expect(
        experiment.ramp_gate,
        {EVENTS: make_event_log(("a", "U", "Control", 1))},
        "gate",
        *[("NO_DATA",)] * 3,
    )


def test_fee_chatter_accuracy_excludes_unlabeled_messages(expect):
    flagged_text = "My friend paid no fee"
    unflagged_text = "Where is my parcel"
    reviewed_messages = [
        (flagged_text, True),
        (flagged_text, False),
        (flagged_text, None),
        (unflagged_text, True),
        (None, True),
        (unflagged_text, False),
    ]
    expect(
        experiment.fee_chatter_accuracy,
        {
            REVIEWED_MESSAGES: make_rows(
                "message_text compares_fees", *reviewed_messages
            )
        },
        "channel messages comparing_messages flagged_messages precision recall",
        (None, 5, 3, 2, 0.5, 0.33333),
    )
