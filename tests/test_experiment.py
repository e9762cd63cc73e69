"""Test the experiment readout on data with known results. The support messages are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from doorstep.experiment.contamination import (
    evaluate_fee_mention_rule,
    count_fee_mentions,
)
from doorstep.experiment.design import ExperimentDesign
from doorstep.experiment.effects import estimate_primary_effect
from doorstep.experiment.guardrails import evaluate_hard_guardrails
from doorstep.experiment.verdict import launch_decision
from doorstep.plans import experiment
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.tables import REVIEWED_MESSAGES, SIGNALS, TICKETS
from tests.support import collect_by_key, create_df, collect_rows

MIDDAY = datetime(2025, 9, 10, 12)
WEEK = timedelta(hours=168)
INSTANT = timedelta(microseconds=1)


def sessions(spark, rows):
    """Create a DataFrame of readout sessions from (user, arm, profit, abandoned, start) tuples."""
    schema = (
        "order_session_id string, in_readout boolean, user_id string, experiment_variant string, "
        "net_profit_inr double, abandoned boolean, started_at timestamp_ntz"
    )
    return create_small_dataframe(
        spark, [(f"S{i}", True, *row) for i, row in enumerate(rows)], schema
    )


def create_uninstall_signals_df(spark, uninstalls):
    return create_df(
        spark,
        SIGNALS,
        [
            {"user_id": user, "signal_time": timestamp, "signal_type": "uninstall"}
            for user, timestamp in uninstalls
        ],
    )


def test_repeated_user_sessions_do_not_reduce_standard_error(spark):
    profits = [
        ("a", "Control", 0.0),
        ("b", "Control", 10.0),
        ("c", "Variant", 10.0),
        ("d", "Variant", 30.0),
    ]
    baseline, repeated = (
        estimate_primary_effect(
            sessions(spark, [(*row, False, MIDDAY) for row in profits] * n)
        ).first()
        for n in (1, 50)
    )
    assert (
        baseline.effect,
        baseline.std_error,
        baseline.relative_lift,
    ) == pytest.approx((15.0, (25 + 100) ** 0.5, 3.0))
    assert (
        repeated.std_error,
        repeated.control_sessions,
        repeated.control_users,
    ) == pytest.approx((baseline.std_error, 100, 2))


def test_constant_profit_has_zero_standard_error(spark):
    rows = [
        (f"{arm}{user}", arm, 107.4, False, MIDDAY)
        for arm in ("Control", "Variant")
        for user in range(9)
        for _ in range(user)
    ]
    assert estimate_primary_effect(sessions(spark, rows)).first().std_error == 0.0


def test_uninstall_attribution_window_is_exactly_one_week_from_any_weekday(spark):
    delays = {
        "Variant": [timedelta(0), WEEK / 2, WEEK],
        "Control": [-INSTANT, WEEK + INSTANT, 2 * WEEK - INSTANT],
    }
    users = [
        (f"{arm}{day}{delay}", arm, MIDDAY + timedelta(days=day), delay)
        for arm in delays
        for delay in delays[arm]
        for day in range(7)
    ]
    sessions_df = sessions(
        spark, [(user, arm, 0.0, False, start) for user, arm, start, _ in users]
    )
    uninstalls_df = create_uninstall_signals_df(
        spark, [(user, start + delay) for user, _, start, delay in users] * 2
    )
    row = collect_by_key(
        evaluate_hard_guardrails(sessions_df, uninstalls_df), "guardrail"
    )["uninstall"]
    assert (row["variant_hits"], row["control_hits"], row["breached"]) == (21, 0, True)


@pytest.mark.parametrize(
    ("needed", "gain", "extra_abandoned", "uninstalled", "decision"),
    [
        (100, 50.0, 2, 0, "GO"),
        (101, 50.0, 0, 0, "ITERATE"),
        (100, 0.5, 0, 0, "NO-GO"),
        (100, 50.0, 3, 0, "NO-GO"),
        (100, 50.0, 0, 10, "NO-GO"),
    ],
)
def test_launch_decision(spark, needed, gain, extra_abandoned, uninstalled, decision):
    control = [
        (f"c{user}", "Control", float(user), user < 5, MIDDAY) for user in range(100)
    ]
    variant = [
        (f"v{user}", "Variant", user + gain, user < 5 + extra_abandoned, MIDDAY)
        for user in range(100)
    ]
    uninstalls_df = create_uninstall_signals_df(
        spark, [(f"v{user}", MIDDAY) for user in range(uninstalled)]
    )
    decision_df = launch_decision(
        sessions(spark, control + variant),
        uninstalls_df,
        ExperimentDesign(sessions_per_arm=needed),
    )
    assert decision_df.first().decision == decision


def test_fee_mentions_are_counted_by_day_and_arm(spark):
    messages = [
        ("v", "my friend paid no fee"),
        ("v", "hello\nwhy does only me get this charge"),
        ("v", "remove the fee"),
        ("v", None),
        ("c", "where is my parcel"),
        (None, "some people are charged extra"),
    ]
    tickets = [
        {
            "ticket_id": ticket_id,
            "user_id": user,
            "opened_at": MIDDAY,
            "message_text": text,
        }
        for ticket_id, (user, text) in enumerate(messages)
    ]
    arms_df = create_small_dataframe(
        spark, [("v", "Variant"), ("c", "Control")], "user_id string, arm string"
    )
    assert {
        tuple(row.values())
        for row in collect_rows(
            count_fee_mentions(create_df(spark, TICKETS, tickets), arms_df)
        )
    } == {
        (date(2025, 9, 10), "Variant", 4, 3, 2, 1, 0.5, 0),
        (date(2025, 9, 10), "Control", 1, 0, 0, 0, 0.0, None),
        (date(2025, 9, 10), "Not enrolled", 1, 1, 1, 0, 1.0, 5),
    }


def test_fee_mention_report_covers_every_ticket(spark, shop):
    daily_counts = collect_rows(experiment.fee_chatter_in_tickets(spark, shop))
    ticket_count, fee_mention_count, fee_comparison_count = (
        sum(row[name] for row in daily_counts)
        for name in ("tickets", "fee_tickets", "chatter_tickets")
    )
    assert (
        TICKETS.read(spark, shop).count()
        == ticket_count
        > fee_mention_count
        > fee_comparison_count
        > 0
    )


def test_fee_mention_rule_precision_and_recall_on_holdout_messages(spark, large_shop):
    # Exclude even-numbered messages to avoid leakage: some were used to build the keyword lists.
    reviewed_df = REVIEWED_MESSAGES.read(spark, large_shop)
    dev_df = reviewed_df.filter("message_id % 2 = 0")
    holdout_df = reviewed_df.filter("message_id % 2 = 1").join(
        dev_df, "message_text", "left_anti"
    )
    (metrics,) = collect_rows(
        evaluate_fee_mention_rule(
            holdout_df.selectExpr("'all' as channel", "message_text", "compares_fees")
        )
    )
    assert (
        metrics["messages"] > 1_000
        and metrics["precision"] > 0.9
        and metrics["recall"] > 0.85
    )
