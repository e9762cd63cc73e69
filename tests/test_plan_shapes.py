"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest

from doorstep.operators.refusals import get_reported_refusals, build_review_queue
from doorstep.plans.catalog import get_all_queries
from doorstep.sources.tables import EVENTS, RETURN_REASONS
from tests.support import get_physical_plan

# Each parse has two from_json calls: the fast path and a fallback for potentially malformed payloads.
READS_PER_PARSE = 2


@pytest.fixture
def plan_of(spark, small_shop, tiny_tasks):
    return lambda name: get_physical_plan(get_all_queries()[name](spark, small_shop))


def count_plan_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("top_risk_cohorts", 1, 1),
        ("base_rto_rates", 1, 1),
        ("order_field_audit", 1, 1),
        ("rolling_rto_rate_by_tier", 1, 2),
        ("cod_gap_adjusted", 1, 2),
        ("stratified_split", 1, 0),
        ("standardized_features", 1, 0),
        ("best_action_per_order", 1, 0),
        ("band_rollout_steps", 1, 2),
        ("experiment_resizing", 2, 5),
        ("checkout_funnel", 1, 2),
        ("cross_exposed_users", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (scans, shuffles)


def test_reports_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<city_tier:string,payment_method:string,rto_status:boolean>"
        in plan_of("rto_loss_report")
    )
    assert "EqualTo(event_name,rto_risk_scored)" in plan_of("sticky_arm_assignment")


@pytest.mark.parametrize(
    ("name", "parses"),
    [("checkout_funnel", 0), ("app_version_gate", 1), ("checkout_session_log", 4)],
)
def test_parses_only_required_payloads_once_each(plan_of, name, parses):
    assert plan_of(name).count("from_json(") == READS_PER_PARSE * parses


@pytest.mark.parametrize(
    "name",
    [
        "checkout_session_log",
        "primary_metric_effect",
        "experiment_population",
        "ramp_exposure",
    ],
)
def test_session_and_user_queries_have_no_window_operators(plan_of, name):
    assert count_plan_operators(plan_of(name), "Window") == 0


def test_session_log_does_not_sort_or_shuffle_raw_payloads(plan_of):
    sort_and_exchange_nodes = re.findall(
        r"^\(\d+\) (?:Sort|Exchange)\n.*", plan_of("checkout_session_log"), re.MULTILINE
    )
    assert sort_and_exchange_nodes and not any(
        "payload" in node for node in sort_and_exchange_nodes
    )


def test_review_queue_applies_window_group_limit_before_shuffle(spark, small_shop):
    refusals = get_reported_refusals(
        EVENTS.read(spark, small_shop), RETURN_REASONS.read(spark, small_shop)
    )
    assert "row_number(), 3, Partial" in get_physical_plan(build_review_queue(refusals))
