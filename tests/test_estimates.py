"""Check that approximate queries stay within their error bounds relative to exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from doorstep.experiment.design import ExperimentDesign, assign_arms
from doorstep.operators import policies, telemetry
from doorstep.plans import checkouts, experiment, policy, streams
from doorstep.plans.catalog import load_sql_definition
from doorstep.sources.tables import EVENTS
from tests.support import collect_by_key, query_duckdb_rows


@pytest.fixture(params=["shop", "awkward_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile, rank_error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_quartiles(spark, any_shop):
    orders = query_duckdb_rows(load_sql_definition("scored_orders"), any_shop)
    estimates = collect_by_key(
        policy.quartile_thresholds_approx(spark, any_shop), "measure"
    )
    assert set(estimates) == {
        "customer_lifetime_value",
        "live_score",
        "shadow_probability",
    }
    for measure, row in estimates.items():
        values = [order[measure] for order in orders if order[measure] is not None]
        assert row["value_count"] == len(values)
        if values:
            assert_near_rank(row["approx_p75"], values, 0.75, 0.001)
        else:
            assert row["approx_p75"] is None


def test_approximate_quartiles_over_many_partitions(spark):
    orders_df = spark.range(0, 400_000, 1, 32).selectExpr(
        "id as customer_lifetime_value", "id as live_score", "id as shadow_probability"
    )
    assert_near_rank(
        policies.estimate_upper_quartiles(orders_df).first().approx_p75,
        range(400_000),
        0.75,
        0.001,
    )


def test_hourly_latency(spark, any_shop):
    latencies_by_hour = defaultdict(list)
    for event in query_duckdb_rows(load_sql_definition("typed_events"), any_shop):
        if event["latency_ms"] is not None:
            latencies_by_hour[
                event["event_time"].replace(minute=0, second=0, microsecond=0)
            ].append(event["latency_ms"])
    metrics = collect_by_key(
        streams.scoring_latency_stream(spark, any_shop), "hour_start"
    )
    assert set(metrics) == set(latencies_by_hour)
    for hour, latencies in latencies_by_hour.items():
        assert metrics[hour]["timed_calls"] == len(latencies)
        assert metrics[hour]["over_budget_calls"] == sum(
            latency >= 150 for latency in latencies
        )
        assert_near_rank(metrics[hour]["approx_p95_ms"], latencies, 0.95, 0.01)


def test_friction_reach(spark, any_shop):
    exposed_users = defaultdict(set)
    for event in query_duckdb_rows(load_sql_definition("typed_events"), any_shop):
        if event["event_name"] == "friction_ui_shown" and None not in (
            event["user_id"],
            event["intervention_type"],
        ):
            exposed_users[event["intervention_type"], event["event_time"].date()].add(
                event["user_id"]
            )
    reach = collect_by_key(
        checkouts.friction_reach_approx(spark, any_shop),
        "intervention_type",
        "event_day",
    )
    assert set(reach) == set(exposed_users)
    for (action, day), row in reach.items():
        cumulative_users = set().union(
            *(
                users
                for key, users in exposed_users.items()
                if key[0] == action and key[1] <= day
            )
        )
        assert row["daily_users"] == pytest.approx(
            len(exposed_users[action, day]), rel=0.05, abs=2
        )
        assert row["users_so_far"] == pytest.approx(
            len(cumulative_users), rel=0.05, abs=2
        )


def test_high_cardinality_reach_is_unchanged_by_returning_users_and_duplicates(spark):
    events_df = spark.range(400_000).selectExpr(
        "'friction_ui_shown' as event_name",
        "timestamp_ntz '2025-09-01' + make_dt_interval(int(id div 100000)) as event_time",
        "string(id % if(id < 200000, 100000, 150000)) as user_id",
        """'{"intervention_type": "Fee_20_COD"}' as payload""",
    )
    daily_reach = (
        telemetry.estimate_friction_reach(events_df.coalesce(1))
        .orderBy("event_day")
        .collect()
    )
    assert (daily_reach[2].daily_users, daily_reach[2].users_so_far) == pytest.approx(
        (100_000, 150_000), rel=0.05
    )
    assert (daily_reach[1].users_so_far, daily_reach[3].users_so_far) == (
        daily_reach[0].daily_users,
        daily_reach[2].users_so_far,
    )
    assert (
        telemetry.estimate_friction_reach(events_df.union(events_df).repartition(5))
        .orderBy("event_day")
        .collect()
        == daily_reach
    )


def test_arm_assignment_is_balanced_and_covers_all_eligible_users(spark, any_shop):
    eligibility_filter = "event_name = 'rto_risk_scored' AND risk_band IN ('High', 'Very High') AND user_id IS NOT NULL"
    users = sorted(
        row["user_id"]
        for row in query_duckdb_rows(
            f"SELECT DISTINCT user_id FROM checkout_events WHERE {eligibility_filter}",
            any_shop,
        )
    )
    assignments = collect_by_key(
        experiment.sticky_arm_assignment(spark, any_shop), "user_id"
    )
    assert sorted(assignments) == users
    for row in assignments.values():
        assert 0 <= row["user_bucket"] < 100
        assert (row["arm"] == "Variant", row["in_ramp_group"]) == (
            row["user_bucket"] < 50,
            row["user_bucket"] < 5,
        )
    for group in (users, users[: len(users) // 2], users[len(users) // 2 :]):
        size = len(group)
        assert (
            abs(sum(assignments[user]["arm"] == "Variant" for user in group) - size / 2)
            <= 2 * math.sqrt(size) + 1
        )
        assert (
            abs(sum(assignments[user]["in_ramp_group"] for user in group) - size / 20)
            <= math.sqrt(size) + 2
        )


def test_bucket_depends_only_on_user_and_experiment(spark, shop):
    events_df = EVENTS.read(spark, shop)
    all_assignments = collect_by_key(assign_arms(events_df), "user_id")
    recent_assignments = collect_by_key(
        assign_arms(events_df.filter("event_time > '2025-10-10'").repartition(3)),
        "user_id",
    )
    assert recent_assignments and all(
        all_assignments[user] == row for user, row in recent_assignments.items()
    )
    assert (
        collect_by_key(
            assign_arms(events_df, ExperimentDesign(name="follow-up")), "user_id"
        )
        != all_assignments
    )
