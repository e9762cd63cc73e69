"""Test the profit model, action selection and the intervention job."""

import logging

import pytest

from doorstep.jobs import interventions
from doorstep.operators import policy_reports
from doorstep.operators.actions import compute_expected_profit_by_action
from doorstep.operators.policies import RESULT_COLUMNS, select_best_actions
from doorstep.plans import policy
from doorstep.plans.catalog import load_sql_definition
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.tables import ORDERS, SCORES
from doorstep.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    query_duckdb_rows,
)


def create_scored_orders_df(spark, *orders):
    rows = [(order_id, *order) for order_id, order in enumerate(orders)]
    return create_small_dataframe(
        spark,
        rows,
        "order_id int, order_value_inr bigint, rto_prob double, customer_lifetime_value bigint",
    )


@pytest.mark.parametrize(
    ("accounting", "value", "risk", "profits"),
    [
        ("standard", 1000, 0.2, [92.0, 100.44, 112.86, 107.4, 15.0]),
        ("standard", 6500, 0.5, [600.0, 555.2, 512.1, 699.0, 97.5]),
        ("standard", None, 0.5, [None] * 5),
        ("incentive_costs_its_discount", 1000, 0.2, [92.0, 100.44, 112.86, 77.4, 15.0]),
        (
            "small_fee_returned_on_delivery",
            1000,
            0.2,
            [92.0, 85.4585, 112.86, 107.4, 15.0],
        ),
        (
            "incentive_raises_conversion",
            1000,
            0.2,
            [92.0, 100.44, 112.86, 116.022, 15.0],
        ),
        ("returns_lose_their_margin", 1000, 0.2, [56.0, 71.37, 90.18, 91.2, 15.0]),
    ],
)
def test_expected_profit(spark, accounting, value, risk, profits):
    profit_by_action = compute_expected_profit_by_action(
        create_scored_orders_df(spark, (value, risk, 0)),
        policy_reports.build_accounting_variants()[accounting],
    )
    assert [
        row["expected_profit"] for row in collect_rows(profit_by_action)
    ] == pytest.approx(profits)


def test_guardrail_overrides_harsh_actions_for_high_ltv_customers(spark):
    cases = {
        (1000, 0.2, 0): ("Fee_50_COD", False),
        (6500, 0.5, 0): ("Prepaid_Incentive", False),
        (150, 0.9, None): ("COD_Restriction", False),
        (6500, 0.0, 0): ("No_Friction", False),
        (None, 0.9, 0): ("No_Friction", False),
        (1000, 0.2, 900): ("Prepaid_Incentive", True),
        (450, 0.1, 900): ("Fee_20_COD", True),
        (150, 0.9, 900): ("Prepaid_Incentive", True),
    }
    best_actions = collect_by_key(
        select_best_actions(create_scored_orders_df(spark, *cases)), "order_id"
    )
    actual = [
        (
            best_actions[order_id]["dynamic_intervention"],
            best_actions[order_id]["guardrail_triggered"],
        )
        for order_id in sorted(best_actions)
    ]
    assert actual == list(cases.values())


def test_accounting_variants_change_profit_in_expected_direction(spark, small_shop):
    rows = collect_by_key(
        policy.policy_comparison_by_accounting(spark, small_shop),
        "accounting",
        "policy",
    )
    standard_rows = [
        {name: row[name] for name in list(row)[1:]}
        for key, row in rows.items()
        if key[0] == "standard"
    ]
    assert_same_rows(
        standard_rows,
        query_duckdb_rows(load_sql_definition("policy_comparison"), small_shop),
    )
    dynamic_profit = {
        accounting: row["total_expected_profit_inr"]
        for (accounting, name), row in rows.items()
        if name == "Dynamic"
    }
    assert (
        dynamic_profit["incentive_costs_its_discount"]
        < dynamic_profit["standard"]
        < dynamic_profit["incentive_raises_conversion"]
    )
    assert dynamic_profit["returns_lose_their_margin"] < dynamic_profit["standard"]
    assert all(
        row["incremental_pct"] >= 0
        for (_, name), row in rows.items()
        if name == "Dynamic"
    )


def test_job_writes_reports_and_overwrites_previous_run(
    spark, small_shop, tmp_path, caplog
):
    orders = ORDERS.read(spark, small_shop)
    with caplog.at_level(logging.WARNING):
        fallback = interventions.run(orders, None, tmp_path)
    assert (
        "heuristic" in caplog.text
        and fallback["basis"].first().risk_source == "heuristic"
    )
    assert fallback["results"].count() == orders.count()

    outputs = interventions.run(orders, SCORES.read(spark, small_shop), tmp_path)
    stored_results = VersionedTable(spark, tmp_path / "results").read()
    assert stored_results.columns == [*ORDERS.columns, *RESULT_COLUMNS]
    assert (
        stored_results.count()
        == outputs["policy_comparison"].first().orders
        < orders.count()
    )
    for report, query in {
        "policy_comparison": "policy_comparison",
        "intervention_mix": "intervention_mix",
        "segment_summary": "segment_summary",
        "harsh_hits": "high_ltv_harsh_hits",
    }.items():
        assert_same_rows(
            collect_rows(outputs[report]),
            query_duckdb_rows(load_sql_definition(query), small_shop),
        )
