"""Aggregate reports on policy results. Unless stated otherwise, the input is the output of ``policies.apply_policies``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    mode,
    try_divide,
    when,
)

from doorstep.functions.bands import BANDS, risk_band
from doorstep.functions.columns import (
    explode_records,
    first_match,
    named_struct,
    sum_or_zero,
    total,
)
from doorstep.functions.economics import (
    FEE_20,
    HARSH_ACTIONS,
    NO_FRICTION,
    PREPAID_INCENTIVE,
    DEFAULT_ECONOMICS,
    Economics,
)
from doorstep.operators.policies import apply_policies, compute_cutoffs
from doorstep.operators.summaries import build_aggregate_report, append_null_row

POLICY_PROFIT_COLUMNS = {
    "No Intervention": "profit_no_intervention",
    "Static Fee": "profit_static_fee50",
    "Dynamic": "profit_dynamic",
}
POLICY_ACTION_COLUMNS = {
    "Static Fee": "static_intervention",
    "Dynamic": "dynamic_intervention",
    "Dynamic Without Guardrail": "unconstrained_intervention",
}

# Multipliers applied to the assumed conversion drop and return reduction in the sensitivity analysis.
DROP_FACTORS = (0.5, 0.75, 1.0, 1.5, 2.0)
REDUCTION_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)
LOSS_TOLERANCE = 1e-6

# Discount in INR offered for prepayment.
PREPAID_DISCOUNT = 30


def policy_comparison(results_df: DataFrame) -> DataFrame:
    """Return each policy's total and mean expected profit and its lift over the no-intervention baseline."""
    baseline = F.sum("profit_no_intervention")
    return build_aggregate_report(
        results_df,
        (
            named_struct(
                policy=policy,
                orders=count("*"),
                total_expected_profit_inr=F.sum(profit_col),
                profit_per_order_inr=avg(profit_col),
                incremental_profit_vs_baseline_inr=F.sum(profit_col) - baseline,
                incremental_pct=try_divide(
                    100 * (F.sum(profit_col) - baseline), baseline
                ),
            )
            for policy, profit_col in POLICY_PROFIT_COLUMNS.items()
        ),
    )


def intervention_mix(
    results_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return each action's share of orders and the number of orders the guardrail reassigned to it.

    Also accepts the output of ``policies.select_best_actions``.
    """

    def build_action_stats(action_name: str) -> Column:
        is_selected = col("dynamic_intervention") == action_name
        return named_struct(
            dynamic_intervention=action_name,
            orders=count_if(is_selected),
            share_pct=try_divide(100 * count_if(is_selected), count("*")),
            guardrail_orders=count_if(is_selected & col("guardrail_triggered")),
        )

    mix_df = build_aggregate_report(
        results_df, (build_action_stats(action.name) for action in economics.actions)
    )
    return mix_df.filter(col("orders") > 0).orderBy(desc("orders"))


def segment_summary(results_df: DataFrame) -> DataFrame:
    """Summarize risk, lifetime value, profit lift and the most common action for each customer segment."""
    return results_df.groupBy("segment").agg(
        count("*").alias("orders"),
        avg("rto_prob").alias("avg_rto_prob"),
        avg("customer_lifetime_value").alias("avg_ltv"),
        avg("profit_no_intervention").alias("profit_no_intervention"),
        avg("profit_dynamic").alias("profit_dynamic"),
        avg(col("profit_dynamic") - col("profit_no_intervention")).alias(
            "profit_lift_per_order"
        ),
        mode("dynamic_intervention", deterministic=True).alias(
            "most_common_intervention"
        ),
    )


def harsh_hits(results_df: DataFrame) -> DataFrame:
    """Count the top-quartile LTV orders and distinct users assigned one of ``HARSH_ACTIONS`` by each policy."""
    harsh_action_counts = (
        count_if(col(action_col).isin(*HARSH_ACTIONS)).alias(action_col)
        for action_col in POLICY_ACTION_COLUMNS.values()
    )
    per_user_df = (
        results_df.filter("high_ltv")
        .groupBy("user_id")
        .agg(count("*").alias("orders"), *harsh_action_counts)
    )
    return build_aggregate_report(
        per_user_df,
        (
            named_struct(
                policy=policy,
                high_ltv_orders=sum_or_zero("orders"),
                orders_hit=sum_or_zero(action_col),
                users_hit=count(when(col(action_col) > 0, col("user_id"))),
            )
            for policy, action_col in POLICY_ACTION_COLUMNS.items()
        ),
    )


def analyze_sensitivity(
    results_df: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    drop_factors: Sequence[float] = DROP_FACTORS,
    reduction_factors: Sequence[float] = REDUCTION_FACTORS,
) -> DataFrame:
    """Recompute profit with scaled conversion drops and return reductions, holding each order's action fixed."""

    def lookup_action_params(action_col: str) -> Column:
        return first_match(
            (
                col(action_col) == action.name,
                named_struct(**asdict(action) | {"fee": float(action.fee)}),
            )
            for action in economics.actions
        )

    def compute_scenario_profit(action_params: Column) -> Column:
        conversion = economics.conversion(
            action_params["conversion_drop"] * col("drop_factor")
        )
        risk = economics.remaining_risk(
            col("rto_prob"), action_params["return_reduction"] * col("reduction_factor")
        )
        fee = action_params["fee"] * when(action_params["is_deposit"], risk).otherwise(
            1
        )
        return economics.expected_profit(col("order_value_inr"), conversion, risk, fee)

    scenarios = explode_records(
        named_struct(drop_factor=float(drop), reduction_factor=float(reduction))
        for drop, reduction in product(drop_factors, reduction_factors)
    )
    profits_df = (
        append_null_row(results_df)
        .withColumns(
            {
                "static": lookup_action_params("static_intervention"),
                "dynamic": lookup_action_params("dynamic_intervention"),
            }
        )
        .select(
            "order_value_inr",
            "rto_prob",
            "profit_no_intervention",
            "static",
            "dynamic",
            scenarios,
        )
        .withColumns(
            {
                policy: compute_scenario_profit(col(policy))
                for policy in ("static", "dynamic")
            }
        )
    )
    is_below_baseline = col("profit_no_intervention") - col("dynamic") > LOSS_TOLERANCE
    return profits_df.groupBy("drop_factor", "reduction_factor").agg(
        sum_or_zero("profit_no_intervention").alias("baseline_total"),
        sum_or_zero("static").alias("static_total"),
        sum_or_zero("dynamic").alias("dynamic_total"),
        count_if(is_below_baseline).alias("dynamic_losing_orders"),
    )


def build_accounting_variants(
    base: Economics = DEFAULT_ECONOMICS,
) -> dict[str, Economics]:
    """Return the standard profit model and variants that each relax one simplifying assumption."""

    def override_action(action_name: str, **overrides: float) -> Economics:
        actions = (
            replace(action, **overrides) if action.name == action_name else action
            for action in base.actions
        )
        return replace(base, actions=tuple(actions))

    return {
        "standard": base,
        "incentive_costs_its_discount": override_action(
            PREPAID_INCENTIVE, fee=-PREPAID_DISCOUNT
        ),
        "small_fee_returned_on_delivery": override_action(FEE_20, is_deposit=True),
        "incentive_raises_conversion": replace(base, max_conversion=float("inf")),
        "returns_lose_their_margin": replace(base, margin_lost_on_return=True),
    }


def compare_policies_by_accounting(
    scored_df: DataFrame, variants: Mapping[str, Economics]
) -> DataFrame:
    """Compare policies under each profit model, reselecting actions each time. Expects materialized scored orders."""
    cutoffs = compute_cutoffs(scored_df)
    report_dfs = (
        policy_comparison(apply_policies(scored_df, economics, cutoffs)).select(
            lit(name).alias("accounting"), "*"
        )
        for name, economics in variants.items()
    )
    return reduce(DataFrame.union, report_dfs)


def simulate_rollout(
    results_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return the cumulative impact of rolling out the dynamic policy, one row per risk band, riskiest first.

    Orders are aggregated per user with a column for each band, so one pass gives both totals and distinct user counts.
    """
    bands = BANDS[::-1]
    selected_action = col("dynamic_intervention")
    risk = col("rto_prob")
    conversion_drop = first_match(
        (selected_action == action.name, action.conversion_drop)
        for action in economics.actions
    )
    return_reduction = first_match(
        (selected_action == action.name, action.return_reduction)
        for action in economics.actions
    )
    conversion = economics.conversion(conversion_drop)
    returns_avoided = economics.remaining_risk(
        risk, 0.0
    ) - conversion * economics.remaining_risk(risk, return_reduction)
    measures = {
        "eligible_orders": lit(1),
        "treated_orders": (selected_action != NO_FRICTION).cast("int"),
        "friction_orders": (~selected_action.isin(NO_FRICTION, PREPAID_INCENTIVE)).cast(
            "int"
        ),
        "expected_lost_orders": 1 - conversion,
        "expected_returns_avoided": returns_avoided,
        "gain_inr": col("profit_dynamic") - col("profit_no_intervention"),
    }
    orders_df = results_df.dropna(subset="order_value_inr").withColumns(
        measures | {"band": risk_band(col("live_score"))}
    )
    per_user_df = orders_df.groupBy("user_id").agg(
        *(
            sum_or_zero(when(col("band") == band, col(name))).alias(f"{name}_{index}")
            for name, (index, band) in product(measures, enumerate(bands))
        )
    )

    def build_step_stats(step_index: int) -> Column:
        cumulative_measures = {
            name: total(col(f"{name}_{index}") for index in range(step_index + 1))
            for name in measures
        }
        sum_exprs = [
            (name, sum_or_zero(value)) for name, value in cumulative_measures.items()
        ]
        return named_struct(
            rollout_step=step_index + 1,
            added_band=bands[step_index],
            **dict(sum_exprs[:3]),
            friction_users=count(
                when(cumulative_measures["friction_orders"] > 0, col("user_id"))
            ),
            **dict(sum_exprs[3:]),
            step_gain_inr=sum_or_zero(f"gain_inr_{step_index}"),
        )

    return build_aggregate_report(per_user_df, map(build_step_stats, range(len(bands))))
