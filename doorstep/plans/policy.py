"""Queries for intervention profit and policy comparison on scored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs import interventions
from doorstep.jobs.chain import (
    SCORE_COLUMNS,
    PolicyPipeline,
    run_interventions_with_saved_model,
)
from doorstep.operators import actions, policies, policy_reports
from doorstep.plans.inputs import scored_orders
from doorstep.sources.scratch import make_scratch_path
from doorstep.sources.tables import ORDERS, SCORES


def _load_policy_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.materialize_policy_inputs(scored_orders(spark, data_dir))


def _load_treated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.apply_policies(_load_policy_inputs(spark, data_dir))


def _compute_intervention_results(
    orders: DataFrame, scores: DataFrame | None
) -> DataFrame:
    outputs = interventions.run(
        orders, scores, make_scratch_path(orders.sparkSession, "interventions")
    )
    return outputs[interventions.RESULTS].select("order_id", *policies.RESULT_COLUMNS)


def expected_profit_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected profit of all five interventions for each scored order."""
    return actions.compute_expected_profit_by_action(scored_orders(spark, data_dir))


def best_action_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's most profitable intervention and flag overrides by the lifetime value (LTV) guardrail."""
    return policies.select_best_actions(_load_policy_inputs(spark, data_dir))


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored order a customer segment based on return risk and lifetime value."""
    return policies.segment_orders(_load_policy_inputs(spark, data_dir))


def static_fee_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohorts by mean predicted risk and flag the two targeted by the static fee."""
    return policies.rank_fee_cohorts(scored_orders(spark, data_dir))


def band_gated_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's action and forgone profit when only high-risk cash-on-delivery orders are treated."""
    return policies.apply_band_gated_policy(_load_policy_inputs(spark, data_dir))


def quartile_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper-quartile thresholds of lifetime value and risk in a single pass."""
    return policies.estimate_upper_quartiles(scored_orders(spark, data_dir))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected profit under no intervention, a static fee on two cohorts, and the per-order policy."""
    return policy_reports.policy_comparison(_load_treated_orders(spark, data_dir))


def intervention_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders assigned to each intervention by the per-order policy."""
    return policy_reports.intervention_mix(best_action_per_order(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk, value, profit lift and the most common intervention for each customer segment."""
    return policy_reports.segment_summary(_load_treated_orders(spark, data_dir))


def high_ltv_harsh_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-LTV customers and orders that would receive a harsh action under each policy."""
    return policy_reports.harsh_hits(_load_treated_orders(spark, data_dir))


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policy totals across 25 scenarios that vary the assumed customer response."""
    return policy_reports.analyze_sensitivity(_load_treated_orders(spark, data_dir))


def policy_comparison_by_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies under stricter accounting for the incentive, the small fee and the margin on returns."""
    variants = policy_reports.build_accounting_variants()
    return policy_reports.compare_policies_by_accounting(
        _load_policy_inputs(spark, data_dir), variants
    )


def band_rollout_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the profit lift and customer friction of a band-by-band rollout, highest risk first."""
    return policy_reports.simulate_rollout(_load_treated_orders(spark, data_dir))


def intervention_results_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intervention job on the live scores and return each order's segment, profits and action."""
    return _compute_intervention_results(
        ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir)
    )


def intervention_results_without_scores(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the intervention job without scores, falling back to heuristic risk for all orders."""
    return _compute_intervention_results(ORDERS.read(spark, data_dir), None)


def orders_to_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export, risk and intervention jobs in sequence and return the policy comparison on the test set."""
    return PolicyPipeline(spark, make_scratch_path(spark, "policy-chain")).run(
        ORDERS.read(spark, data_dir)
    )


def shipped_model_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, score all orders with it, and return each order's segment, profits and action."""
    outputs = run_interventions_with_saved_model(
        ORDERS.read(spark, data_dir), make_scratch_path(spark, "production")
    )
    return (
        outputs[interventions.RESULTS]
        .select("order_id", *SCORE_COLUMNS, *policies.RESULT_COLUMNS)
        .drop("rto_prob")
    )
