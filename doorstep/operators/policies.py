"""Intervention policies for scored orders: no intervention, a static fee on the riskiest cohorts, or a per-order action.

A scored order is an order row with a non-null ``rto_prob``. Global cutoffs are computed in one pass over a few
columns, after which every policy is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, struct, when

from doorstep.functions.bands import is_elevated, risk_band
from doorstep.functions.columns import first_match, is_true, named_struct
from doorstep.functions.economics import (
    FEE_50,
    NO_FRICTION,
    PREPAID_INCENTIVE,
    DEFAULT_ECONOMICS,
    Economics,
)
from doorstep.functions.orders import NEW, RETURNING, is_cod, user_stage
from doorstep.operators.actions import ActionProfitModel, meets_cutoff
from doorstep.operators.ordered import (
    UPPER_QUARTILE,
    quantile,
    rank_values,
    with_running_totals,
    compute_upper_quartile,
)
from doorstep.operators.summaries import build_aggregate_report
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize, materialize_as_parquet

FEE_COHORT_COLUMNS = ("payment_method", "city_tier", "item_category")
FEE_COHORT_COUNT = 2

# Many orders share a probability; floating-point error must not put them on different sides of the cutoff.
PROBABILITY_TOLERANCE = 1e-12

# Per-order output columns of ``apply_policies``.
RESULT_COLUMNS = (
    "rto_prob",
    "segment",
    "profit_no_intervention",
    "in_top2_cohort",
    "profit_static_fee50",
    "dynamic_intervention",
    "profit_dynamic",
)


@dataclass(frozen=True)
class Cutoffs:
    """Order-level thresholds for high risk and high lifetime value (LTV), and the cohorts the static fee targets."""

    rto_prob_p75: float | None
    ltv_p75: float | None
    fee_cohorts: tuple[dict[str, str], ...]


def with_live_scores(orders_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return the orders that have a live model score, with the score scaled to a probability as ``rto_prob``."""
    live_scores_df = scores_df.filter(col("live_score").isNotNull())
    return orders_df.join(live_scores_df, "order_id").withColumn(
        "rto_prob", col("live_score") / 100
    )


def materialize_policy_inputs(scored_df: DataFrame) -> DataFrame:
    """Materialize the policy input columns so that the cutoffs and the result share one join with the scores."""
    numeric_cols = (
        "order_value_inr",
        "customer_lifetime_value",
        "historical_orders",
        "live_score",
        "rto_prob",
    )
    return materialize_as_parquet(
        scored_df.select("order_id", "user_id", *FEE_COHORT_COLUMNS, *numeric_cols),
        "scored-orders",
    )


def _cohort_risk_aggregates() -> list[Column]:
    return [count("*").alias("orders"), avg("rto_prob").alias("mean_rto_prob")]


def _risk_sort_order() -> list[Column]:
    """Return sort keys for descending mean risk, rounded to nine decimals so summation order cannot change a rank."""
    return [F.round("mean_rto_prob", 9).desc(), *map(col, FEE_COHORT_COLUMNS)]


def rank_fee_cohorts(scored_df: DataFrame) -> DataFrame:
    """Rank all cohorts by mean predicted risk and flag those targeted by the static fee."""
    cohorts_df = (
        scored_df.dropna(subset=FEE_COHORT_COLUMNS)
        .groupBy(*FEE_COHORT_COLUMNS)
        .agg(*_cohort_risk_aggregates())
    )
    ranked_df = with_running_totals(
        materialize(cohorts_df.withColumn("place", lit(1))),
        [],
        _risk_sort_order(),
        ["place"],
    )
    rank = col("running_place").cast("int")
    return ranked_df.select(
        *cohorts_df.columns,
        rank.alias("risk_rank"),
        (rank <= FEE_COHORT_COUNT).alias("in_top2_cohort"),
    )


def compute_cutoffs(scored_df: DataFrame) -> Cutoffs:
    """Compute the exact upper quartiles of risk and LTV, and the riskiest cohorts, from one aggregation of the orders."""
    measures = ("rto_prob", "customer_lifetime_value")
    grouping_sets = [FEE_COHORT_COLUMNS, *([measure] for measure in measures)]
    summary_df = materialize(
        scored_df.groupingSets(grouping_sets, *FEE_COHORT_COLUMNS, *measures).agg(
            *_cohort_risk_aggregates()
        )
    )
    # Rows from other grouping sets are null in these columns, so dropna removes them along with missing values.
    counts_df = summary_df.unpivot(
        col("orders").alias("weight"), list(measures), "measure", "value"
    ).dropna()
    cohorts_df = (
        summary_df.dropna(subset=FEE_COHORT_COLUMNS)
        .orderBy(*_risk_sort_order())
        .select(*FEE_COHORT_COLUMNS)
    )
    quartiles, top_cohorts = run_concurrently(
        scored_df.sparkSession,
        lambda: dict(
            rank_values(counts_df, ["measure"])
            .groupBy("measure")
            .agg(quantile(UPPER_QUARTILE))
            .collect()
        ),
        lambda: cohorts_df.take(FEE_COHORT_COUNT),
    )
    return Cutoffs(
        *map(quartiles.get, measures), tuple(cohort.asDict() for cohort in top_cohorts)
    )


def _is_high_ltv(ltv_p75: float | None) -> Column:
    return meets_cutoff(col("customer_lifetime_value"), ltv_p75)


def _assign_segment(cutoffs: Cutoffs) -> Column:
    is_high_risk = meets_cutoff(
        col("rto_prob") + PROBABILITY_TOLERANCE, cutoffs.rto_prob_p75
    )
    is_high_ltv = _is_high_ltv(cutoffs.ltv_p75)
    rules = [
        (is_high_risk & is_high_ltv, "High RTO / High LTV"),
        (is_high_risk, "High RTO / Low LTV"),
        (is_high_ltv, "Low RTO / High LTV"),
        (user_stage() == NEW, "New Users"),
        (user_stage() == RETURNING, "Returning / Core"),
    ]
    return first_match(rules, "Other")


def segment_orders(scored_df: DataFrame) -> DataFrame:
    """Return each order's risk and LTV segment, along with the two cutoffs used to assign it."""
    cutoffs = compute_cutoffs(scored_df)
    return scored_df.select(
        "order_id",
        lit(cutoffs.rto_prob_p75).cast("double").alias("rto_prob_p75"),
        lit(cutoffs.ltv_p75).cast("double").alias("ltv_p75"),
        _assign_segment(cutoffs).alias("segment"),
    )


def _with_best_actions(
    scored_df: DataFrame, ltv_p75: float | None, profit_model: ActionProfitModel
) -> DataFrame:
    profits_df = profit_model.attach(scored_df, col("rto_prob")).withColumn(
        "high_ltv", _is_high_ltv(ltv_p75)
    )
    best_actions_df = profits_df.withColumns(
        {
            "unconstrained_intervention": profit_model.best(profit_model.every_action),
            "dynamic_intervention": profit_model.best(
                profit_model.every_action, protected=col("high_ltv")
            ),
        }
    )
    return best_actions_df.withColumns(
        {
            "guardrail_triggered": col("unconstrained_intervention")
            != col("dynamic_intervention"),
            "profit_no_intervention": profit_model.profit(NO_FRICTION),
            "profit_dynamic": profit_model.profit(col("dynamic_intervention")),
        }
    )


def select_best_actions(
    scored_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return each order's most profitable action with and without the LTV guardrail, and the expected profit lift."""
    best_actions_df = _with_best_actions(
        scored_df,
        compute_upper_quartile(scored_df, "customer_lifetime_value"),
        ActionProfitModel(economics),
    )
    return best_actions_df.select(
        "order_id",
        "high_ltv",
        "unconstrained_intervention",
        "dynamic_intervention",
        "guardrail_triggered",
        "profit_dynamic",
        (col("profit_dynamic") - col("profit_no_intervention")).alias(
            "expected_profit_delta"
        ),
    )


def apply_policies(
    scored_df: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    cutoffs: Cutoffs | None = None,
) -> DataFrame:
    """Add ``RESULT_COLUMNS`` and the intermediate decision columns used by the policy reports.

    The static fee applies only to cash-on-delivery (COD) orders, even when a targeted cohort is prepaid.
    """
    cutoffs, profit_model = cutoffs or compute_cutoffs(scored_df), ActionProfitModel(
        economics
    )
    in_fee_cohort = reduce(
        or_,
        (
            struct(*FEE_COHORT_COLUMNS) == named_struct(**cohort)
            for cohort in cutoffs.fee_cohorts
        ),
        lit(False),
    )
    static_action = when(is_true(in_fee_cohort & is_cod()), FEE_50).otherwise(
        NO_FRICTION
    )
    results_df = _with_best_actions(
        scored_df, cutoffs.ltv_p75, profit_model
    ).withColumns(
        {
            "segment": _assign_segment(cutoffs),
            "in_top2_cohort": in_fee_cohort,
            "static_intervention": static_action,
        }
    )
    return profit_model.detach(
        results_df.withColumn(
            "profit_static_fee50", profit_model.profit(col("static_intervention"))
        )
    )


def apply_band_gated_policy(
    scored_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Intervene only on high-risk COD orders, preferring the prepaid incentive, and report the forgone profit."""
    profit_model = ActionProfitModel(economics)
    prioritized_actions = sorted(
        profit_model.without_restriction, key=lambda name: name != PREPAID_INCENTIVE
    )
    gated_action = when(
        is_elevated() & is_cod(),
        profit_model.best(prioritized_actions, col("high_ltv")),
    ).otherwise(NO_FRICTION)
    return (
        _with_best_actions(
            scored_df,
            compute_upper_quartile(scored_df, "customer_lifetime_value"),
            profit_model,
        )
        .withColumn("risk_band", risk_band(col("live_score")))
        .withColumn("gated_intervention", gated_action)
        .withColumn("profit_gated", profit_model.profit(col("gated_intervention")))
        .withColumn("profit_given_up", col("profit_dynamic") - col("profit_gated"))
        .select(
            "order_id",
            "risk_band",
            "gated_intervention",
            "profit_gated",
            "profit_given_up",
        )
    )


def estimate_upper_quartiles(scored_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the upper quartiles using mergeable sketches, with a relative rank error of at most ``1 / accuracy``."""
    return build_aggregate_report(
        scored_df,
        (
            named_struct(
                measure=name,
                value_count=count(name),
                approx_p75=percentile_approx(
                    col(name).cast("double"), UPPER_QUARTILE, accuracy
                ),
            )
            for name in ("customer_lifetime_value", "live_score", "shadow_probability")
        ),
    )
