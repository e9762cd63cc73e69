"""The intervention job: segment orders, estimate profit under three policies, assign actions and publish reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.economics import DEFAULT_ECONOMICS, Economics
from doorstep.operators import policy_reports
from doorstep.operators.policies import (
    RESULT_COLUMNS,
    apply_policies,
    compute_cutoffs,
    with_live_scores,
)
from doorstep.operators.rule_scores import with_heuristic_risk
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.tables import ORDERS
from doorstep.sources.versioned import publish_table, publish_tables

log = logging.getLogger(__name__)

RESULTS = "results"
POLICY_COMPARISON = "policy_comparison"
BASIS = "basis"


def run(
    orders: DataFrame,
    scores: DataFrame | None,
    folder: str,
    economics: Economics = DEFAULT_ECONOMICS,
) -> dict[str, DataFrame]:
    """Run the job on orders with a live score, or on all orders using heuristic risk if ``scores`` is None."""
    if scores is None:
        log.warning(
            "No model scores were given; using the heuristic risk for all orders."
        )
        return run_on_scored(
            with_heuristic_risk(orders), "heuristic", folder, economics
        )
    return run_on_scored(
        with_live_scores(orders, scores), "live_score", folder, economics
    )


def run_on_scored(
    scored: DataFrame,
    risk_source: str,
    folder: str,
    economics: Economics = DEFAULT_ECONOMICS,
    carried: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Apply the policies to orders with an ``rto_prob`` and overwrite the per-order results and reports.

    The results keep the order columns and the passthrough columns in ``carried``. The ``basis`` table records the
    run's risk source and cutoffs, and is written last so that it serves as the completion marker.
    """
    cutoffs = compute_cutoffs(scored)
    with_policies = apply_policies(scored, economics, cutoffs)
    results = publish_table(
        with_policies.select(*ORDERS.columns, *carried, *RESULT_COLUMNS),
        f"{folder}/{RESULTS}",
    )
    # Reports read the published results. Two also need the policy decisions, which take only a projection to recompute.
    decisions = apply_policies(results, economics, cutoffs)
    reports = {
        "intervention_mix": policy_reports.intervention_mix(decisions, economics),
        "segment_summary": policy_reports.segment_summary(results),
        "harsh_hits": policy_reports.harsh_hits(decisions),
        POLICY_COMPARISON: policy_reports.policy_comparison(results),
    }
    published = {RESULTS: results} | publish_tables(reports, folder)
    run_metadata = create_small_dataframe(
        scored.sparkSession,
        [(risk_source, cutoffs.rto_prob_p75, cutoffs.ltv_p75)],
        "risk_source string, rto_prob_p75 double, ltv_p75 double",
    )
    return published | {BASIS: publish_table(run_metadata, f"{folder}/{BASIS}")}
