"""The launch recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, least

from doorstep.experiment.design import DEFAULT_DESIGN, ExperimentDesign
from doorstep.experiment.effects import estimate_primary_effect
from doorstep.experiment.guardrails import evaluate_hard_guardrails
from doorstep.experiment.population import materialize_sessions
from doorstep.functions.columns import first_match, is_true, named_struct


def launch_decision(
    sessions: DataFrame, signals: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return a one-row decision: GO if profit rose significantly and no hard guardrail is breached, else NO-GO.

    This is a fixed-horizon test: the decision is ITERATE until both arms reach their planned sample size, regardless
    of the observed effect.
    """
    sessions = materialize_sessions(sessions, "abandoned", "net_profit_inr")
    breach_flags = {
        f"{name}_breached": bool_or((col("guardrail") == name) & col("breached"))
        for name in ("abandonment", "uninstall")
    }
    breaches = (
        evaluate_hard_guardrails(sessions, signals, design)
        .agg(named_struct(**breach_flags))
        .scalar()
    )
    results = estimate_primary_effect(sessions).select(
        "control_sessions",
        "variant_sessions",
        "effect",
        "ci_low",
        "ci_high",
        (
            least("control_sessions", "variant_sessions") >= design.sessions_per_arm
        ).alias("sample_reached"),
        is_true(col("ci_low") > 0).alias("effect_holds"),
        breaches.alias("breaches"),
    )
    meets_launch_criteria = (
        col("effect_holds") & ~col("abandonment_breached") & ~col("uninstall_breached")
    )
    decision = first_match(
        [(~col("sample_reached"), "ITERATE"), (meets_launch_criteria, "GO")], "NO-GO"
    )
    return (
        results.select("*", "breaches.*")
        .drop("breaches")
        .withColumn("decision", decision)
    )
