"""Join intervention decisions to their subsequent delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from doorstep.functions.clock import hours_interval
from doorstep.functions.payloads import ASSIGNED, RESOLVED
from doorstep.operators.events import select_events, deduplicate_rows

MATCH_WINDOW_DAYS = 30

MATCH_COLUMNS = (
    "decision_event_id",
    "outcome_event_id",
    "order_session_id",
    "decided_at",
    "risk_score",
    "intervention_type",
    "resolved_at",
    "outcome",
)


def match_decisions_to_outcomes(events: DataFrame, num_salts: int) -> DataFrame:
    """Return one decision-only row per decision, plus one per outcome in the same session within the next 30 days.

    The output is append-only, so ``events`` may be a stream. Each side of the join is hashed into ``num_salts`` salts
    and replicated across the other side's, which splits a skewed session's pairs into ``num_salts`` squared buckets.
    """
    events = events.filter(col("order_session_id").isNotNull())
    decisions = select_events(events, ASSIGNED, "intervention_type").selectExpr(
        "event_id as decision_event_id",
        "order_session_id",
        "event_time as decided_at",
        "risk_score",
        "intervention_type",
    )
    outcomes = select_events(events, RESOLVED, "outcome").selectExpr(
        "event_id as outcome_event_id",
        "order_session_id",
        "event_time as resolved_at",
        "outcome",
    )
    decisions = deduplicate_rows(decisions, "decision_event_id")
    outcomes = deduplicate_rows(outcomes, "outcome_event_id")

    def add_salts(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        salted = df.withColumn(
            f"{prefix}_salt", pmod(F.hash(f"{prefix}_event_id"), num_salts)
        )
        return salted.withColumn(
            f"{other_prefix}_salt", explode(lit(list(range(num_salts))))
        )

    join_keys = ["order_session_id", "decision_salt", "outcome_salt"]
    pairs = add_salts(decisions, "decision", "outcome").join(
        add_salts(outcomes, "outcome", "decision"), join_keys
    )
    in_window = col("resolved_at").between(
        col("decided_at"), col("decided_at") + hours_interval(24 * MATCH_WINDOW_DAYS)
    )
    return (
        pairs.filter(in_window)
        .unionByName(decisions, allowMissingColumns=True)
        .select(*MATCH_COLUMNS)
    )


def drop_superseded_decisions(df: DataFrame) -> DataFrame:
    """Drop the decision-only rows of matched decisions from the output of ``match_decisions_to_outcomes``."""
    is_match = col("outcome_event_id").isNotNull()
    matched_ids = df.filter(is_match).select("decision_event_id").distinct()
    return df.filter(is_match).unionByName(
        df.filter(~is_match).join(matched_ids, "decision_event_id", "left_anti")
    )
