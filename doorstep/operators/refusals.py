"""Identify customers who repeatedly refuse delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, row_number, struct

from doorstep.functions.columns import is_true
from doorstep.functions.economics import COD_RESTRICTION
from doorstep.functions.payloads import RESOLVED, RETURNED
from doorstep.operators.checkout_rules import REFUSAL_LIMIT
from doorstep.operators.events import event_sort_key, select_events
from doorstep.operators.skew import broadcast_if_small


def get_reported_refusals(events_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Return the user, event time and refusal flag of the latest outcome for each session ever reported as refused.

    ``refused`` is false if a later correction retracted the refusal. ``events_df`` may be a streaming DataFrame.
    """
    outcomes_df = select_events(
        events_df.filter(col("order_session_id").isNotNull()),
        RESOLVED,
        "outcome",
        "rto_reason_code",
    )
    is_refused = is_true((col("outcome") == RETURNED) & (col("cause") == "refusal"))
    return (
        outcomes_df.join(broadcast_if_small(reasons_df), "rto_reason_code", "left")
        .withColumn("refused", is_refused)
        .groupBy("order_session_id")
        .agg(
            max_by(struct("user_id", "event_time", "refused"), event_sort_key()).alias(
                "last"
            ),
            bool_or("refused").alias("ever_refused"),
        )
        .filter("ever_refused")
        .select("order_session_id", "last.*")
    )


def build_review_queue(refusals_df: DataFrame) -> DataFrame:
    """Return one row per user with at least ``REFUSAL_LIMIT`` refusals, excluding retracted ones."""
    active_refusals_df = refusals_df.filter(col("refused") & col("user_id").isNotNull())
    totals_df = active_refusals_df.groupBy("user_id").agg(
        count("*").alias("refusals"), F.max("event_time").alias("last_refusal_at")
    )
    # Spark pushes the row_number limit below the shuffle, so each task emits at most three rows per user.
    ranked_df = active_refusals_df.withColumn(
        "nth", row_number().over(Window.partitionBy("user_id").orderBy("event_time"))
    )
    limit_reached_df = ranked_df.filter(col("nth") == REFUSAL_LIMIT).withColumnRenamed(
        "event_time", "third_refusal_at"
    )
    return totals_df.join(limit_reached_df, "user_id").select(
        "user_id",
        "refusals",
        "third_refusal_at",
        "last_refusal_at",
        lit(COD_RESTRICTION).alias("proposed_intervention"),
    )
