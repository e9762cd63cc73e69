"""Guardrail metrics that detect customer harm from the variant, regardless of its effect on profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from doorstep.experiment.design import ARMS, DEFAULT_DESIGN, ExperimentDesign
from doorstep.experiment.estimates import arm_sum
from doorstep.experiment.population import (
    after_ramp,
    eligible_sessions,
    materialize_sessions,
    readout_count,
    aggregate_readout_users,
)
from doorstep.functions.bands import is_elevated
from doorstep.functions.clock import hours_interval, timestamp_ntz_literal
from doorstep.functions.columns import first_match, is_true, named_struct, sum_or_zero
from doorstep.functions.payloads import ABANDONED, COMPLETED
from doorstep.functions.proportions import Z_95, compare_gap, pooled_z_score
from doorstep.operators.events import is_event, deduplicate_rows
from doorstep.operators.sessions import build_session_log
from doorstep.operators.skew import lookup
from doorstep.operators.summaries import build_aggregate_report
from doorstep.sources.scratch import materialize

FEE_TOPIC = "cod_fee"

# Valid range for each in-app survey response, and the promoter and detractor thresholds for net promoter score.
ANSWER_RANGES = {"rating": (1, 5), "nps": (0, 10)}
LOWEST_PROMOTER, HIGHEST_DETRACTOR = 9, 6


def _find_uninstalled_users(
    sessions: DataFrame, signals: DataFrame, days: int
) -> DataFrame:
    """Return users who uninstalled at most ``days`` days after the start of any of their readout sessions.

    Time is bucketed into intervals of ``days`` to avoid a range join between sessions and signals. An uninstall
    matches a session start if it follows it in the same bucket, or falls within ``days`` of it in the next bucket.
    Both conditions can be checked from each bucket's min and max timestamps.
    """

    def bucket_by_time(
        df: DataFrame, time_col: str, alias: str, bucket_offset: int = 0
    ) -> DataFrame:
        bucket = floor(unix_date(col(time_col).cast("date")) / days) - bucket_offset
        return df.select("user_id", bucket.alias("span"), col(time_col).alias(alias))

    uninstalls = signals.filter(col("signal_type") == "uninstall")
    in_window = (F.max("gone") >= F.min("start")) | (
        F.min("gone_next_span") <= F.max("start") + hours_interval(24 * days)
    )
    return (
        bucket_by_time(sessions.filter("in_readout"), "started_at", "start")
        .unionByName(
            bucket_by_time(uninstalls, "signal_time", "gone"), allowMissingColumns=True
        )
        .unionByName(
            bucket_by_time(uninstalls, "signal_time", "gone_next_span", 1),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "span")
        .agg(in_window.alias("uninstalled"))
        .filter("uninstalled")
        .select("user_id", "uninstalled")
        .distinct()
    )


def _compare_arms(
    guardrail: str, denominator: Column, numerator: Column, design: ExperimentDesign
) -> Column:
    """Aggregate users into a struct of per-arm guardrail metrics and a breach flag (false if monitoring-only)."""
    metrics = {}
    for prefix, arm in ARMS.items():
        metrics |= {
            f"{prefix}_units": arm_sum(arm, denominator),
            f"{prefix}_hits": arm_sum(arm, numerator),
        }
        metrics[f"{prefix}_rate"] = try_divide(
            metrics[f"{prefix}_hits"], metrics[f"{prefix}_units"]
        )
    counts = [
        metrics[name]
        for name in ("variant_hits", "variant_units", "control_hits", "control_units")
    ]
    z_score = (
        pooled_z_score(*counts)
        if guardrail == "uninstall"
        else lit(None).cast("double")
    )
    over_limit = compare_gap(*counts, design.abandonment_limit_points) > 0
    return named_struct(
        guardrail=guardrail,
        **metrics,
        difference=metrics["variant_rate"] - metrics["control_rate"],
        z_score=z_score,
        breached=is_true(over_limit if guardrail == "abandonment" else z_score > Z_95),
    )


def _user_guardrail_metrics(
    sessions: DataFrame, signals: DataFrame, design: ExperimentDesign
) -> DataFrame:
    users = aggregate_readout_users(
        sessions,
        sessions=count_if("in_readout"),
        abandoned=readout_count(col("abandoned")),
        joined_at=F.min(after_ramp(col("started_at"))),
    )
    return users.join(
        _find_uninstalled_users(sessions, signals, design.uninstall_days),
        "user_id",
        "left",
    )


def _hard_guardrail_comparisons(design: ExperimentDesign) -> list[Column]:
    return [
        _compare_arms("abandonment", col("sessions"), col("abandoned"), design),
        _compare_arms("uninstall", lit(1), col("uninstalled"), design),
    ]


def evaluate_hard_guardrails(
    sessions: DataFrame, signals: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Check whether abandonment rose by more than the limit and whether uninstalls rose significantly.

    Returns one row per guardrail. ``sessions`` is scanned twice, so pass it through ``materialize_sessions`` first,
    including the ``abandoned`` column.
    """
    return build_aggregate_report(
        _user_guardrail_metrics(sessions, signals, design),
        _hard_guardrail_comparisons(design),
    )


def evaluate_ramp_gate(
    events: DataFrame,
    signals: DataFrame,
    tickets: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Evaluate hard guardrails and fee complaints as of the end of the ramp, and decide whether to increase exposure.

    Data arriving after the cutoff is excluded to keep the decision reproducible. Complaints are monitoring-only.
    """
    cutoff = timestamp_ntz_literal(design.ramp_end)
    ramp_sessions = eligible_sessions(
        build_session_log(events.filter(col("received_at") < cutoff)), design
    )
    sessions = materialize_sessions(
        ramp_sessions.withColumn("in_readout", lit(True)), "abandoned"
    )
    complaints = tickets.filter(
        (col("topic") == FEE_TOPIC) & (col("opened_at") < cutoff)
    )
    users = _user_guardrail_metrics(
        sessions, signals.filter(col("signal_time") < cutoff), design
    ).join(
        complaints.groupBy("user_id").agg(F.max("opened_at").alias("last_complaint")),
        "user_id",
        "left",
    )
    complaint_metrics = _compare_arms(
        "fee_contact", lit(1), col("last_complaint") >= col("joined_at"), design
    )
    has_empty_arm = exists(
        "rows", lambda row: (row["control_units"] == 0) | (row["variant_units"] == 0)
    )
    decision = first_match(
        [(has_empty_arm, "NO_DATA"), (array_contains("rows.breached", True), "HOLD")],
        "WIDEN",
    )
    report = users.agg(
        array(*_hard_guardrail_comparisons(design), complaint_metrics).alias("rows")
    )
    return report.select(inline("rows"), decision.alias("gate"))


def evaluate_soft_guardrails(
    sessions: DataFrame, tickets: DataFrame, signals: DataFrame
) -> DataFrame:
    """Compute fee complaints, app rating and NPS per arm, from each user's first readout session onwards."""
    users = materialize(
        aggregate_readout_users(
            sessions, joined_at=F.min(after_ramp(col("started_at")))
        )
    )
    complaints = (
        lookup(
            tickets.filter(col("topic") == FEE_TOPIC),
            users,
            "user_id",
            spread_by="ticket_id",
            how="inner",
        )
        .filter(col("opened_at") >= col("joined_at"))
        .groupBy("user_id")
        .agg(count("*").alias("fee_tickets"))
    )

    def latest_valid_response(kind: str) -> Column:
        is_valid = (col("signal_type") == kind) & col("rating_value").between(
            *ANSWER_RANGES[kind]
        )
        return F.max(
            when(is_valid, struct("signal_time", "signal_id", "rating_value"))
        ).alias(kind)

    # Safe to aggregate before the join: if any response is at or after joined_at, the latest one is too.
    responses = signals.groupBy("user_id").agg(
        *map(latest_valid_response, ANSWER_RANGES)
    )
    rating, nps = (
        when(col(kind).signal_time >= col("joined_at"), col(kind).rating_value)
        for kind in ANSWER_RANGES
    )
    net_promoters = count_if(nps >= LOWEST_PROMOTER) - count_if(
        nps <= HIGHEST_DETRACTOR
    )
    return (
        users.join(complaints, "user_id", "left")
        .join(responses, "user_id", "left")
        .groupBy("arm")
        .agg(
            count("*").alias("users"),
            sum_or_zero("fee_tickets").alias("fee_tickets"),
            count("fee_tickets").alias("fee_contact_users"),
            (count("fee_tickets") / count("*")).alias("fee_contact_rate"),
            count(rating).alias("rating_users"),
            avg(rating).alias("mean_rating"),
            count(nps).alias("nps_users"),
            try_divide(100 * net_promoters, count(nps)).alias("nps"),
        )
    )


def session_end_markers(events: DataFrame) -> DataFrame:
    """Emit a dated ``ended`` marker per eligible checkout end event, plus a ``completed`` marker if it completed.

    After deduplication, counting the markers gives session and abandonment totals. Supports streaming input.
    """
    in_arm = col("experiment_variant").isin(*ARMS.values())
    end_events = events.filter(
        is_event(COMPLETED, ABANDONED) & is_elevated() & in_arm
    ).dropna(subset="order_session_id")
    markers = when(is_event(COMPLETED), lit(["ended", "completed"])).otherwise(
        lit(["ended"])
    )
    return end_events.select(
        col("event_time").cast("date").alias("event_day"),
        col("experiment_variant").alias("arm"),
        "order_session_id",
        explode(markers).alias("mark"),
    )


def daily_abandonment(
    markers: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute daily abandonment per arm from ``session_end_markers`` and flag gaps that require an emergency stop."""
    ended = col("mark") == "ended"
    completed = col("mark") == "completed"
    metrics = {}
    for prefix, arm in ARMS.items():
        metrics[f"{prefix}_sessions"] = arm_sum(arm, ended)
        metrics[f"{prefix}_abandoned"] = arm_sum(arm, ended) - arm_sum(arm, completed)
    daily = (
        deduplicate_rows(markers)
        .groupBy("event_day")
        .agg(*(value.alias(name) for name, value in metrics.items()))
    )
    variant, control = (
        [col(f"{prefix}_abandoned"), col(f"{prefix}_sessions")]
        for prefix in ("variant", "control")
    )
    return daily.withColumns(
        {
            "difference_pp": 100 * try_divide(*variant) - 100 * try_divide(*control),
            "emergency_stop": is_true(
                compare_gap(*variant, *control, design.emergency_stop_points) >= 0
            ),
        }
    )
