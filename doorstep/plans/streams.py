"""Queries that run each streaming job from a fresh checkpoint until all available input is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.sessions import LOG_COLUMNS
from doorstep.sources.scratch import make_scratch_path
from doorstep.sources.tables import EVENTS, ORDERS, PROFILES, REQUESTS, RETURN_REASONS
from doorstep.streaming.ingest import TelemetryIngest
from doorstep.streaming.monitors import AbandonmentStop, LatencyWatch
from doorstep.streaming.outcomes import DecisionOutcomes
from doorstep.streaming.refusers import RefusalReviewQueueJob
from doorstep.streaming.scoring import CheckoutScoringJob
from doorstep.streaming.session_log import LiveSessionLog

SCORING_START = datetime(2025, 9, 1)


def telemetry_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event log into a typed, deduplicated table and quarantine invalid events."""
    return TelemetryIngest(spark, make_scratch_path(spark, "telemetry")).catch_up(
        EVENTS.stream(spark, data_dir)
    )


def session_log_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the session log in micro-batches as outcomes, corrections and refunds arrive."""
    events = EVENTS.backlog(spark, data_dir)
    return (
        LiveSessionLog(spark, make_scratch_path(spark, "session-log"))
        .catch_up(events)
        .select(*LOG_COLUMNS)
    )


def decision_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join intervention decisions to the delivery outcomes that follow within 30 days."""
    return DecisionOutcomes(
        spark, make_scratch_path(spark, "decision-outcomes")
    ).catch_up(EVENTS.stream(spark, data_dir))


def abandonment_stop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily abandonment per arm, flagging an emergency stop when the variant is 5 percentage points higher."""
    return AbandonmentStop(spark, make_scratch_path(spark, "abandonment")).catch_up(
        EVENTS.stream(spark, data_dir)
    )


def scoring_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly scoring latency against the latency budget."""
    return LatencyWatch(spark, make_scratch_path(spark, "latency")).catch_up(
        EVENTS.stream(spark, data_dir)
    )


def repeat_refuser_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue customers for review and COD restriction after three refused deliveries."""
    job = RefusalReviewQueueJob(
        spark,
        make_scratch_path(spark, "refusers"),
        RETURN_REASONS.read(spark, data_dir),
    )
    return job.catch_up(EVENTS.stream(spark, data_dir))


def checkout_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming checkouts with a model trained on orders placed before ``SCORING_START``."""
    job = CheckoutScoringJob(
        spark,
        make_scratch_path(spark, "checkout-scoring"),
        PROFILES.read(spark, data_dir),
    )
    job.train_once(ORDERS.read(spark, data_dir), before=SCORING_START)
    return job.catch_up(REQUESTS.stream(spark, data_dir))
