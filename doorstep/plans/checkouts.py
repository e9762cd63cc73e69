"""Checkout decisions, the session log, and audits of the live system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.checkout import publish_decisions
from doorstep.operators import (
    checkout_rules,
    customer_context,
    session_reports,
    telemetry,
)
from doorstep.operators.sessions import LOG_COLUMNS
from doorstep.plans.inputs import load_session_log
from doorstep.sources.scratch import make_scratch_path
from doorstep.sources.tables import EVENTS, PROFILES, REQUESTS, RETURN_REASONS


def checkout_context_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each checkout with the customer profile and calendar features."""
    return customer_context.build_checkout_context(
        REQUESTS.read(spark, data_dir), PROFILES.read(spark, data_dir)
    )


def checkout_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each checkout an intervention using the product rules, and list restricted checkouts for manual review."""
    requests, events, profiles = (
        table.read(spark, data_dir) for table in (REQUESTS, EVENTS, PROFILES)
    )
    return publish_decisions(
        requests, events, profiles, make_scratch_path(spark, "checkout-decisions")
    )["decisions"]


def checkout_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checkout with its decision, result, delivery outcome and refunds."""
    return load_session_log(spark, data_dir).select(*LOG_COLUMNS)


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each checkout step, by experiment arm and risk band."""
    return session_reports.build_funnel(load_session_log(spark, data_dir))


def abandonment_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize abandonment and median time on step by intervention and checkout step."""
    return session_reports.summarize_abandonment_by_step(
        load_session_log(spark, data_dir)
    )


def realized_profit_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized profit from delivery outcomes by intervention and risk band."""
    return session_reports.summarize_realized_profit(load_session_log(spark, data_dir))


def fee_refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fee refunds due for courier- or logistics-caused returns against the refunds issued."""
    return session_reports.reconcile_refunds(
        load_session_log(spark, data_dir), RETURN_REASONS.read(spark, data_dir)
    )


def undisclosed_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each charged fee was disclosed before the customer placed the order."""
    return session_reports.audit_fee_disclosure(EVENTS.read(spark, data_dir))


def return_loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return losses by category and cause, to size what friction, calls, couriers or sellers could recover."""
    requests = REQUESTS.read(spark, data_dir)
    reasons = RETURN_REASONS.read(spark, data_dir)
    return session_reports.summarize_return_losses(
        load_session_log(spark, data_dir), requests, reasons
    )


def app_version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which app versions support the fee screen, and how often unsupported versions received friction."""
    return checkout_rules.audit_app_versions(
        REQUESTS.read(spark, data_dir), load_session_log(spark, data_dir)
    )


def fail_open_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring outages by day, and whether unscored checkouts proceeded without friction."""
    return checkout_rules.audit_fail_open(
        REQUESTS.read(spark, data_dir), load_session_log(spark, data_dir)
    )


def ltv_guardrail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the live guardrail triggers, and the severe interventions still applied to high-LTV customers."""
    return checkout_rules.audit_guardrail(
        EVENTS.read(spark, data_dir), PROFILES.read(spark, data_dir)
    )


def telemetry_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing fields, malformed payloads and late arrivals per event name."""
    return telemetry.audit_event_fields(EVENTS.read(spark, data_dir))


def scoring_latency_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's exact latency percentiles against the 150 ms budget."""
    return telemetry.summarize_latency(EVENTS.read(spark, data_dir))


def logged_risk_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the live model reports each risk factor per risk band."""
    return telemetry.count_risk_factors(EVENTS.read(spark, data_dir))


def friction_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct users shown each intervention."""
    return telemetry.estimate_friction_reach(EVENTS.read(spark, data_dir))
