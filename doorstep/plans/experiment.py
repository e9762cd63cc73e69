"""Queries for experiment design, validation and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.experiment import (
    contamination,
    design,
    effects,
    guardrails,
    population,
    secondary,
    sizing,
    verdict,
)
from doorstep.plans.inputs import load_experiment_sessions, load_session_log
from doorstep.sources.tables import (
    EVENTS,
    ORDERS,
    PROFILES,
    REQUESTS,
    REVIEWED_MESSAGES,
    SCORES,
    SIGNALS,
    TICKETS,
)


def sample_size_and_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the orders per arm and the days needed to detect a 5% lift in profit."""
    return sizing.sample_size(
        ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir)
    )


def clustered_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the orders and days needed, adjusted for randomization by user rather than by order."""
    return sizing.clustered_sample_size(
        ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir)
    )


def experiment_resizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the required sessions and end date from the control arm's realized profit and live traffic."""
    return sizing.reestimate_sample_size(load_session_log(spark, data_dir))


def sticky_arm_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible user a sticky arm, with the 5% ramp group as a subset of the variant."""
    return design.assign_arms(EVENTS.read(spark, data_dir))


def ramp_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the variant reached 5% of eligible users during the ramp and 50% afterwards."""
    return design.ramp_exposure(load_session_log(spark, data_dir))


def ramp_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the guardrails, using data available at 48 hours, allow ramping from 5% to 50% of users."""
    return guardrails.evaluate_ramp_gate(
        *(table.read(spark, data_dir) for table in (EVENTS, SIGNALS, TICKETS))
    )


def experiment_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table of eligible sessions with the user's arm and realized profit."""
    return population.build_analysis_table(load_experiment_sessions(spark, data_dir))


def experiment_arm_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each eligible session's logged intervention with the one expected for its arm."""
    requests = REQUESTS.read(spark, data_dir)
    profiles = PROFILES.read(spark, data_dir)
    return population.compare_planned_actions(
        load_experiment_sessions(spark, data_dir), requests, profiles
    )


def cross_exposed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users logged in both arms, which should never happen."""
    return contamination.cross_exposed_users(EVENTS.read(spark, data_dir))


def shared_device_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into households by shared devices, and flag households that span both arms."""
    arms = population.user_arms(load_experiment_sessions(spark, data_dir))
    return contamination.build_households(REQUESTS.read(spark, data_dir), arms)


def fee_chatter_in_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support messages that mention other customers being charged differently, by day and arm."""
    arms = population.user_arms(load_experiment_sessions(spark, data_dir))
    return contamination.count_fee_mentions(TICKETS.read(spark, data_dir), arms)


def fee_chatter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the fee mention rule on manually labeled messages, by channel."""
    return contamination.evaluate_fee_mention_rule(
        REVIEWED_MESSAGES.read(spark, data_dir)
    )


def primary_metric_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect on realized profit per eligible checkout, with a user-clustered confidence interval."""
    return effects.estimate_primary_effect(load_experiment_sessions(spark, data_dir))


def novelty_effect_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the effects on profit, abandonment and curiosity clicks persist after the first week."""
    return effects.estimate_novelty_effects(load_experiment_sessions(spark, data_dir))


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate exploratory profit effects by risk band, tier, customer stage and intervention."""
    requests = REQUESTS.read(spark, data_dir)
    profiles = PROFILES.read(spark, data_dir)
    return effects.estimate_segment_effects(
        load_experiment_sessions(spark, data_dir), requests, profiles
    )


def secondary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion, returns, the COD-to-prepaid shift and fee refunds for both arms."""
    return secondary.secondary_metrics(
        load_experiment_sessions(spark, data_dir), REQUESTS.read(spark, data_dir)
    )


def measured_action_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each intervention's observed conversion loss and return reduction with the assumed values."""
    return secondary.measured_action_effects(load_experiment_sessions(spark, data_dir))


def repeat_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each arm's users who order again within 30 and 60 days."""
    return secondary.repeat_purchase_rates(
        load_experiment_sessions(spark, data_dir), ORDERS.read(spark, data_dir)
    )


def abandonment_and_uninstall_guardrails(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Evaluate the hard guardrails: abandonment up over two percentage points, and a significant rise in uninstalls."""
    sessions = population.materialize_sessions(
        load_experiment_sessions(spark, data_dir), "abandoned"
    )
    return guardrails.evaluate_hard_guardrails(sessions, SIGNALS.read(spark, data_dir))


def support_and_rating_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the soft guardrails per arm: fee complaints, app ratings and net promoter score."""
    tickets = TICKETS.read(spark, data_dir)
    signals = SIGNALS.read(spark, data_dir)
    return guardrails.evaluate_soft_guardrails(
        load_experiment_sessions(spark, data_dir), tickets, signals
    )


def launch_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sample size, effect and guardrails from raw events to decide GO, NO-GO or ITERATE."""
    return verdict.launch_decision(
        load_experiment_sessions(spark, data_dir), SIGNALS.read(spark, data_dir)
    )
