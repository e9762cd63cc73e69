"""Business rules for assigning checkout interventions, and audits of the live system's compliance with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from doorstep.functions.app_versions import supports_fee_screen
from doorstep.functions.bands import HIGH_MAX, MEDIUM_MAX
from doorstep.functions.columns import first_match, is_true, named_struct
from doorstep.functions.economics import (
    COD_RESTRICTION,
    HARSH_ACTIONS,
    NO_FRICTION,
    PREPAID_INCENTIVE,
    DEFAULT_ECONOMICS,
    Economics,
)
from doorstep.functions.orders import RETURNING, user_stage
from doorstep.functions.payloads import ASSIGNED, SCORED
from doorstep.operators.actions import ActionProfitModel, meets_cutoff
from doorstep.operators.customer_context import with_profiles
from doorstep.operators.events import (
    event_sort_key,
    select_events,
    is_event,
    deduplicate_events,
)
from doorstep.operators.ordered import compute_upper_quartile
from doorstep.operators.sessions import had_friction

# Number of refused deliveries at which cash on delivery (COD) is restricted, subject to manual review.
REFUSAL_LIMIT = 3


def is_top_value_customer(profiles: DataFrame) -> Column:
    """The row's ``customer_lifetime_value`` is in the top quartile of all profiles."""
    return meets_cutoff(
        col("customer_lifetime_value"),
        compute_upper_quartile(profiles, "customer_lifetime_value"),
    )


def assign_interventions(
    requests: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Assign each checkout the intervention of the first matching rule, and record the rule name.

    Checkouts with no score, or on an app that cannot show a fee, get no friction. Very high-risk repeat refusers
    get a COD restriction, low-risk checkouts get no friction, and new users get the prepaid incentive instead of
    a fee. All others get the most profitable action that the lifetime-value guardrail allows.
    """
    score = col("risk_score")
    model = ActionProfitModel(economics)
    first_scores = (
        events.filter(is_event(SCORED) & score.isNotNull())
        .groupBy("order_session_id")
        .agg(min_by(score, event_sort_key()).alias("risk_score"))
    )
    rules = {
        "no_score": (score.isNull(), NO_FRICTION),
        "unsupported_app": (~supports_fee_screen(col("app_version")), NO_FRICTION),
        "repeat_refuser": (
            (col("previous_cod_rtos") >= REFUSAL_LIMIT) & (score > HIGH_MAX),
            COD_RESTRICTION,
        ),
        "low_risk": (score <= MEDIUM_MAX, NO_FRICTION),
        "new_user": (~is_true(user_stage() == RETURNING), PREPAID_INCENTIVE),
    }
    decision = first_match(
        (
            (condition, named_struct(rule=rule, action=action))
            for rule, (condition, action) in rules.items()
        ),
        named_struct(
            rule="best_profit",
            action=model.best(
                model.without_restriction, is_top_value_customer(profiles)
            ),
        ),
    )
    checkouts = with_profiles(requests, profiles).join(
        first_scores, "order_session_id", "left"
    )
    return (
        model.attach(checkouts, score / 100)
        .withColumn("decision", decision)
        .select(
            "order_session_id",
            score,
            col("decision.rule").alias("decision_rule"),
            col("decision.action").alias("intervention_type"),
            (col("decision.rule") == "repeat_refuser").alias("needs_review"),
        )
    )


def audit_app_versions(requests: DataFrame, session_log: DataFrame) -> DataFrame:
    """Report fee screen support per app version, counting friction on unsupported versions as violations."""
    checkouts = requests.join(
        session_log.select("order_session_id", "intervention_type"),
        "order_session_id",
        "left",
    )
    is_supported = supports_fee_screen(col("app_version"))
    friction_count = count_if(had_friction())
    return checkouts.groupBy("app_version").agg(
        is_supported.alias("supported"),
        count("*").alias("requests"),
        friction_count.alias("friction_sessions"),
        when(~is_supported, friction_count).otherwise(0).alias("violations"),
    )


def audit_fail_open(requests: DataFrame, session_log: DataFrame) -> DataFrame:
    """Count unscored checkouts per day, and how many of them failed open (proceeded without friction)."""
    sessions = session_log.select(
        "order_session_id", "got_score", "intervention_type", "completed"
    )
    is_unscored = ~is_true(col("got_score"))
    return (
        requests.join(sessions, "order_session_id", "left")
        .groupBy(col("requested_at").cast("date").alias("request_day"))
        .agg(
            count("*").alias("requests"),
            count_if(is_unscored).alias("unscored_requests"),
            (count_if(is_unscored) / count("*")).alias("unscored_share"),
            count_if(is_unscored & ~had_friction()).alias("failed_open"),
            count_if(is_unscored & had_friction()).alias("violations"),
            count_if(is_unscored & col("completed")).alias("unscored_completed"),
        )
    )


def audit_guardrail(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report, per risk band, the guardrail trigger rate and the harsh actions still assigned to high-LTV customers."""
    properties = ("intervention_type", "guardrail_triggered")
    # Pre-aggregate per user so that even the most active customer contributes only a few rows to the join.
    user_counts = (
        deduplicate_events(
            select_events(events, ASSIGNED, *properties),
            "user_id",
            "risk_band",
            *properties,
        )
        .groupBy("user_id", "risk_band")
        .agg(
            count("*").alias("decisions"),
            count_if("guardrail_triggered").alias("triggered"),
            count_if(col("intervention_type").isin(*HARSH_ACTIONS)).alias("harsh"),
        )
    )
    is_high_ltv = is_top_value_customer(profiles)
    return (
        user_counts.join(profiles, "user_id", "left")
        .groupBy("risk_band")
        .agg(
            F.sum("decisions").alias("decisions"),
            F.sum("triggered").alias("triggered"),
            (F.sum("triggered") / F.sum("decisions")).alias("trigger_rate"),
            F.sum(when(is_high_ltv, col("decisions")).otherwise(0)).alias(
                "high_ltv_decisions"
            ),
            F.sum(when(is_high_ltv, col("harsh")).otherwise(0)).alias("breaches"),
            count_if(is_high_ltv & (col("harsh") > 0)).alias("breached_users"),
        )
    )
