"""Checks for contamination and spillover between the experiment arms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    try_divide,
    when,
)

from doorstep.experiment.design import ARMS, CONTROL, VARIANT
from doorstep.functions.chatter import compares_fees, mentions_fee
from doorstep.functions.columns import is_true
from doorstep.operators.components import find_connected_components
from doorstep.operators.events import event_sort_key
from doorstep.operators.skew import lookup
from doorstep.sources.scratch import materialize

NOT_ENROLLED = "Not enrolled"


def cross_exposed_users(events: DataFrame) -> DataFrame:
    """Return users exposed to both arms, with their initial arm and first crossover time."""
    arm = col("experiment_variant")
    control = col("control")
    variant = col("variant")
    return (
        events.filter(col("user_id").isNotNull() & arm.isin(*ARMS.values()))
        .groupBy("user_id", arm, "order_session_id")
        .agg(F.min(event_sort_key()).alias("first_seen"))
        .groupBy("user_id")
        .agg(
            *(
                F.min(when(arm == name, col("first_seen"))).alias(prefix)
                for prefix, name in ARMS.items()
            ),
            *(
                count(when(arm == name, col("order_session_id"))).alias(
                    f"{prefix}_sessions"
                )
                for prefix, name in ARMS.items()
            ),
        )
        .filter(control.isNotNull() & variant.isNotNull())
        .select(
            "user_id",
            when(control < variant, CONTROL).otherwise(VARIANT).alias("first_arm"),
            greatest(control.event_time, variant.event_time).alias("crossed_at"),
            "control_sessions",
            "variant_sessions",
        )
    )


def build_households(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each user to a household: a connected component of users linked by shared devices.

    The household id is its smallest user id. ``mixed_arms`` is true if it has members in both arms.
    """
    user_devices = materialize(
        requests.select("user_id", "device_id").dropna(subset="user_id").distinct()
    )
    with_device = user_devices.dropna(subset="device_id")
    # Linking each user to the device's smallest user id gives the same components as linking all pairs.
    device_stats = with_device.groupBy("device_id").agg(
        F.min("user_id").alias("anchor"), count("*").alias("users")
    )
    links = lookup(
        with_device,
        device_stats.filter("users > 1"),
        "device_id",
        spread_by="user_id",
        how="inner",
    )
    edges = links.select(col("user_id").alias("node"), "anchor").filter(
        "node != anchor"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "user_id")
    members = materialize(
        user_devices.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(assignments, "user_id", "left")
        .select("user_id", coalesce("anchor", "user_id").alias("household_id"), "arm")
    )
    has_both_arms = bool_or(col("arm") == CONTROL) & bool_or(col("arm") == VARIANT)
    households = members.groupBy("household_id").agg(
        count("*").alias("household_size"), is_true(has_both_arms).alias("mixed_arms")
    )
    enriched_members = lookup(members, households, "household_id", spread_by="user_id")
    return enriched_members.select(
        "user_id", "household_id", "household_size", "arm", "mixed_arms"
    )


def count_fee_mentions(tickets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count tickets that mention the fee and tickets that compare it with other users' fees, per day and arm.

    Matching uses the full message text, regardless of ticket topic. Fee comparisons (``chatter``) from control or
    unenrolled users indicate spillover. ``first_chatter_ticket_id`` gives the support team an example to review.
    """
    message = col("message_text")
    classified_tickets = tickets.withColumn(
        "on_fee", is_true(mentions_fee(message))
    ).select(
        "ticket_id",
        "user_id",
        col("opened_at").cast("date").alias("ticket_day"),
        "on_fee",
        is_true(compares_fees(message)).alias("chatter"),
    )
    return (
        lookup(classified_tickets, assignments, "user_id", spread_by="ticket_id")
        .fillna({"arm": NOT_ENROLLED})
        .groupBy("ticket_day", "arm")
        .agg(
            count("*").alias("tickets"),
            count_if("on_fee").alias("fee_tickets"),
            count_if("chatter").alias("chatter_tickets"),
            count_distinct(when(col("chatter"), col("user_id"))).alias("chatter_users"),
            (count_if("chatter") / count("*")).alias("chatter_share"),
            F.min(when(col("chatter"), col("ticket_id"))).alias(
                "first_chatter_ticket_id"
            ),
        )
    )


def evaluate_fee_mention_rule(reviews: DataFrame) -> DataFrame:
    """Compute per-channel precision and recall of the fee-comparison rule against human labels.

    Unlabelled messages are excluded.
    """
    prediction = col("flagged")
    label = col("compares_fees")
    scored = reviews.dropna(subset="compares_fees").withColumn(
        "flagged", is_true(compares_fees(col("message_text")))
    )
    true_positives = count_if(prediction & label)
    return scored.groupBy("channel").agg(
        count("*").alias("messages"),
        count_if(label).alias("comparing_messages"),
        count_if(prediction).alias("flagged_messages"),
        try_divide(true_positives, count_if(prediction)).alias("precision"),
        try_divide(true_positives, count_if(label)).alias("recall"),
    )
