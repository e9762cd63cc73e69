"""Pre-registered experiment design: arms, ramp, sample size and guardrail thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from doorstep.functions.bands import is_elevated
from doorstep.functions.payloads import SCORED
from doorstep.operators.events import is_event

CONTROL, VARIANT = "Control", "Variant"

# Maps each report column prefix to its arm name.
ARMS = {"control": CONTROL, "variant": VARIANT}


@dataclass(frozen=True)
class ExperimentDesign:
    """Pre-registered parameters. ``name`` salts the assignment hash, so a new experiment re-randomises users."""

    name: str = "checkout-interventions"
    first_day: date = date(2025, 9, 1)
    ramp_days: int = 2
    ramp_percent: int = 5
    variant_percent: int = 50
    novelty_days: int = 7
    sessions_per_arm: int = 3_734
    abandonment_limit_points: int = 2
    emergency_stop_points: int = 5
    uninstall_days: int = 7

    @property
    def ramp_end(self) -> datetime:
        """The exclusive end timestamp of the ramp period."""
        return datetime.combine(self.first_day + timedelta(self.ramp_days), time.min)

    def day_of(self, timestamp: Column) -> Column:
        """Return the 1-based calendar day of the experiment for ``timestamp``."""
        return datediff(timestamp, lit(self.first_day.isoformat())) + 1


DEFAULT_DESIGN = ExperimentDesign()


def session_sort_key() -> Column:
    """Return a sort key that orders sessions by start time, breaking ties by session id."""
    return struct("started_at", "order_session_id")


def assign_arms(
    events: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Assign an arm to every user who was ever scored as high risk.

    Users are bucketed by a hash of their id, so assignment is stateless and deterministic. The ramp group uses the
    lowest buckets, so ramping up never moves a user out of the variant.
    """
    bucket = col("user_bucket")
    users = (
        events.filter(is_event(SCORED) & is_elevated())
        .select("user_id")
        .dropna()
        .distinct()
    )
    bucketed = users.withColumn(
        "user_bucket", pmod(xxhash64(lit(design.name), "user_id"), lit(100)).cast("int")
    )
    return bucketed.withColumns(
        {
            "arm": when(bucket < design.variant_percent, VARIANT).otherwise(CONTROL),
            "in_ramp_group": bucket < design.ramp_percent,
        }
    )


def ramp_exposure(
    session_log: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Test the variant's share of eligible users for sample ratio mismatch, during and after the ramp."""
    phase = when(
        design.day_of(col("started_at")) <= design.ramp_days, "ramp"
    ).otherwise("full")
    planned = (
        when(col("phase") == "ramp", design.ramp_percent).otherwise(
            design.variant_percent
        )
        / 100
    )
    n_users = count("*")
    n_exposed = count_if(col("first_variant") == VARIANT)
    return (
        session_log.filter(is_elevated())
        .dropna(subset=["user_id", "experiment_variant"])
        .groupBy(phase.alias("phase"), "user_id")
        .agg(
            count("*").alias("sessions"),
            min_by("experiment_variant", session_sort_key()).alias("first_variant"),
        )
        .groupBy("phase")
        .agg(
            F.sum("sessions").alias("sessions"),
            n_users.alias("users"),
            n_exposed.alias("variant_users"),
            (n_exposed / n_users).alias("variant_share"),
            planned.alias("planned_share"),
            try_divide(
                n_exposed - planned * n_users, sqrt(n_users * planned * (1 - planned))
            ).alias("z_score"),
        )
    )
