"""The 0-100 risk score and its four bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from doorstep.functions.columns import first_match

# Bands in ascending order of risk, and the inclusive upper bounds of the first three.
BANDS = ("Low", "Medium", "High", "Very High")
LOW_MAX, MEDIUM_MAX, HIGH_MAX = 20, 45, 70

ELEVATED_BANDS = BANDS[2:]


def risk_score(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half to even to one decimal place."""
    return rint(probability * 1000) / 10


def risk_band(
    score: Column, cutoffs: Sequence[Column | float] = (LOW_MAX, MEDIUM_MAX, HIGH_MAX)
) -> Column:
    """Map a score to its band using inclusive upper bounds; null if the score is null or outside 0..100."""
    band = first_match(
        ((score <= cutoff, name) for cutoff, name in zip(cutoffs, BANDS)), BANDS[-1]
    )
    return when(score.between(0, 100), band)


def score_and_band(probability: Column) -> list[Column]:
    """Return the ``rto_risk_score`` and ``risk_band`` columns for a predicted probability."""
    score = risk_score(probability)
    return [score.alias("rto_risk_score"), risk_band(score).alias("risk_band")]


def is_elevated() -> Column:
    """Return whether the row's ``risk_band`` qualifies for an intervention."""
    return col("risk_band").isin(*ELEVATED_BANDS)
