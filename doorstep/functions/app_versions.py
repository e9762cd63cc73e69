"""App version checks for fee screen support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, split, when

FIRST_VERSION_WITH_FEE_SCREEN = (7, 0, 0)
_RELEASE_NUMBER = r"\A[0-9]+(\.[0-9]+){0,2}\z"


def supports_fee_screen(
    version: Column, minimum: tuple[int, int, int] = FIRST_VERSION_WITH_FEE_SCREEN
) -> Column:
    """Return true for a numeric release version of at least ``minimum``; false for betas, the web client and null."""
    # Cast to double because long version components would overflow an integer.
    version_parts = F.slice(split(concat(version, lit(".0.0")), r"\."), 1, 3).try_cast(
        "array<double>"
    )
    meets_minimum = version_parts >= array(*(lit(float(part)) for part in minimum))
    return when(version.rlike(_RELEASE_NUMBER), meets_minimum).otherwise(False)
