"""Date and time expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval

from doorstep.functions.columns import first_match

# Inclusive hour range for each part of the day; all other hours are late night.
DAY_PARTS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
LATE_NIGHT = "Late_Night"


def day_part(hour: Column) -> Column:
    rules = [
        (hour.between(*hour_range), name) for name, hour_range in DAY_PARTS.items()
    ]
    return first_match([*rules, (hour.isNotNull(), LATE_NIGHT)])


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    return make_dt_interval(hours=lit(hours))


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(time)
    )
