"""Small expression builders with explicit null and rounding behaviour."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    transform,
    translate,
    when,
)

# Integer type wide enough that sums and differences of bigints cannot overflow.
WIDE_INTEGER = "decimal(38,0)"


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(terms: Iterable[Column]) -> Column:
    """Sum ``terms`` row-wise, from left to right."""
    return reduce(add, terms)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if the input is empty or all null."""
    return coalesce(F.sum(value), lit(0))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching (condition, result) pair."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first)).otherwise(
        default
    )


def named_struct(**fields: object) -> Column:
    """Build a struct with the given field names; plain Python values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per record."""
    return inline(array(*records))


def prevent_inlining(value: Column) -> Column:
    """Stop Catalyst from inlining an expensive expression into filters and lambdas. Use with ``withColumn``."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and bypassing codegen, which is slow for large expressions."""
    return transform(array(value), lambda x: body(x))[0]


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero; null for a zero denominator.

    Uses integer arithmetic because floating-point error can round an exact half in the wrong direction.
    """
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = nullif(denominator, lit(0)).cast(WIDE_INTEGER)
    return call_function(
        "div",
        dividend * 2 + when(dividend < 0, -divisor).otherwise(divisor),
        divisor * 2,
    )


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, rounded exactly to two decimal places."""
    return rounded_quotient(numerator * 10_000, denominator) / 100
