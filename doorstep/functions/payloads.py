"""Checkout event types and strict parsing of their JSON payloads."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

SCORED = "rto_risk_scored"
ASSIGNED = "intervention_assigned"
SHOWN = "friction_ui_shown"
INTERACTED = "friction_ui_interacted"
SELECTED = "payment_method_selected"
COMPLETED = "checkout_completed"
ABANDONED = "checkout_abandoned"
RESOLVED = "order_delivery_outcome"
REFUNDED = "fee_refund_issued"

# Payload schema for each event type.
EVENT_PROPERTIES = {
    SCORED: {
        "model_version": "string",
        "latency_ms": "bigint",
        "top_risk_factors": "array<string>",
    },
    ASSIGNED: {
        "intervention_type": "string",
        "fee_amount": "bigint",
        "guardrail_triggered": "boolean",
        "expected_profit_delta": "double",
    },
    SHOWN: {"intervention_type": "string", "payment_options_shown": "array<string>"},
    INTERACTED: {"interaction_type": "string"},
    SELECTED: {"payment_method": "string", "switched_from_default": "boolean"},
    COMPLETED: {
        "order_id": "string",
        "order_value_inr": "bigint",
        "fee_charged_inr": "bigint",
        "final_payment_method": "string",
    },
    ABANDONED: {"abandonment_step": "string", "time_on_step_ms": "bigint"},
    RESOLVED: {
        "outcome": "string",
        "rto_reason_code": "string",
        "delivery_attempts": "int",
    },
    REFUNDED: {"refund_reason": "string", "refund_amount_inr": "bigint"},
}
PROPERTY_TYPES = {
    name: dtype
    for properties in EVENT_PROPERTIES.values()
    for name, dtype in properties.items()
}

# The values of the ``outcome`` property.
DELIVERED = "Delivered"
RETURNED = "RTO"
CANCELLED = "Cancelled"

# JSON types accepted for each column type, as SQL predicates on the result of ``schema_of_variant``.
_JSON_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "rlike '^(BIGINT|DOUBLE|DECIMAL)'",
    "array<string>": "in ('ARRAY<STRING>', 'ARRAY<VOID>')",
}
_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"

# Randomised so that event producers cannot predict the key.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_PAYLOAD = f"doc.{_SENTINEL_KEY}[0]"


def _parse_payload_sql(
    column: str, field_types: Mapping[str, str], result_sql: str
) -> str:
    """Build SQL that parses the payload once into ``doc`` using ``field_types``, then evaluates ``result_sql``.

    Spark stops parsing after the first JSON value. To detect trailing content, the payload is wrapped as the first
    element of an array. The array's key and its second element use a random sentinel, so a payload cannot close the
    array early or inject a replacement. Any syntax error or type mismatch populates ``doc.flaw``.
    """
    fields = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**field_types, _SENTINEL_KEY: "boolean"}.items()
    )
    wrapped = (
        f"""'{{"{_SENTINEL_KEY}":[' || {column} || ',{{"{_SENTINEL_KEY}":true}}]}}'"""
    )
    parsed = f"from_json({wrapped}, '{_SENTINEL_KEY} array<struct<{fields}>>, flaw string', {_JSON_OPTIONS})"
    return f"transform(array({parsed}), doc -> {result_sql})[0]"


def _typed_property_sql(name: str, dtype: str) -> str:
    field = f"{_PAYLOAD}.{name}"
    return f"if(schema_of_variant({field}) {_JSON_TYPE_PREDICATES[dtype]}, try_cast({field} as {dtype}), null) as {name}"


def _maybe_non_string_sql(value: str) -> str:
    """Build a SQL predicate for strings that look like another JSON type, since Spark coerces any value to string."""
    return f"(instr('-0123456789[{{', left({value}, 1)) > 0 or {value} in ('true', 'false')) is true"


def parse_payload(properties: Collection[str], column: str = "payload") -> Column:
    """Parse a payload column into a struct of the given properties; null unless it is a single valid JSON object.

    A property is null if it is missing or not of its documented type. The fast path parses directly into those types.
    The few payloads that fail or are ambiguous are reparsed as variants, which preserve the JSON type but are slower.
    """
    field_types = {name: PROPERTY_TYPES[name] for name in properties}
    is_object = f"doc.flaw is null and get(doc.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} is true and get(doc.{_SENTINEL_KEY}, 0) is not null"
    coercion_checks = [
        _maybe_non_string_sql(f"{_PAYLOAD}.{name}")
        for name, dtype in field_types.items()
        if dtype == "string"
    ]
    coercion_checks += [
        f"exists({_PAYLOAD}.{name}, item -> {_maybe_non_string_sql('item')}) is true"
        for name, dtype in field_types.items()
        if dtype == "array<string>"
    ]
    validated_fields = ", ".join(
        _typed_property_sql(name, dtype) for name, dtype in field_types.items()
    )
    fallback_sql = _parse_payload_sql(
        column,
        dict.fromkeys(field_types, "variant"),
        f"if({is_object}, struct({validated_fields}), null)",
    )
    use_fast_path = " and ".join(
        [is_object, *(f"not ({check})" for check in coercion_checks)]
    )
    fast_path_fields = ", ".join(f"{_PAYLOAD}.{name} as {name}" for name in field_types)
    return expr(
        _parse_payload_sql(
            column,
            field_types,
            f"if({use_fast_path}, struct({fast_path_fields}), {fallback_sql})",
        )
    )
