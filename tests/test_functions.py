"""Test column expressions against hand-computed values. The malformed payloads and support messages are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from doorstep.functions.app_versions import supports_fee_screen
from doorstep.functions.bands import risk_band, risk_score
from doorstep.functions.chatter import compares_fees
from doorstep.functions.clock import day_part, hour_start
from doorstep.functions.columns import clip, rounded_percent, rounded_quotient
from doorstep.functions.payloads import parse_payload
from doorstep.functions.proportions import compare_gap, wilson_interval
from doorstep.sources.literals import create_small_dataframe
from tests.support import collect_rows

INPUT_COLUMN = "payload"


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression``, applied to a ``data_type`` column, maps each input to its expected value."""
    input_df = create_small_dataframe(
        spark, [(value,) for value, _ in cases], f"{INPUT_COLUMN} {data_type}"
    )
    results = [
        row["result"]
        for row in collect_rows(
            input_df.select(expression(col(INPUT_COLUMN)).alias("result"))
        )
    ]
    assert list(zip((value for value, _ in cases), results)) == list(cases)


def test_day_part_boundaries(spark):
    parts = [
        "Late_Night",
        "Morning",
        "Morning",
        "Afternoon",
        "Afternoon",
        "Evening",
        "Evening",
        "Late_Night",
        None,
    ]
    assert_expression_results(
        spark, "int", day_part, list(zip([4, 5, 11, 12, 16, 17, 21, 22, None], parts))
    )


def test_hour_start_ignores_daylight_saving(spark):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        hour_start,
        [(datetime(2025, 3, 9, 2, 30, 1), datetime(2025, 3, 9, 2))],
    )


def test_risk_band_upper_bounds_are_inclusive(spark):
    bands = [
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Very High",
        "Very High",
        None,
        None,
    ]
    assert_expression_results(
        spark,
        "double",
        risk_band,
        list(zip([0.0, 20.0, 20.1, 45.0, 45.1, 70.0, 70.1, 100.0, 100.1, None], bands)),
    )


def test_risk_score_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        "double",
        risk_score,
        [(0.0625, 6.2), (0.1875, 18.8), (1.0, 100.0), (None, None)],
    )


def test_clip_preserves_null(spark):
    assert_expression_results(
        spark,
        "double",
        lambda x: clip(x, 0.1, 0.9),
        [(0.0, 0.1), (0.5, 0.5), (2.0, 0.9), (None, None)],
    )


def test_quotient_rounds_half_away_from_zero(spark):
    cases = [
        ([5, 2], 3),
        ([-5, 2], -3),
        ([7, 3], 2),
        ([-7, 3], -2),
        ([1, 0], None),
        ([2**63 - 1, 2], 2**62),
    ]
    assert_expression_results(
        spark, "array<bigint>", lambda x: rounded_quotient(x[0], x[1]), cases
    )


def test_rounded_percent_avoids_floating_point_error(spark):
    assert 100 * (23 / 160) < 14.375
    assert_expression_results(
        spark,
        "array<bigint>",
        lambda x: rounded_percent(x[0], x[1]),
        [([23, 160], 14.38), ([1, 3], 33.33)],
    )


def test_gap_at_exact_threshold_compares_equal(spark):
    assert 0.15 - 0.10 < 0.05
    large_counts = [15 * 10**12, 10**14, 10**13, 10**14]
    cases = [
        ([15, 100, 10, 100], 0.0),
        (large_counts, 0.0),
        ([16, 100, 1, 10], 1.0),
        ([1, 9, 1, 9], -1.0),
        ([1, 1, 0, 0], None),
    ]
    assert_expression_results(
        spark, "array<bigint>", lambda x: compare_gap(x[0], x[1], x[2], x[3], 5), cases
    )


def test_wilson_interval(spark):
    cases = [
        ([0, 0], [0.0, 1.0]),
        ([0, 10], [0.0, 0.2775]),
        ([5, 10], [0.2366, 0.7634]),
        ([10, 10], [0.7225, 1.0]),
    ]
    assert_expression_results(
        spark,
        "array<bigint>",
        lambda x: array(*(F.round(bound, 4) for bound in wilson_interval(x[0], x[1]))),
        cases,
    )


def test_version_components_are_compared_numerically(spark):
    supported = ["7", "7.0", "7.0.0", "10.1.0", "007.1", "9" * 400]
    unsupported = [
        "6.12.0",
        "6.99.99",
        "7.1.0-beta",
        "7.0.0.0",
        "7.",
        " 7.0",
        "7.0\n",
        "٧.٠",
        "web",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        supports_fee_screen,
        [(version, version in supported) for version in supported + unsupported],
    )


def test_parse_payload_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' {"latency_ms": 1}\n', '{"debug": {"a": 1, "a": 2}}']
    invalid = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "cut',
    ]
    invalid += [
        '{"latency_ms": 1x}',
        '{"latency_ms": "a\\q"}',
        '{"a": "\t"}',
        '{"latency_ms": [1}',
        '{"a": 01}',
        "{",
    ]
    # Synthetic JSON injection attempts that try to close the wrapper added for parsing.
    injection_suffixes = [
        ",null]} junk",
        ',null],"x":[1',
        ',null],"pair":[{}',
        "]}",
        ',{"seal":true}]}',
        ",{}",
    ]
    invalid += ['{"latency_ms":5}' + suffix for suffix in injection_suffixes]
    cases = [(payload, payload in valid) for payload in valid + invalid]
    assert_expression_results(
        spark, "string", lambda _: parse_payload(["latency_ms"]).isNotNull(), cases
    )
    assert_expression_results(
        spark, "string", lambda _: parse_payload([]).isNotNull(), cases
    )


@pytest.mark.parametrize(
    ("name", "values"),
    [
        (
            "model_version",
            {
                '"m1"': "m1",
                '""': "",
                '"\\u00e9"': "é",
                "12": None,
                "true": None,
                "{}": None,
                "null": None,
            },
        ),
        (
            "order_id",
            {
                '"12"': "12",
                '"true"': "true",
                '"{}"': "{}",
                "-1.5": None,
                "false": None,
                '["a"]': None,
            },
        ),
        (
            "latency_ms",
            {
                "12": 12,
                "-1": -1,
                '"12"': None,
                "1.5": None,
                "true": None,
                str(2**63): None,
            },
        ),
        ("delivery_attempts", {"2": 2, str(2**31): None}),
        (
            "expected_profit_delta",
            {"0": 0.0, "23.2": 23.2, "1e-3": 0.001, '"1.5"': None},
        ),
        ("guardrail_triggered", {"true": True, '"true"': None, "1": None}),
        (
            "top_risk_factors",
            {
                '["a","a",null]': ["a", "a", None],
                "[]": [],
                "[null]": [None],
                '["a",1]': None,
                '"a"': None,
            },
        ),
    ],
)
def test_payload_property_is_null_on_type_mismatch(spark, name, values):
    cases = [
        (f'{{"other": 1, "{name}": {text}}}', value) for text, value in values.items()
    ]
    assert_expression_results(
        spark,
        "string",
        lambda _: parse_payload([name])[name],
        [*cases, (f'{{"{name.upper()}": 1}}', None)],
    )


def test_fee_comparison_requires_fee_mention_other_people_and_contrast(spark):
    positives = [
        "my cousin ordered the same thing and paid no fee",
        "hello. ONLY SOME ACCOUNTS GET THIS CHARGE",
        "the other phone at home shows no charge",
        "Why do I pay Rs. 50 more than my neighbour?",
        "My sister bought one too. She was not charged anything",
        "I was charged Rs 50 for COD. My friend was not.",
        "मेरे दोस्त से कोई शुल्क नहीं लिया गया",
        "waiting for a reply. " * 5_000 + "nobody else has this fee",
    ]
    negatives = [
        "please remove the cash fee",
        "my brother says the coffee jar is cracked",
        "my friend's charger is missing",
        "can it come on another day, and return the fee too",
        "my wife will take the parcel\nwhy is there a booking charge",
        "The phone I bought for my son does not charge",
        "Please refund the fee to another account",
        "My friend paid the same fee. Last week I paid no fee",
        "मेरे ऑर्डर पर यह शुल्क क्यों लगा",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        compares_fees,
        [(message, message in positives) for message in positives + negatives],
    )
