"""A small synthetic shop dataset for tests, including deliberately malformed CSV lines and payloads.

Values are sampled from short lists of edge cases, so ties, nulls and boundary values are common. The data is skewed:
one user accounts for a third of all rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta

from doorstep.functions import payloads
from doorstep.functions.economics import ACTIONS
from doorstep.sources import tables
from doorstep.sources.tables import ORDERS, Table

USERS = [f"U{index}" for index in range(70)] + ["", "u1", "Ｕ1", "😀"]
SCORES = [0.0, 20.0, 20.1, 45.0, 45.1, 50.0, 70.0, 70.1, 99.0, 100.0]
VALUES = [-40, 0, 150, 155, 450, 500, 1000, 5000, 5010, 6500, 150_000, 9_000_000]
VERSIONS = [
    "7",
    "7.0",
    "6.12.0",
    "10.1.0",
    "007.0.0",
    "7.1.0-beta",
    "7.0.0.1",
    " 7.0",
    "7.0\n",
    "web",
    "9" * 30,
]
TIERS = ["Tier 1", "Tier 2", "Tier 3", "Tier 3", "tier 3", "Tier 2 ", ""]
CATEGORIES = [
    "Electronics",
    "Electronics",
    "Mobiles",
    "Fashion",
    "Décor, Gifts",
    'Frames 8" wide',
    "a\r\nb",
    "${x}\\'",
]
REASONS = {
    "DOOR": "refusal",
    "NO_CASH": "refusal",
    "DAMAGED": "courier",
    "WRONG_HUB": "logistics",
    "AWAY": "unreachable",
}
START = datetime(2025, 9, 1)

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

PAYLOAD_VALUES = {
    "model_version": ["m1", "m2"],
    "latency_ms": [0, 20, 21, 149, 150, 151, 9_000],
    "top_risk_factors": [
        [],
        ["cod"],
        ["cod", "late", "cod"],
        [None, "late"],
        [None],
        ["cod", 1],
    ],
    "intervention_type": [action.name for action in ACTIONS],
    "fee_amount": [0, 20, 50],
    "guardrail_triggered": [True, False],
    "expected_profit_delta": [0, 12.5, -1e-7],
    "payment_options_shown": [["CoD", "Prepaid"], []],
    "interaction_type": ["tooltip"],
    "payment_method": ["CoD", "Prepaid"],
    "switched_from_default": [True, False],
    "order_id": [f"O{index}" for index in range(40)],
    "order_value_inr": VALUES[:-2],
    "fee_charged_inr": [0, 20, 50],
    "final_payment_method": ["CoD", "Prepaid", "cod"],
    "abandonment_step": ["cart", "confirm"],
    "time_on_step_ms": [1, 2, 500, 70_001],
    "outcome": ["Delivered", "RTO", "RTO", "Cancelled", "Lost"],
    "rto_reason_code": [*REASONS, "DOOR", "DOOR", "UNLISTED"],
    "delivery_attempts": [1, 2, 2**31],
    "refund_reason": ["appeal"],
    "refund_amount_inr": [10, 20, 50],
}
MISTYPED_VALUES = [None, "12", 12, 1.5, True, {"nested": 1}]


class RandomDataGenerator(random.Random):
    def maybe(self, options: list, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else self.choice(options)

    def user(self) -> str | None:
        return USERS[0] if self.random() < 1 / 3 else self.maybe(USERS)

    def time(self, day_offsets: list[int]) -> datetime:
        offset = self.choice(
            [timedelta(0)] * 4
            + [timedelta(microseconds=1), timedelta(hours=4), timedelta(hours=22)]
        )
        return START + timedelta(days=self.choice(day_offsets)) + offset


def _generate_customer_history(rng: RandomDataGenerator) -> dict:
    return {
        "user_tenure_days": rng.maybe([0, 30, 900]),
        "historical_orders": rng.maybe([0, 1, 2, 4, 30]),
        "historical_rto_count": rng.maybe([0, 1, 3]),
        "customer_lifetime_value": rng.maybe([0, 0, 100, 5000, rng.randrange(20_000)]),
        "previous_cod_orders": rng.maybe([0, 2, 5]),
        "previous_cod_rtos": rng.maybe([0, 0, 2, 3]),
    }


def _generate_order(rng: RandomDataGenerator, index: int) -> dict:
    placed_at = rng.time([-40, -31, *range(-9, 12), 32, 33, 37, 62, 67])
    return {
        "order_id": f"O{index}",
        "user_id": rng.user(),
        "order_date": (
            DST_GAP_TIMESTAMP
            if index == 7
            else rng.maybe([placed_at, placed_at.replace(hour=rng.randrange(24))])
        ),
        "city_tier": rng.maybe(TIERS),
        "pincode": rng.maybe([0, 1, 1, 1, rng.randrange(60)]),
        "order_value_inr": rng.maybe(VALUES),
        "cart_value": rng.maybe(VALUES),
        "discount_amount": rng.maybe([0, 0, 50, -50]),
        "shipping_fee": rng.maybe([0, 40]),
        "item_category": rng.maybe(CATEGORIES),
        "payment_method": rng.maybe(["CoD", "CoD", "Prepaid", "COD"]),
        "time_of_day": rng.maybe(["Morning", "Late_Night", "Late_Night"]),
        "device_os": rng.maybe(["Android", "Ｚ", "😀"]),
        "app_version": rng.maybe(VERSIONS),
        "seller_type": rng.maybe(["Local_SmallSeller", "Flagship_1P"]),
        "warehouse_zone": rng.maybe(["North"]),
        "delivery_distance_km": rng.maybe([0.1, 1e-5, 10.0, 1840.8]),
        "delivery_attempts": rng.maybe([3]),
        "historical_rto_rate": rng.maybe([0.0, 0.25, 0.033, 0.75]),
        "is_first_order": rng.maybe([True, False]),
        "new_vs_returning_user": rng.maybe(["New", "Returning"]),
        "rto_status": rng.maybe([True, False, False]),
        **_generate_customer_history(rng),
    }


def _generate_export_line(rng: RandomDataGenerator, order: dict) -> str:
    fields = [order[name] for name in ORDERS.columns]
    fields[2] = fields[2] and fields[2].strftime("%Y-%m-%d %H:%M:%S")
    if rng.random() < 0.4:
        edge_cases = [
            "",
            "+5",
            " 5",
            "1.0",
            "1e3",
            "1e999",
            "NaN",
            "TRUE",
            "t",
            "2147483648",
            "2025-02-30 10:00:00",
            "5\n",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    line = buffer.getvalue().removesuffix("\r\n")
    return rng.choice(
        [line] * 12
        + ["", " ", line[:40], line + ",", line + '"', ",".join(ORDERS.columns)]
    )


def _generate_payload(rng: RandomDataGenerator, event_name: str) -> str | None:
    properties = {
        name: rng.choice(
            MISTYPED_VALUES if rng.random() < 0.08 else PAYLOAD_VALUES[name]
        )
        for name in payloads.EVENT_PROPERTIES.get(event_name, ["outcome"])
    }
    text = json.dumps(
        {"outcome": "RTO", "debug": {"latency_ms": 1}, **properties}
        if rng.random() < 0.1
        else properties
    )
    return rng.choice(
        [text] * 50
        + [None, "", "null", "{}", text[:-1], f"[{text}]", text + "x", f"{text},{text}"]
    )


def _generate_session_events(
    rng: RandomDataGenerator, request: dict, id_pool: list[int]
) -> list[dict]:
    common_fields = {
        "order_session_id": request["order_session_id"],
        "user_id": request["user_id"],
        "risk_score": rng.maybe(SCORES),
        "risk_band": rng.maybe(["Low", "High", "High", "Very High"]),
        "experiment_variant": rng.maybe(["Control", "Variant"] * 4 + ["Unassigned"]),
    }
    event_names = [
        *payloads.EVENT_PROPERTIES,
        "coupon_tried",
        payloads.SCORED,
        payloads.COMPLETED,
        payloads.RESOLVED,
    ]
    events = []
    for name in rng.choices(
        event_names, k=60 if request["order_session_id"] == "S1" else rng.randrange(12)
    ):
        delay = (
            timedelta(days=rng.choice([0, 3, 30, 31]))
            if name == payloads.RESOLVED
            else timedelta(0)
        )
        event_time = (
            request["requested_at"]
            + delay
            + timedelta(seconds=rng.choice([0, 0, 0, 1]))
        )
        event = {
            field: rng.maybe([value]) for field, value in common_fields.items()
        } | {
            "event_id": id_pool.pop(),
            "event_name": name,
            "event_time": event_time,
            "received_at": event_time
            + timedelta(seconds=rng.choice([-1, 0, 1, 3600, 3601, 500_000])),
            "payload": _generate_payload(rng, name),
        }
        if rng.random() < 0.03:
            event |= {"user_id": rng.user(), "risk_score": rng.choice(SCORES)}
        events += [event] * rng.choice([1] * 8 + [2, 3])
    return events


def generate_edge_case_tables(seed: int = 11) -> dict[Table, list[dict]]:
    rng = RandomDataGenerator(seed)
    requests = [
        {
            "order_session_id": f"S{index}",
            "user_id": rng.user(),
            "device_id": rng.maybe([f"D{rng.randrange(2_500)}"] * 9 + ["counter"]),
            "requested_at": (
                DST_GAP_TIMESTAMP if index == 5 else rng.time([0, 1, 2, 3, 6, 7, 8])
            ),
            "city_tier": rng.maybe(TIERS),
            "item_category": rng.maybe(CATEGORIES),
            "order_value_inr": rng.maybe(VALUES),
            "default_payment_method": rng.maybe(["CoD", "Prepaid"]),
            "app_version": rng.maybe(VERSIONS + ["8.1"] * 10),
        }
        for index in range(450)
    ]
    id_pool = rng.sample(range(100_000), 10_000)
    events = [
        event
        for request in requests
        for event in _generate_session_events(rng, request, id_pool)
    ]
    rng.shuffle(events)
    orders = [_generate_order(rng, index) for index in range(700)]
    exported_orders = [
        rng.choice([orders[index], _generate_order(rng, index + 20)])
        for index in rng.choices(range(640, 700), k=250)
    ]
    signals = [
        {
            "signal_id": index,
            "user_id": rng.user(),
            "signal_time": rng.time([0, 2, 7, 9, 10, 13, 14, 15, 16]),
            "signal_type": rng.choice(["uninstall", "rating", "nps"]),
            "rating_value": rng.maybe([-1, 0, 1, 5, 6, 7, 9, 10, 11]),
        }
        for index in range(300)
    ]
    periods = [(-9, 3), (0, 8), (0, 2), (5, 5), (9, 4), (33, None), (400, 500)]
    return {
        tables.ORDERS: orders,
        tables.EXPORT_LINES: [
            {
                "line_id": id_pool.pop(),
                "file_name": f"export_{index % 3}.csv",
                "raw_line": _generate_export_line(rng, order),
            }
            for index, order in enumerate(exported_orders)
        ],
        tables.SCORES: [
            {
                "order_id": f"O{index}",
                "model_version": rng.choice(["m1", "m2"]),
                "live_score": rng.maybe(
                    [*SCORES, *(round(rng.uniform(0, 100), 1) for _ in range(5))]
                ),
                "shadow_probability": rng.maybe(
                    [0.0, 0.0625, 0.1875, 0.5, 1.0, *(rng.random() for _ in range(5))]
                ),
            }
            for index in range(20, 720)
        ],
        tables.PROFILES: [
            {"user_id": user, **_generate_customer_history(rng)}
            for user in USERS[:40] + USERS[48:]
        ],
        tables.REQUESTS: requests[:-15],
        tables.EVENTS: events,
        tables.TICKETS: [
            {
                "ticket_id": index,
                "user_id": rng.user(),
                "opened_at": rng.time([0, 2, 3, 7, 9]),
                "topic": rng.maybe(["cod_fee", "delivery"]),
                "message_text": rng.maybe(
                    ["", "where is my parcel", "my friend paid no fee"]
                ),
            }
            for index in range(200)
        ],
        tables.SIGNALS: signals + signals[:20],
        tables.BAND_CALENDAR: [
            {
                "period_id": index,
                "period_name": f"sale {index}",
                "valid_from": START
                + timedelta(
                    days=start_day, hours=4 * (index % 2 == 1 and start_day > 0)
                ),
                "valid_to": (
                    None
                    if end_day is None
                    else START + timedelta(days=end_day, hours=4)
                ),
                "low_max": 20.1 + index,
                "medium_max": 50.0,
                "high_max": 99.0,
            }
            for index, (start_day, end_day) in enumerate(periods)
        ],
        tables.RETURN_REASONS: [
            {"rto_reason_code": code, "cause": cause} for code, cause in REASONS.items()
        ],
    }
