"""Test loading and merging CSV exports. The malformed lines are synthetic test data."""

import csv
import io
import random

import pytest

from doorstep.jobs.order_feed import OrderFeed
from doorstep.operators.export_lines import parse_lines
from doorstep.sources.tables import EXPORT_LINES, ORDERS
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows


def make_csv_line(**fields):
    return ",".join(
        {"order_id": "O1", **fields}.get(name, "") for name in ORDERS.columns
    )


def export(spark, lines):
    return create_df(
        spark,
        EXPORT_LINES,
        [
            {"line_id": line_id, "file_name": "f", "raw_line": line}
            for line_id, line in enumerate(lines)
        ],
    )


def test_parse_lines_reports_rejection_reasons(spark):
    accepted = (None, None)
    cases = {
        make_csv_line(): accepted,
        make_csv_line(
            pincode="+2147483647",
            cart_value="-007",
            rto_status="tRUE",
            historical_rto_rate="-.5E-3",
        ): accepted,
        make_csv_line(
            order_date='"2024-02-29 23:59:59"', city_tier='"' + 'x,""' * 50_000 + '"'
        ): accepted,
        " ": ("field_count", None),
        make_csv_line() + ",": ("field_count", None),
        make_csv_line(city_tier='"open'): ("field_count", None),
        make_csv_line(city_tier='"a"b'): ("field_count", None),
        make_csv_line(order_id='""', pincode="far"): ("missing_order_id", None),
        make_csv_line(order_date="2025-02-29 10:00:00", pincode="far"): (
            "bad_value",
            "order_date",
        ),
        make_csv_line(order_date="2025-01-01 24:00:00"): ("bad_value", "order_date"),
        make_csv_line(order_date="2025-01-01 10:00:60"): ("bad_value", "order_date"),
        make_csv_line(order_date="2025-1-1 10:00:00"): ("bad_value", "order_date"),
        make_csv_line(pincode="2147483648"): ("bad_value", "pincode"),
        make_csv_line(cart_value='"1,290"'): ("bad_value", "cart_value"),
        make_csv_line(cart_value="1.0"): ("bad_value", "cart_value"),
        make_csv_line(cart_value=" 1"): ("bad_value", "cart_value"),
        make_csv_line(delivery_distance_km="NaN"): (
            "bad_value",
            "delivery_distance_km",
        ),
        make_csv_line(delivery_distance_km="1e999"): (
            "bad_value",
            "delivery_distance_km",
        ),
        make_csv_line(delivery_distance_km="1d"): ("bad_value", "delivery_distance_km"),
        make_csv_line(rto_status="yes"): ("bad_value", "rto_status"),
    }
    skipped = ["", ",".join(ORDERS.columns), '"order_id",cut', "order_id"]
    parsed = collect_by_key(parse_lines(export(spark, [*cases, *skipped])), "line_id")
    assert {
        line_id: (row["reason"], row["bad_column"]) for line_id, row in parsed.items()
    } == dict(enumerate(cases.values()))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_string_fields_round_trip_through_csv(spark, quoting):
    rng = random.Random(2)
    alphabet = [
        ",",
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "\0",
        "\ufeff",
        "\uffff",
        "😀",
        "a",
    ]
    columns = ("order_id", "user_id", "new_vs_returning_user")
    input_rows = [
        {name: "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for name in columns}
        for _ in range(3_000)
    ]

    def serialize_row(fields):
        buffer = io.StringIO()
        csv.DictWriter(buffer, ORDERS.columns, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = collect_by_key(
        parse_lines(export(spark, map(serialize_row, input_rows))), "line_id"
    )
    assert [parsed[line_id]["order"] for line_id in range(len(input_rows))] == [
        dict.fromkeys(ORDERS.columns) | row for row in input_rows
    ]


def test_rejected_line_does_not_supersede_valid_record(spark, tmp_path):
    feed = OrderFeed(spark, tmp_path)
    feed.merge(
        export(
            spark,
            [
                make_csv_line(pincode="1"),
                make_csv_line(pincode="2"),
                make_csv_line(pincode="far"),
            ],
        )
    )
    assert [row["pincode"] for row in collect_rows(feed.orders.read())] == [2]
    assert [row["line_id"] for row in collect_rows(feed.quarantine.read())] == [2]


def test_merge_is_idempotent_and_independent_of_file_order(
    spark, awkward_shop, tmp_path
):
    orders = ORDERS.read(spark, awkward_shop)
    lines = EXPORT_LINES.read(spark, awkward_shop)
    batch_feed = OrderFeed(spark, tmp_path / "together")
    batch_feed.start_from(orders)
    batch_feed.merge(lines)
    for file_index in (2, 0, 1, 0):
        incremental_feed = OrderFeed(spark, tmp_path / "one-by-one")
        incremental_feed.start_from(orders)
        incremental_feed.merge(
            lines.filter(lines.file_name == f"export_{file_index}.csv")
        )
    assert_same_rows(
        collect_rows(incremental_feed.orders.read()),
        collect_rows(batch_feed.orders.read()),
    )
    assert_same_rows(
        collect_rows(incremental_feed.quarantine.read()),
        collect_rows(batch_feed.quarantine.read()),
    )
