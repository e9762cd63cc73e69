"""Tests for shared scratch directories, versioned tables and the CSV export."""

import csv
import random
import shutil
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from doorstep.session import configured
from doorstep.sources import order_csv, versioned
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.order_csv import OrderExport, read_orders_csv
from doorstep.sources.scratch import make_scratch_path, get_checkpoint_dir
from doorstep.sources.tables import ORDERS
from doorstep.sources.versioned import VersionedTable
from tests.support import NO_COALESCE_CONF, collect_by_key, create_df, collect_rows


def create_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def content(table):
    return sorted((row["key"], row["value"]) for row in collect_rows(table.read()))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_scratch_path(spark, "job") != make_scratch_path(spark, "job")


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_incomplete_version_is_ignored_and_preserved(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    incomplete_dir = tmp_path / "0000000001-full"
    create_key_value_df(spark, ("half", 0)).write.parquet(str(incomplete_dir))
    (incomplete_dir / "_SUCCESS").unlink()
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, ("a", 1)))
    table.replace(table.read().union(create_key_value_df(spark, ("b", 2))))
    assert content(VersionedTable(spark, tmp_path)) == [("a", 1), ("b", 2)]
    assert list(incomplete_dir.glob("*.parquet"))


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, key=["key"])
    table.upsert(create_key_value_df(spark, ("a", 1), ("b", 1), ("b", 2)))
    table.upsert(create_key_value_df(spark, ("b", 3), ("c", 3)))
    table.upsert(create_key_value_df(spark, ("c", 4), ("c", 5)))
    table.upsert(create_key_value_df(spark))
    assert content(table) == [("a", 1), ("b", 3), ("c", 4), ("c", 5)]
    with pytest.raises(ValueError, match="key"):
        VersionedTable(spark, tmp_path).read()


@pytest.mark.parametrize("lost", [0, 1])
def test_read_fails_when_base_or_incremental_version_is_missing(spark, tmp_path, lost):
    for key in "abc":
        VersionedTable(spark, tmp_path, key=["key"]).upsert(
            create_key_value_df(spark, (key, 1))
        )
    shutil.rmtree(sorted(tmp_path.iterdir())[lost])
    with pytest.raises(FileNotFoundError, match=f"lacks version {lost + 1}"):
        VersionedTable(spark, tmp_path, key=["key"]).read()


def test_upsert_succeeds_after_interrupted_write(spark, tmp_path):
    VersionedTable(spark, tmp_path, key=["key"]).upsert(
        create_key_value_df(spark, ("a", 1))
    )
    (tmp_path / "0000000002-changes-since-2").mkdir()
    VersionedTable(spark, tmp_path, key=["key"]).upsert(
        create_key_value_df(spark, ("b", 2))
    )
    assert content(VersionedTable(spark, tmp_path, key=["key"])) == [("a", 1), ("b", 2)]


def test_compaction_limits_active_versions_and_full_rewrites(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_WIDTH", 3)
    table = VersionedTable(spark, tmp_path, key=["key"])
    expected = {}
    for i in range(24):
        update = {f"k{i}": i, f"k{i // 3}": -i}
        table.upsert(create_key_value_df(spark, *update.items()))
        expected |= update
        assert len(table.current()) <= 5
    assert (
        content(table)
        == content(VersionedTable(spark, tmp_path, key=["key"]))
        == sorted(expected.items())
    )
    assert len(list(tmp_path.glob("*-full"))) <= 5


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV readers and writers treat specially.
    rng = random.Random(1)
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
        "é",
        "😀",
        "a",
    ]

    def make_text():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    orders = [
        {
            "order_id": f"{make_text()}{i}",
            "user_id": make_text(),
            "new_vs_returning_user": make_text(),
        }
        for i in range(3_000)
    ]
    original_df = create_df(spark, ORDERS, orders)
    export = OrderExport(spark, tmp_path)
    export.replace(original_df)
    assert collect_by_key(export.read(), "order_id") == collect_by_key(
        original_df, "order_id"
    )


def test_export_is_sorted_across_files_and_overwrites_previous_export(spark, tmp_path):
    order_dates = [
        None if i % 7 == 0 else datetime(2025, 3, 9, 2, 30) + timedelta(days=i % 40)
        for i in range(400)
    ]
    orders = [
        {"order_id": f"O{i}", "order_date": day, "rto_status": i % 2 == 0}
        for i, day in enumerate(order_dates)
    ]
    export = OrderExport(spark, tmp_path)
    export.replace(create_df(spark, ORDERS, [{"order_id": "stale"}]))
    with configured(spark, NO_COALESCE_CONF):
        export.replace(create_df(spark, ORDERS, orders))
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    records = [record for lines in files for record in lines[1:]]
    assert len(files) > 1 and all(lines[0] == ORDERS.columns for lines in files)
    assert [record[2] for record in records] == sorted(
        str(day) for day in order_dates if day
    ) + [""] * order_dates.count(None)
    assert {record[-1] for record in records} == {"True", "False"}
    assert spark.read.csv(str(tmp_path), header=True).count() == len(orders)
    assert spark.read.csv(f"{tmp_path}/*", header=True).count() == len(orders)


def test_export_stays_sorted_when_one_task_writes_over_1000_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_csv, "ROWS_PER_FILE", 1)
    orders = [
        {"order_id": f"O{day}", "order_date": datetime(2025, 1, 1) + timedelta(day)}
        for day in range(1_020)
    ]
    OrderExport(spark, tmp_path).replace(create_df(spark, ORDERS, orders))
    exported_ids = [
        path.read_text().splitlines()[1].split(",")[0]
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert exported_ids == [order["order_id"] for order in orders]


def test_csv_reader_rejects_missing_or_incomplete_export_but_accepts_empty_export(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no CSV"):
        read_orders_csv(spark, str(tmp_path))
    OrderExport(spark, tmp_path).replace(create_df(spark, ORDERS, []))
    assert read_orders_csv(spark, str(tmp_path)).count() == 0
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="not complete"):
        read_orders_csv(spark, str(tmp_path))
