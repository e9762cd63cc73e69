"""Tests for the command-line interface."""

import pytest

from doorstep.cli import main
from doorstep.plans.catalog import get_all_queries
from doorstep.sources.tables import ORDERS
from doorstep.sources.versioned import VersionedTable


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in get_all_queries().items()
    }


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["query", "base_rto_rates"], "."),
        (
            [
                "sql",
                "SELECT order_date::DATE AS order_day, count(*) AS orders FROM placed_orders GROUP BY 1",
            ],
            ".",
        ),
        (["merge-orders"], "quarantine"),
        (["explain"], "coefficients"),
        (
            ["production", "--trees", "2", "--max-training-rows", "300"],
            "interventions/results",
        ),
        (["decide"], "manual_review"),
        (["stream", "latency"], "figures"),
    ],
)
def test_commands_write_to_output_directory(
    spark, small_shop, tmp_path, command, table
):
    main([*command, "--data", small_shop, "--out", str(tmp_path)])
    assert VersionedTable(spark, tmp_path / table).read().count() > 0


def test_interventions_from_csv_files_fall_back_to_the_heuristic(
    spark, small_shop, tmp_path, capsys
):
    main(["export-orders", "--data", small_shop, "--out", str(tmp_path / "csv")])
    main(
        [
            "intervene",
            "--orders-csv",
            str(tmp_path / "csv"),
            "--data",
            str(tmp_path),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert "heuristic" in capsys.readouterr().out
    assert (
        VersionedTable(spark, tmp_path / "out" / "results").read().count()
        == ORDERS.read(spark, small_shop).count()
    )
