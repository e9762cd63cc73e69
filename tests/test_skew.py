"""Test that skew-aware operators match simple single-node reference implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, desc, spark_partition_id

from doorstep.operators import components
from doorstep.operators.ordered import (
    quantile,
    rank_values,
    with_running_totals,
    compute_upper_quartile,
    value_counts,
)
from doorstep.operators.skew import find_hot_keys, lookup, lookup_summary
from doorstep.session import configured
from doorstep.sources.literals import create_small_dataframe
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            rng.randrange(-50, 500),
        )
        for row_id in range(3_000)
    ]


@pytest.fixture
def facts(spark, rows):
    return create_small_dataframe(
        spark, rows, "id bigint, key string, amount bigint"
    ).repartition(4)


@pytest.fixture
def dimension(spark):
    return create_small_dataframe(
        spark,
        [("hot", -1), *((f"k{i}", i) for i in range(260))],
        "key string, extra bigint",
    )


def test_find_hot_keys_flags_only_high_frequency_keys(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert {row["key"] for row in collect_rows(facts.filter(hot_keys.matches()))} == {
        "hot",
        None,
    }
    assert not find_hot_keys(facts, ["id"])


@pytest.mark.parametrize("join", [lookup, lookup_summary])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(facts, dimension, join, how):
    joined = join(facts, dimension, "key", spread_by="id", how=how)
    assert_same_rows(
        collect_rows(joined), collect_rows(facts.join(dimension, "key", how))
    )


def test_lookup_distributes_hot_key_across_partitions(spark, facts, dimension):
    with configured(spark, NO_COALESCE_CONF):
        joined = lookup(facts, dimension, "key", spread_by="id").select(
            spark_partition_id().alias("task"), "extra"
        )
        partition_sizes = Counter(row["task"] for row in collect_rows(joined))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_summary_is_broadcast_only_when_row_count_is_small(facts, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_summary(facts, dimension.filter("extra < 9"), "key", spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_summary(facts, dimension, "key", spread_by="id")
    )


def test_splits_thousands_of_hot_keys_with_many_shuffle_partitions(spark):
    facts = spark.range(2_500 * 60).selectExpr("id % 2500 as key")
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys = find_hot_keys(facts, ["key"])
    assert collect_rows(facts.select(hot_keys.parts().alias("parts")).distinct()) == [
        {"parts": 4}
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(facts, rows, by):
    totals = collect_by_key(
        with_running_totals(facts, by, [desc("id")], ["amount"]), "id"
    )
    assert len(totals) == len(rows)
    for group in {key for _, key, _ in rows} if by else [None]:
        group_rows = sorted(
            (row for row in rows if not by or row[1] == group), reverse=True
        )
        expected = list(accumulate(amount for _, _, amount in group_rows))
        assert [
            totals[row_id]["running_amount"] for row_id, _, _ in group_rows
        ] == expected
        assert {totals[row_id]["total_amount"] for row_id, _, _ in group_rows} == {
            expected[-1]
        }


def test_quantiles_are_exact_for_hot_keys_and_small_groups(facts, rows):
    fractions = [0.0, 0.5, 0.95, 1.0]
    ranked = rank_values(value_counts(facts, ["key"], "amount"), ["key"])
    quantiles_by_key = collect_by_key(
        ranked.groupBy("key").agg(array(*map(quantile, fractions)).alias("values")),
        "key",
    )
    for group, row in quantiles_by_key.items():
        assert row["values"] == pytest.approx(
            np.quantile([amount for _, key, amount in rows if key == group], fractions)
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, None, 3, 4], 3.25), ([7], 7.0), ([None], None), ([], None)],
)
def test_upper_quartile(spark, values, expected):
    assert (
        compute_upper_quartile(
            create_small_dataframe(
                spark, [(value,) for value in values], "amount bigint"
            ),
            "amount",
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_shortcut", [1, 40, 10_000])
def test_connected_components_on_path_star_and_cycle_graphs(
    spark, monkeypatch, rows_per_shortcut
):
    nodes = [f"n{i}" for i in range(700)] + ["", "Ｚ", "😀", "n1\0a", "n1\0b"]
    random.Random(5).shuffle(nodes)
    path = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(path),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges_df = create_small_dataframe(
        spark,
        [(max(edge), min(edge)) for edge in edges + edges[:9]],
        "node string, anchor string",
    )
    monkeypatch.setattr(components, "_BATCHES_PER_SHORTCUT", 1)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_shortcut)}
    ):
        roots = {
            node: row["anchor"]
            for node, row in collect_by_key(
                components.find_connected_components(edges_df), "node"
            ).items()
        }
    assert roots == {
        node: min(component)
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    }
