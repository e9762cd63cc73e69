"""Check that optimizations for fitting, scoring and explaining large datasets do not change results."""

import pytest
from pyspark.ml.classification import GBTClassifier

from doorstep.models import boosted, histograms
from doorstep.models.boosted import BoostedTrees, Boosting
from doorstep.models.features import FeatureSet
from doorstep.models.training import prepare_training_set

FEATURES = FeatureSet(
    {"amount": "amount", "visits": "visits", "fee": "40"}, ("zone", "payment")
)


def generate_synthetic_orders(spark, num_rows):
    """Generate synthetic orders with missing values and a noisy label that depends on several features."""
    orders_df = spark.range(num_rows).selectExpr(
        "'O' || id as order_id",
        "if(id % 31 = 0, null, pmod(xxhash64(id, 1), 5000)) as amount",
        "pmod(xxhash64(id, 2), 9) as visits",
        "if(id % 17 = 0, null, 'zone ' || pmod(xxhash64(id, 3), 20)) as zone",
        "if(pmod(xxhash64(id, 4), 3) = 0, 'cash', 'card') as payment",
    )
    risk_expr = "nvl(amount, 0) / 200 + 2 * visits + 25 * int(payment = 'cash') + 30 * int(zone <=> 'zone 7')"
    return orders_df.selectExpr(
        "*", f"pmod(xxhash64(order_id, 5), 100) < {risk_expr} as rto_status"
    )


@pytest.mark.parametrize(
    ("size", "boosting"),
    [(260_000, Boosting(trees=10)), (9_000, Boosting(2, 4, 0.3, 1.0, 7))],
)
def test_packed_block_fit_matches_gbt_classifier(spark, monkeypatch, size, boosting):
    training_set = prepare_training_set(
        generate_synthetic_orders(spark, size), FEATURES
    )
    with monkeypatch.context() as patch:
        patch.setattr(boosted, "MAX_ROWS_UNPACKED", size)
        expected = BoostedTrees.fit(training_set, boosting).weighted_trees(spark)
    if size < 10_000:
        monkeypatch.setattr(boosted, "MAX_ROWS_UNPACKED", 0)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 8)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    actual = BoostedTrees.fit(training_set, boosting).weighted_trees(spark)

    def get_structure(tree):
        return {
            node_id: (node.split, node.rawCount, node.leftChild, node.rightChild)
            for node_id, node in tree.items()
        }

    def get_node_stats(tree):
        return {
            (node_id, name): node[name]
            for node_id, node in tree.items()
            for name in ("prediction", "impurity", "gain")
        }

    for (tree, weight), (expected_tree, expected_weight) in zip(
        actual, expected, strict=True
    ):
        assert (get_structure(tree), weight) == (
            get_structure(expected_tree),
            expected_weight,
        )
        assert get_node_stats(tree) == pytest.approx(
            get_node_stats(expected_tree), abs=1e-8
        )
