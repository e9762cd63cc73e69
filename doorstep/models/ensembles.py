"""Convert fitted trees to a native Spark ML model that can score, save and load without this package."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from doorstep.models.binning import FeatureBins
from doorstep.models.histograms import Node, Tree
from doorstep.sources.scratch import make_scratch_path

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_TREE_SCHEMA = "treeID int, metadata string, weights double"


def _build_node_data(
    node_id: int, node: Node, features: Sequence[FeatureBins]
) -> tuple:
    mean = node.total / (node.rows or 1)
    mean_square = node.squares / (node.rows or 1)
    split = (-1, [], -1)
    if node.children:
        vector_index, threshold = features[node.feature].question(node.split)
        split = (vector_index, [threshold], -1)
    impurity_stats = [float(node.rows), node.total, node.squares]
    children = node.children or (-1, -1)
    return (
        node_id,
        mean,
        max(mean_square - mean**2, 0.0),
        impurity_stats,
        node.rows,
        node.gain,
        *children,
        split,
    )


def to_spark_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    features: Sequence[FeatureBins],
    vector_size: int,
) -> GBTClassificationModel:
    """Build a Spark model from the trees and the estimator's params.

    Spark accepts already fitted trees only by loading a saved model, so they are written to a scratch path first.
    """

    def build_metadata(
        class_name: str, uid: str, param_map: dict, **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(time.time() * 1000),
            "uid": uid,
        }
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {**header, "sparkVersion": spark.version, **params, **extra_metadata}
        )

    model_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_params = {
        name: model_params[name] for name in ("impurity", "maxDepth", "maxBins", "seed")
    }
    sizes = {"numFeatures": vector_size, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator.uid, model_params, **sizes
    )
    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        uid = f"{estimator.uid}_{tree_id}"
        tree_rows.append(
            (
                tree_id,
                build_metadata(
                    "regression.DecisionTreeRegressionModel", uid, tree_params
                ),
                float(tree.weight),
            )
        )
        node_rows += [
            (tree_id, _build_node_data(node_id, node, features))
            for node_id, node in enumerate(tree.nodes)
        ]
    model_path = make_scratch_path(spark, "grown-trees")
    parallelize = spark.sparkContext.parallelize
    spark.createDataFrame(
        parallelize([(model_metadata,)], 1), "value string"
    ).write.text(f"{model_path}/metadata")
    spark.createDataFrame(parallelize(tree_rows, 1), _TREE_SCHEMA).write.parquet(
        f"{model_path}/treesMetadata"
    )
    spark.createDataFrame(parallelize(node_rows, 1), _NODE_SCHEMA).write.parquet(
        f"{model_path}/data"
    )
    return GBTClassificationModel.load(model_path)
