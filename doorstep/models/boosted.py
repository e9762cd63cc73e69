"""Gradient-boosted trees with isotonic calibration: the model whose probabilities drive decisions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from doorstep.functions.bands import score_and_band
from doorstep.functions.columns import clip
from doorstep.models.binning import build_binned_blocks, learn_bins
from doorstep.models.calibration import fit_calibration, identity_calibration
from doorstep.models.ensembles import to_spark_model
from doorstep.models.features import FeatureEncoder, apply_stages
from doorstep.models.folds import SEED
from doorstep.models.histograms import fit_trees
from doorstep.models.logistic import TOP_DRIVERS
from doorstep.models.training import MAX_ROWS_UNPACKED, TooFewLabels, TrainingSet
from doorstep.session import distribute_package
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import make_scratch_path


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    Each level of each tree requires a pass over the training data. If that is too expensive, ``max_training_rows``
    downsamples it by id hash, stratified by label. Calibration, evaluation and scoring still cover all orders.
    """

    trees: int = 250
    depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.8
    seed: int = SEED
    max_training_rows: int | None = None


DEFAULT_BOOSTING = Boosting()
IMPORTANCE_SCHEMA = "driver_rank int, feature string, importance double"

# Checkpoint interval for the running predictions, which bounds recomputation after executor loss.
_TREES_PER_CHECKPOINT = 20


def _raw_probability() -> Column:
    return vector_to_array(col("probability"))[1].alias("raw_probability")


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted, uncalibrated tree ensemble and its feature encoder."""

    encoder: FeatureEncoder
    ensemble: GBTClassificationModel

    @classmethod
    def fit(
        cls, training: TrainingSet, boosting: Boosting = DEFAULT_BOOSTING
    ) -> BoostedTrees:
        if not training.size:
            raise TooFewLabels("There are no resolved orders to train on")
        estimator = GBTClassifier(
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.learning_rate,
            subsamplingRate=boosting.row_share,
            seed=boosting.seed,
            checkpointInterval=_TREES_PER_CHECKPOINT,
        )
        if training.size <= MAX_ROWS_UNPACKED:
            return cls(training.encoder, estimator.fit(training.examples))
        spark = training.rows.sparkSession
        distribute_package(spark)
        features = learn_bins(training, boosting.seed)
        blocks = build_binned_blocks(
            training, features, boosting.trees, boosting.row_share, boosting.seed
        )
        trees = fit_trees(
            blocks, features, boosting.trees, boosting.depth, boosting.learning_rate
        )
        return cls(
            training.encoder,
            to_spark_model(
                spark, estimator, trees, features, len(training.encoder.inputs)
            ),
        )

    def weighted_trees(self, spark: SparkSession) -> list[tuple[dict[int, Row], float]]:
        """Return each tree's nodes, keyed by id, and its weight. Spark only exposes the nodes in a saved model."""
        model_path = make_scratch_path(spark, "trees")
        self.ensemble.save(model_path)
        nodes = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .orderBy("treeID")
        )
        nodes_by_tree = groupby(
            nodes.take(self.ensemble.totalNumNodes), key=lambda node: node.treeID
        )
        return list(
            zip(
                ({node.id: node for node in tree} for _, tree in nodes_by_tree),
                self.ensemble.treeWeights,
            )
        )

    def importance_table(
        self, spark: SparkSession, top: int = TOP_DRIVERS
    ) -> DataFrame:
        """Return the top features by normalized impurity reduction, breaking ties by name.

        Each split's gain is scaled by its tree's weight. Spark's built-in importances ignore these weights (1 for
        the first tree, the learning rate for the rest), and so rank noise above the strongest signals.
        """
        names = self.encoder.names
        gains = [0.0] * len(names)
        for tree, weight in self.weighted_trees(spark):
            for node in tree.values():
                if node.leftChild >= 0:
                    gains[node.split.featureIndex] += weight * node.gain * node.rawCount
        ranked = sorted(zip(names, gains), key=lambda pair: (-pair[1], pair[0]))[:top]
        rows = [
            (rank, name, gain / (sum(gains) or 1))
            for rank, (name, gain) in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)

    def calibrate(self, held_out: DataFrame) -> PipelineModel:
        """Calibrate on held-out orders and return the encoder, ensemble and calibration as one saveable pipeline.

        Falls back to the identity calibration if ``held_out`` is empty.
        """
        predictions = self.ensemble.transform(self.encoder.transform(held_out)).select(
            _raw_probability(), "rto_status"
        )
        calibration = fit_calibration(
            predictions, "raw_probability", "calibrated_probability"
        )
        calibration = calibration or identity_calibration(
            held_out.sparkSession, "calibrated_probability"
        )
        calibration.setFeaturesCol("probability").setFeatureIndex(1)
        return PipelineModel([*self.encoder.stages(), self.ensemble, calibration])


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add the ensemble's ``raw_probability`` and the calibrated ``rto_probability`` with its score and band."""
    probability = clip(col("calibrated_probability"), 0.0, 1.0)
    return apply_stages(model.stages, orders).select(
        *orders.columns,
        _raw_probability(),
        probability.alias("rto_probability"),
        *score_and_band(probability),
    )
