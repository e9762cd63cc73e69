"""Train, evaluate and deploy the order risk models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from doorstep.functions.columns import explode_records, named_struct
from doorstep.functions.orders import is_labelled
from doorstep.models.boosted import (
    DEFAULT_BOOSTING,
    BoostedTrees,
    Boosting,
    score_orders,
)
from doorstep.models.features import ORDER_FEATURES, PRE_DELIVERY_FEATURES, FeatureSet
from doorstep.models.folds import TEST, TRAIN, VALIDATION, summarize_folds, with_folds
from doorstep.models.logistic import LogisticRiskModel
from doorstep.models.training import (
    MAX_ROWS_UNPACKED,
    TooFewLabels,
    TrainingSet,
    prepare_training_set,
    compute_task_count,
)
from doorstep.operators import score_quality
from doorstep.session import CODEGEN_METHOD_LIMIT_SETTINGS, configured, run_concurrently
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import materialize_as_parquet
from doorstep.sources.versioned import VersionedModel, publish_table, publish_tables

LOGISTIC = "LogisticRegression"
BOOSTED = "GradientBoosting"
CALIBRATED = "GBM_Calibrated"
COMPARED_MODEL_FOLDS = (
    (LOGISTIC, VALIDATION),
    (BOOSTED, VALIDATION),
    (LOGISTIC, TEST),
    (CALIBRATED, TEST),
)
METRIC_DECIMALS = 4
SCORED_ORDERS = "scored_orders"
MODEL = "model"
SCORES = "scores"


def _in_fold(*folds: str) -> Column:
    return col("fold").isin(*folds)


def _prepare_training_set(
    split_orders: DataFrame, features: FeatureSet, boosting: Boosting
) -> TrainingSet:
    return prepare_training_set(
        split_orders.filter(_in_fold(TRAIN)),
        features,
        max_rows=boosting.max_training_rows,
    )


def fit_explanatory_model(orders: DataFrame) -> LogisticRiskModel:
    """Fit the logistic model on all labelled orders. Both classes are required for meaningful coefficients."""
    training = prepare_training_set(orders.filter(is_labelled()), ORDER_FEATURES)
    if not training.has_both_labels:
        raise TooFewLabels("Explaining risk needs both returned and kept orders")
    return LogisticRiskModel.fit(training)


def publish_factors(orders: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each order's top risk ``factors`` and the ``coefficients`` needed to recompute them."""
    model = fit_explanatory_model(orders)
    tables = {
        "coefficients": model.coefficient_table(orders.sparkSession),
        "factors": model.order_factors(orders),
    }
    return publish_tables(tables, output_dir)


def fit_trees(
    split_orders: DataFrame,
    features: FeatureSet = ORDER_FEATURES,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> BoostedTrees:
    """Fit the boosted trees and their feature encoder on the training fold only."""
    return BoostedTrees.fit(
        _prepare_training_set(split_orders, features, boosting), boosting
    )


@dataclass(frozen=True)
class Candidates:
    """The logistic and boosted models fitted on the training fold, with their predictions on ``held_out`` orders."""

    folded: DataFrame
    logistic: LogisticRiskModel
    trees: BoostedTrees
    calibrated: PipelineModel
    held_out: DataFrame

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        features: FeatureSet = ORDER_FEATURES,
        boosting: Boosting = DEFAULT_BOOSTING,
    ) -> Candidates:
        spark = orders.sparkSession
        split_orders = with_folds(orders)
        training = _prepare_training_set(split_orders, features, boosting)
        fit_fns = (
            lambda: LogisticRiskModel.fit(training),
            lambda: BoostedTrees.fit(training, boosting),
        )
        # Packed blocks stay on the executors that first compute them, and are only distributed evenly on an idle cluster.
        logistic, trees = (
            run_concurrently(spark, *fit_fns)
            if training.size <= MAX_ROWS_UNPACKED
            else (fit() for fit in fit_fns)
        )
        # Scoring costs far more than reading, so partitioning by file size would give too few, skewed tasks.
        holdout = split_orders.filter(_in_fold(VALIDATION, TEST)).repartition(
            compute_task_count(training.size), "order_id"
        )
        with configured(spark, CODEGEN_METHOD_LIMIT_SETTINGS):
            calibrated = trees.calibrate(holdout.filter(_in_fold(VALIDATION)))
            scored = score_orders(calibrated, holdout)
            predictions = materialize_as_parquet(
                logistic.with_probability(scored, "logistic_probability"), "held-out"
            )
        return cls(split_orders, logistic, trees, calibrated, predictions)

    def predictions(self) -> DataFrame:
        """Return one row per held-out order and model. Tree probabilities are calibrated only for the test fold."""
        logistic = named_struct(model=LOGISTIC, probability=col("logistic_probability"))
        raw = named_struct(model=BOOSTED, probability=col("raw_probability"))
        calibrated = named_struct(model=CALIBRATED, probability=col("rto_probability"))
        model_predictions = explode_records(
            [logistic, when(_in_fold(TEST), calibrated).otherwise(raw)]
        )
        return self.held_out.select("order_id", "fold", "rto_status", model_predictions)


def publish_comparison(candidates: Candidates, output_dir: str) -> dict[str, DataFrame]:
    """Write ``predictions``, then the ``metrics`` computed from the written table. An empty fold has null metrics."""
    predictions = publish_table(candidates.predictions(), f"{output_dir}/predictions")
    group_cols = ["model", "fold"]
    metrics = score_quality.compute_quality_metrics(
        score_quality.sweep_thresholds(predictions, group_cols), group_cols
    )
    model_folds = create_small_dataframe(
        predictions.sparkSession, COMPARED_MODEL_FOLDS, "model string, fold string"
    )
    metrics = model_folds.join(metrics, group_cols, "left").fillna(
        {"orders": 0, "rto_count": 0}
    )
    rounded = {
        name: F.round(name, METRIC_DECIMALS)
        for name, dtype in metrics.dtypes
        if dtype == "double"
    }
    return {
        "predictions": predictions,
        "metrics": publish_table(metrics.withColumns(rounded), f"{output_dir}/metrics"),
    }


def publish_findings(candidates: Candidates, output_dir: str) -> dict[str, DataFrame]:
    """Write all reports, then the scored test orders, which therefore act as a completion marker.

    The operating threshold is selected on the validation fold to keep the test evaluation unbiased.
    """
    spark = candidates.folded.sparkSession
    holdout = candidates.held_out.withColumn("probability", col("rto_probability"))
    sweep = score_quality.sweep_thresholds(
        holdout.filter(_in_fold(VALIDATION)), ["fold"]
    )
    test_orders = holdout.filter(_in_fold(TEST))
    reports = {
        "folds": summarize_folds(candidates.folded),
        "operating_threshold": score_quality.operating_threshold(sweep, ["fold"]),
        "bands": score_quality.compute_band_calibration(test_orders),
        "logistic_drivers": candidates.logistic.coefficient_table(spark).filter(
            "is_top_driver"
        ),
        "boosted_drivers": candidates.trees.importance_table(spark),
    }
    comparison_tables, report_tables = run_concurrently(
        spark,
        lambda: publish_comparison(candidates, output_dir),
        lambda: publish_tables(reports, output_dir),
    )
    scored = test_orders.drop(
        "fold", "probability", "raw_probability", "logistic_probability"
    )
    output = scored.withColumn("actual_rto", col("rto_status").cast("int"))
    return (
        comparison_tables
        | report_tables
        | {SCORED_ORDERS: publish_table(output, f"{output_dir}/{SCORED_ORDERS}")}
    )


def train_and_score(
    orders: DataFrame, output_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> dict[str, DataFrame]:
    """Run the full risk job: split, fit both models, calibrate, and publish the reports and scored test orders."""
    return publish_findings(Candidates.fit(orders, boosting=boosting), output_dir)


def train_and_save_model(
    orders: DataFrame, output_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> PipelineModel:
    """Train and calibrate on pre-delivery features, and save the encoder, trees and calibrator as one pipeline."""
    split_orders = with_folds(orders)
    model = fit_trees(split_orders, PRE_DELIVERY_FEATURES, boosting).calibrate(
        split_orders.filter(_in_fold(VALIDATION))
    )
    VersionedModel(orders.sparkSession, f"{output_dir}/{MODEL}").replace(model)
    return model


def score_with_saved_model(orders: DataFrame, output_dir: str) -> DataFrame:
    """Load the model that ``train_and_save_model`` saved in ``output_dir`` and write ``scores`` for every order."""
    scored = score_orders(
        VersionedModel(orders.sparkSession, f"{output_dir}/{MODEL}").read(), orders
    )
    unresolved = col("rto_status").isNull().alias("unresolved")
    scores = scored.select(
        "order_id", unresolved, "rto_probability", "rto_risk_score", "risk_band"
    )
    return publish_table(scores, f"{output_dir}/{SCORES}")
