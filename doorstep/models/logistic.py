"""Class-balanced logistic regression: the baseline model, and an interpretable one for support and compliance."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    exp,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
    zip_with,
)

from doorstep.functions.columns import named_struct
from doorstep.models.features import FeatureEncoder
from doorstep.models.newton import MAX_INPUTS, minimize_log_loss
from doorstep.models.training import MAX_ROWS_UNPACKED, TooFewLabels, TrainingSet
from doorstep.sources.literals import literal_array, create_small_dataframe

# Inverse L2 strength: the weight of the summed log-loss relative to half the sum of squared coefficients.
INVERSE_REGULARIZATION = 0.5
TOP_DRIVERS = 15
FACTORS_PER_ORDER = 3
_MAX_ITERATIONS = 1_000

COEFFICIENT_SCHEMA = (
    "feature string, coefficient double, driver_rank int, is_top_driver boolean"
)


def compute_class_weights(returned_count: int, kept_count: int) -> tuple[float, float]:
    """Compute balanced class weights for returned and kept orders."""
    return (returned_count + kept_count) / (2 * returned_count), (
        returned_count + kept_count
    ) / (2 * kept_count)


@dataclass(frozen=True)
class LogisticRiskModel:
    """A linear model of the log-odds of a return, with an intercept and one coefficient per encoded feature."""

    encoder: FeatureEncoder
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(cls, training: TrainingSet) -> LogisticRiskModel:
        """Fit the model. With only one class, the optimum predicts that class with probability 1 for any input."""
        if not training.size:
            raise TooFewLabels("There are no resolved orders to train on")
        if not training.has_both_labels:
            intercept = math.inf if training.returned else -math.inf
            return cls(
                training.encoder, [0.0] * len(training.encoder.inputs), intercept
            )
        returned_weight, kept_weight = compute_class_weights(
            training.returned, training.kept
        )
        if (
            training.size > MAX_ROWS_UNPACKED
            and len(training.encoder.inputs) <= MAX_INPUTS
        ):
            optimum = minimize_log_loss(
                training,
                (returned_weight, kept_weight),
                1 / INVERSE_REGULARIZATION,
                _MAX_ITERATIONS,
            )
            return cls(training.encoder, optimum[:-1], optimum[-1])
        weight = when(col("label") == 1, returned_weight).otherwise(kept_weight)
        # Spark averages the loss, but INVERSE_REGULARIZATION applies to its sum. The weights sum to the row count.
        estimator = LogisticRegression(
            regParam=1 / (INVERSE_REGULARIZATION * training.size),
            standardization=False,
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
        )
        fitted = estimator.fit(training.examples.withColumn("weight", weight))
        return cls(
            training.encoder, fitted.coefficients.toArray().tolist(), fitted.intercept
        )

    def _terms(self) -> Column:
        """Return the log-odds contribution of each entry produced by ``with_entries``."""
        coefficients = literal_array(self.coefficients, "double")
        return zip_with(
            "places", "values", lambda index, value: coefficients[index] * value
        )

    def with_probability(self, orders: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability. Class weighting inflates it, so it ranks well but is not calibrated."""
        coefficients = literal_array(self.coefficients, "double")
        indices = col("places")
        values = col("values")
        # A plain sum benefits from codegen, whereas higher-order array functions are interpreted per element.
        terms = (
            coefficients[indices[i]] * values[i]
            for i in range(len(self.encoder.sources))
        )
        log_odds = sum(terms, lit(self.intercept))
        return self.encoder.with_entries(orders).select(
            *orders.columns, (1 / (1 + exp(-log_odds))).alias(name)
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients ranked by absolute value, followed by the unranked intercept."""
        ranked = sorted(
            zip(self.encoder.names, self.coefficients),
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )
        rows = [
            (name, value, rank, rank <= TOP_DRIVERS)
            for rank, (name, value) in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(
            spark,
            [*rows, ("intercept", self.intercept, None, False)],
            COEFFICIENT_SCHEMA,
        )

    def order_factors(
        self, orders: DataFrame, top_n: int = FACTORS_PER_ORDER
    ) -> DataFrame:
        """Return each order's ``top_n`` features by log-odds contribution, breaking ties by feature name."""
        names = self.encoder.names
        sorted_indices = sorted(range(len(names)), key=names.__getitem__)
        name_ranks = literal_array(
            sorted(range(len(names)), key=sorted_indices.__getitem__), "int"
        )

        def build_sort_key(index: Column, term: Column | float) -> Column:
            return named_struct(negated=0.0 - term, name_rank=name_ranks[index])

        # Inactive indicators all contribute 0, so only the first few by name can rank in the top N.
        inactive = array_except(
            literal_array(sorted_indices[: top_n + len(self.encoder.sources)], "int"),
            "places",
        )
        candidates = concat(
            zip_with("places", self._terms(), build_sort_key),
            transform(inactive, lambda index: build_sort_key(index, 0.0)),
        )
        top_factors = posexplode(F.slice(sort_array(candidates), 1, top_n)).alias(
            "before", "factor"
        )
        return (
            self.encoder.with_entries(orders)
            .select("order_id", top_factors)
            .select(
                "order_id",
                (col("before") + 1).alias("factor_rank"),
                literal_array(sorted(names), "string")[col("factor.name_rank")].alias(
                    "feature"
                ),
                (0.0 - col("factor.negated")).alias("contribution"),
            )
        )
