"""Estimating return risk: rules, features, models and their explanations."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.orders import is_labelled
from doorstep.jobs import checkout, risk_model
from doorstep.models import features
from doorstep.models.boosted import IMPORTANCE_SCHEMA
from doorstep.models.explanations import explain_orders
from doorstep.models.features import ORDER_FEATURES
from doorstep.models.folds import summarize_folds, with_folds
from doorstep.models.logistic import COEFFICIENT_SCHEMA
from doorstep.models.training import TooFewLabels
from doorstep.operators import customer_context, rule_scores
from doorstep.plans.inputs import Query
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import make_scratch_path
from doorstep.sources.tables import EVENTS, ORDERS, PROFILES, REQUESTS

log = logging.getLogger(__name__)

FEEDBACK_TEST_START = datetime(2025, 10, 13)


def heuristic_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick return probability for every order from six weighted signs."""
    return rule_scores.with_heuristic_risk(ORDERS.read(spark, data_dir)).select(
        "order_id", "raw_score", "rto_prob"
    )


def rule_logit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """A return probability for every order from a fixed log-odds rule that can be audited line by line."""
    return rule_scores.with_rule_logit_risk(ORDERS.read(spark, data_dir)).select(
        "order_id", "logit", "rto_prob"
    )


def new_user_cohort_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first order, the return rate of like orders on earlier days, with its uncertainty."""
    return customer_context.compute_new_user_priors(ORDERS.read(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved order's fold: 70% train, 15% validation and 15% test, all with the same return rate."""
    return with_folds(ORDERS.read(spark, data_dir)).select(
        "order_id", "rto_status", "fold"
    )


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's size and return rate, and the class weights that would balance it."""
    return summarize_folds(with_folds(ORDERS.read(spark, data_dir)))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's fifteen numeric features, standardised by the resolved orders."""
    orders = ORDERS.read(spark, data_dir)
    return features.standardize(orders, learn_from=orders.filter(is_labelled()))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category indicators that are 1 for each order, with levels learned from the resolved orders."""
    orders = ORDERS.read(spark, data_dir)
    return features.one_hot_encode(orders, learn_from=orders.filter(is_labelled()))


def _empty_on_insufficient_labels(schema: str) -> Callable[[Query], Query]:
    """For queries that describe a model: where none can be fitted, say so and return an empty table."""

    def guard(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except TooFewLabels as reason:
                log.warning("%s has no rows. %s.", query.__name__, reason)
                return create_small_dataframe(spark, [], schema)

        return guarded

    return guard


@_empty_on_insufficient_labels(COEFFICIENT_SCHEMA)
def logistic_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked coefficients of the class-balanced logistic model; empty unless both outcomes occur."""
    return risk_model.fit_explanatory_model(
        ORDERS.read(spark, data_dir)
    ).coefficient_table(spark)


@_empty_on_insufficient_labels(
    "order_id string, factor_rank int, feature string, contribution double"
)
def logistic_order_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raise each order's risk most, for support staff; the coefficients are written too."""
    return risk_model.publish_factors(
        ORDERS.read(spark, data_dir), make_scratch_path(spark, "risk-factors")
    )["factors"]


@_empty_on_insufficient_labels(IMPORTANCE_SCHEMA)
def boosted_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen features that the boosted trees rely on most."""
    return risk_model.fit_trees(
        with_folds(ORDERS.read(spark, data_dir))
    ).importance_table(spark)


def boosted_order_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's boosted-tree log-odds, split into one exact Shapley value per model input."""
    orders = ORDERS.read(spark, data_dir)
    inputs = [*ORDER_FEATURES.numeric, *ORDER_FEATURES.categorical]
    return explain_orders(risk_model.fit_trees(with_folds(orders)), orders, inputs)


@_empty_on_insufficient_labels(
    "model string, fold string, orders bigint, rto_count bigint, "
    "roc_auc double, pr_auc double, precision double, recall double, f1 double, brier_score double"
)
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic against the boosted model on the validation fold and, after calibration, on the test fold."""
    candidates = risk_model.Candidates.fit(ORDERS.read(spark, data_dir))
    return risk_model.publish_comparison(
        candidates, make_scratch_path(spark, "model-comparison")
    )["metrics"]


@_empty_on_insufficient_labels(
    "order_id string, actual_rto int, rto_probability double, rto_risk_score double, risk_band string"
)
def risk_model_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole risk job and returns the test orders with their calibrated probability, score and band."""
    outputs = risk_model.train_and_score(
        ORDERS.read(spark, data_dir), make_scratch_path(spark, "risk-model")
    )
    scored = outputs[risk_model.SCORED_ORDERS]
    return scored.select(
        "order_id", "actual_rto", "rto_probability", "rto_risk_score", "risk_band"
    )


def saved_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships a model without after-delivery inputs, loads it again and scores every order, resolved or not."""
    orders = ORDERS.read(spark, data_dir)
    folder = make_scratch_path(spark, "shipped-model")
    risk_model.train_and_save_model(orders, folder)
    return risk_model.score_with_saved_model(orders, folder)


def outcome_feedback_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model retrained on delivery outcomes beside the logged score, on checkouts it has not seen."""
    events, requests, profiles = (
        table.read(spark, data_dir) for table in (EVENTS, REQUESTS, PROFILES)
    )
    return checkout.retrain_on_outcomes(events, requests, profiles, FEEDBACK_TEST_START)
