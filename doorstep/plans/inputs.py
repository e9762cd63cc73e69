"""Derived input tables shared across queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.experiment.population import eligible_sessions
from doorstep.operators.policies import with_live_scores
from doorstep.operators.sessions import build_session_log
from doorstep.sources.tables import EVENTS, ORDERS, SCORES

Query = Callable[[SparkSession, str], DataFrame]


def scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_live_scores(ORDERS.read(spark, data_dir), SCORES.read(spark, data_dir))


def load_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_session_log(EVENTS.read(spark, data_dir))


def load_experiment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_sessions(load_session_log(spark, data_dir))
