"""Pipeline from the orders table to the policy comparison, with persisted intermediate outputs.

Each stage reads only the previous stage's output, so it can run independently.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.jobs import interventions, risk_model
from doorstep.models.boosted import DEFAULT_BOOSTING, Boosting
from doorstep.sources.order_csv import OrderExport
from doorstep.sources.scratch import materialize_as_parquet
from doorstep.sources.versioned import VersionedModel, VersionedTable

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("unresolved", "rto_risk_score", "risk_band")


class PolicyPipeline:
    """Resumable export, scoring and intervention pipeline that stores all stage outputs under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING
    ) -> None:
        self.boosting = boosting
        self.risk_folder = f"{folder}/risk_model"
        self.policy_folder = f"{folder}/interventions"
        self.orders_csv = OrderExport(spark, f"{folder}/orders_csv")
        self.scored_orders = VersionedTable(
            spark, f"{self.risk_folder}/{risk_model.SCORED_ORDERS}"
        )
        self.policy_basis = VersionedTable(
            spark, f"{self.policy_folder}/{interventions.BASIS}"
        )
        self.comparison = VersionedTable(
            spark, f"{self.policy_folder}/{interventions.POLICY_COMPARISON}"
        )

    def export(self, orders: DataFrame) -> None:
        self.orders_csv.replace(orders)

    def score(self) -> None:
        # Materialize as Parquet: training scans the orders several times, and each scan would reparse the whole CSV.
        risk_model.train_and_score(
            materialize_as_parquet(self.orders_csv.read(), "orders"),
            self.risk_folder,
            self.boosting,
        )

    def intervene(self) -> None:
        scored = self.scored_orders.read().withColumn(
            "rto_prob", col("rto_risk_score") / 100
        )
        interventions.run_on_scored(scored, "trained_model", self.policy_folder)

    def run(self, orders: DataFrame) -> DataFrame:
        """Resume after the last completed stage and return the policy comparison. Use a new folder for a full rerun."""
        stages = [
            (self.orders_csv, lambda: self.export(orders)),
            (self.scored_orders, self.score),
            (self.policy_basis, self.intervene),
        ]
        resume_index = max(
            (
                number
                for number, (output, _) in enumerate(stages, start=1)
                if output.exists()
            ),
            default=0,
        )
        for output, stage in stages[resume_index:]:
            log.info("Writing %s", output.folder)
            stage()
        return self.comparison.read()


def run_interventions_with_saved_model(
    orders: DataFrame, folder: str, boosting: Boosting = DEFAULT_BOOSTING
) -> dict[str, DataFrame]:
    """Run the production pipeline: train a model if ``folder`` has none, score all orders and assign interventions."""
    if not VersionedModel(orders.sparkSession, f"{folder}/{risk_model.MODEL}").exists():
        risk_model.train_and_save_model(orders, folder, boosting)
    risk_model.score_with_saved_model(orders, folder)
    return run_interventions_on_saved_scores(orders, folder, f"{folder}/interventions")


def run_interventions_on_saved_scores(
    orders: DataFrame, model_folder: str, folder: str
) -> dict[str, DataFrame]:
    """Run the intervention job on the scores saved in ``model_folder``, keeping the score columns in the results."""
    scores = VersionedTable(
        orders.sparkSession, f"{model_folder}/{risk_model.SCORES}"
    ).read()
    scored = orders.join(scores, "order_id").withColumn(
        "rto_prob", col("rto_risk_score") / 100
    )
    return interventions.run_on_scored(
        scored, "shipped_model", folder, carried=SCORE_COLUMNS
    )
