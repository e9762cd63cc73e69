"""Test the full-size risk job, the saved model and the pipeline that orchestrates the jobs."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doorstep.jobs import risk_model
from doorstep.jobs.chain import PolicyPipeline, run_interventions_with_saved_model
from doorstep.models.boosted import BoostedTrees, Boosting, score_orders
from doorstep.models.folds import with_folds
from doorstep.plans.catalog import load_sql_definition
from doorstep.sources.tables import ORDERS, SCORES
from doorstep.sources.versioned import VersionedTable
from tests.support import (
    append_data_file,
    assert_same_rows,
    collect_by_key,
    pairwise_auc,
    collect_rows,
    query_duckdb_rows,
)


@pytest.fixture(scope="module")
def chain_folder(spark, shop, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("chain")
    PolicyPipeline(spark, output_dir).run(ORDERS.read(spark, shop))
    return output_dir


@pytest.fixture
def written(spark, chain_folder):
    return lambda name: collect_rows(
        VersionedTable(spark, chain_folder / "risk_model" / name).read()
    )


def assert_scores_follow_probabilities(rows):
    for row in rows:
        score = row["rto_risk_score"]
        assert 0 <= row["rto_probability"] <= 1 and score == pytest.approx(
            100 * row["rto_probability"], abs=0.0500001
        )
        assert row["risk_band"] == (
            "Low"
            if score <= 20
            else "Medium" if score <= 45 else "High" if score <= 70 else "Very High"
        )


def test_job_scores_test_fold_accurately(spark, shop, written):
    scored = written("scored_orders")
    test_fold = collect_by_key(
        with_folds(ORDERS.read(spark, shop)).filter("fold = 'test'"), "order_id"
    )
    assert sorted((row["order_id"], row["actual_rto"]) for row in scored) == sorted(
        (key, row["rto_status"]) for key, row in test_fold.items()
    )
    actual, predicted = np.array(
        [(row["actual_rto"], row["rto_probability"]) for row in scored]
    ).T
    assert pairwise_auc(actual, predicted) >= 0.74
    assert predicted.mean() == pytest.approx(actual.mean(), abs=0.04)
    assert_scores_follow_probabilities(scored)


def test_metrics_match_written_predictions(written):
    predictions = written("predictions")
    metrics = {(row["model"], row["fold"]): row for row in written("metrics")}
    assert set(metrics) == {
        ("LogisticRegression", "validation"),
        ("GradientBoosting", "validation"),
        ("LogisticRegression", "test"),
        ("GBM_Calibrated", "test"),
    }
    for key, row in metrics.items():
        actual, predicted = np.array(
            [
                (p["rto_status"], p["probability"])
                for p in predictions
                if (p["model"], p["fold"]) == key
            ]
        ).T
        recomputed = {
            "orders": len(actual),
            "rto_count": actual.sum(),
            "roc_auc": pairwise_auc(actual, predicted),
            "pr_auc": np.mean(
                [
                    actual[predicted >= threshold].mean()
                    for threshold in predicted[actual == 1]
                ]
            ),
            "precision": actual[predicted >= 0.5].mean(),
            "recall": (predicted[actual == 1] >= 0.5).mean(),
            "brier_score": np.mean((predicted - actual) ** 2),
        }
        assert {name: row[name] for name in recomputed} == pytest.approx(
            recomputed, abs=0.0000501
        )
        assert row["roc_auc"] >= 0.74
    calibrated = metrics["GBM_Calibrated", "test"]
    base_rate = calibrated["rto_count"] / calibrated["orders"]
    assert calibrated["brier_score"] < base_rate * (1 - base_rate)


def test_job_writes_reports(written):
    assert {row["fold"] for row in written("folds")} == {"train", "validation", "test"}
    assert [
        (row["fold"], row["precision"] >= 0.35)
        for row in written("operating_threshold")
    ] == [("validation", True)]
    rates = {row["risk_band"]: row["actual_rto_rate"] for row in written("bands")}
    assert rates["Low"] < rates["Medium"] < rates["High"]
    for table in ("logistic_drivers", "boosted_drivers"):
        ranks = {row["feature"]: row["driver_rank"] for row in written(table)}
        assert sorted(ranks.values()) == list(range(1, 16))
        assert (
            min(
                rank
                for feature, rank in ranks.items()
                if feature.startswith("payment_method_")
            )
            <= 3
        )


def test_pipeline_compares_policies_on_scored_test_orders(
    spark, chain_folder, written, tmp_path
):
    scored = written("scored_orders")
    append_data_file(tmp_path, ORDERS, scored)
    append_data_file(
        tmp_path,
        SCORES,
        [
            {"order_id": row["order_id"], "live_score": row["rto_risk_score"]}
            for row in scored
        ],
    )
    comparison = collect_rows(PolicyPipeline(spark, chain_folder).comparison.read())
    assert_same_rows(
        comparison,
        query_duckdb_rows(load_sql_definition("policy_comparison"), tmp_path),
    )


def test_pipeline_resumes_only_from_committed_outputs(
    spark, small_shop, tmp_path, monkeypatch
):
    original_fit, fit_calls = BoostedTrees.fit, []
    monkeypatch.setattr(
        BoostedTrees, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )

    def run_with_uncommitted_outputs(*outputs):
        for output in outputs:
            for marker in tmp_path.glob(f"*/{output}/*/_SUCCESS"):
                marker.unlink()
        return collect_rows(
            PolicyPipeline(spark, tmp_path, Boosting(trees=3)).run(
                ORDERS.read(spark, small_shop)
            )
        )

    baseline = run_with_uncommitted_outputs()
    assert_same_rows(
        run_with_uncommitted_outputs("basis", "policy_comparison"), baseline
    )
    assert len(fit_calls) == 1
    assert_same_rows(
        run_with_uncommitted_outputs("basis", "policy_comparison", "scored_orders"),
        baseline,
    )
    assert (
        len(fit_calls) == 2 and len(list(tmp_path.glob("orders_csv/_exports/*"))) == 1
    )


def test_saved_model_scores_all_orders_and_matches_trained_model(
    spark, shop, awkward_shop, tmp_path
):
    orders = ORDERS.read(spark, shop)
    trained_scores = collect_by_key(
        score_orders(risk_model.train_and_save_model(orders, tmp_path), orders),
        "order_id",
    )
    loaded_scores = collect_by_key(
        risk_model.score_with_saved_model(
            orders.withColumn("delivery_attempts", lit(9)), tmp_path
        ),
        "order_id",
    )
    assert {
        key: (row["rto_probability"], row["unresolved"])
        for key, row in loaded_scores.items()
    } == {
        key: (row["rto_probability"], row["rto_status"] is None)
        for key, row in trained_scores.items()
    }
    resolved = [
        (row["rto_status"], row["rto_probability"])
        for row in trained_scores.values()
        if row["rto_status"] is not None
    ]
    actual, predicted = np.array(resolved).T
    assert pairwise_auc(
        actual, predicted
    ) >= 0.74 and predicted.mean() == pytest.approx(actual.mean(), abs=0.03)

    unseen_orders = ORDERS.read(spark, awkward_shop)
    scores = collect_rows(risk_model.score_with_saved_model(unseen_orders, tmp_path))
    assert len(scores) == unseen_orders.count()
    assert_scores_follow_probabilities(scores)


def test_interventions_use_saved_model_for_all_orders(
    spark, small_shop, tmp_path, monkeypatch
):
    orders = ORDERS.read(spark, small_shop)
    results = collect_rows(
        run_interventions_with_saved_model(orders, tmp_path / "run", Boosting(trees=4))[
            "results"
        ]
    )
    assert len(results) == orders.count() and any(row["unresolved"] for row in results)

    append_data_file(tmp_path, ORDERS, results)
    append_data_file(
        tmp_path,
        SCORES,
        [
            {"order_id": row["order_id"], "live_score": row["rto_risk_score"]}
            for row in results
        ],
    )
    expected = query_duckdb_rows(
        load_sql_definition("intervention_results_from_scores"), tmp_path
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in results], expected
    )

    rows_with_ltv = [
        row for row in results if row["customer_lifetime_value"] is not None
    ]
    high_ltv_threshold = np.quantile(
        [row["customer_lifetime_value"] for row in rows_with_ltv], 0.75
    )
    harsh_action_rows = [
        row
        for row in rows_with_ltv
        if row["dynamic_intervention"] in ("Fee_50_COD", "COD_Restriction")
    ]
    assert harsh_action_rows and all(
        row["customer_lifetime_value"] < high_ltv_threshold for row in harsh_action_rows
    )

    monkeypatch.setattr(BoostedTrees, "fit", lambda *_: pytest.fail("trained again"))
    assert_same_rows(
        collect_rows(
            run_interventions_with_saved_model(orders, tmp_path / "run")["results"]
        ),
        results,
    )
