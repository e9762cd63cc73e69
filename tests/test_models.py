"""Test folds, models, calibration and explanations using brute-force references and held-out accuracy."""

import subprocess
import sys
from collections import Counter
from datetime import datetime
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import coalesce, col, lit, replace, when

from doorstep.functions.orders import is_labelled
from doorstep.jobs import risk_model
from doorstep.jobs.checkout import retrain_on_outcomes
from doorstep.models.boosted import BoostedTrees, Boosting, score_orders
from doorstep.models.explanations import explain_orders
from doorstep.models.features import ORDER_FEATURES, FeatureSet
from doorstep.models.folds import with_folds
from doorstep.models.logistic import compute_class_weights
from doorstep.models.training import (
    TooFewLabels,
    sample_stratified,
    prepare_training_set,
)
from doorstep.plans import risk, scores, streams
from doorstep.plans.catalog import load_sql_definition
from doorstep.session import configured
from doorstep.sources.tables import EVENTS, ORDERS, PROFILES, REQUESTS, SCORES
from tests.support import (
    NO_COALESCE_CONF,
    append_data_file,
    collect_by_key,
    create_df,
    pairwise_auc,
    collect_rows,
    query_duckdb_rows,
)


@pytest.mark.parametrize("size", [1, 7, 60, 900, 200_000])
def test_folds_are_stratified_by_label(spark, size):
    orders = spark.range(size).selectExpr(
        "'O' || id as order_id", "if(id % 50 = 49, null, id % 5 = 0) as rto_status"
    )
    counts = {
        (label, fold): count
        for label, fold, count in with_folds(orders)
        .groupBy("rto_status", "fold")
        .count()
        .collect()
    }
    assert sum(counts.values()) == size - size // 50
    for label in (True, False):
        label_count = sum(count for key, count in counts.items() if key[0] == label)
        for fold, fraction in {"train": 0.7, "validation": 0.15, "test": 0.15}.items():
            assert (
                abs(counts.get((label, fold), 0) - fraction * label_count)
                <= 2 + label_count / 1000
            )


def test_folds_are_independent_of_partitioning_and_id_order(spark, shop):
    orders = ORDERS.read(spark, shop)
    folds = collect_by_key(risk.stratified_split(spark, shop), "order_id")
    repartitioned = with_folds(orders.repartition(5, "pincode")).select(
        "order_id", "rto_status", "fold"
    )
    assert collect_by_key(repartitioned, "order_id") == folds
    first_half = Counter(
        folds[order_id]["fold"] for order_id in sorted(folds)[: len(folds) // 2]
    )
    assert first_half["test"] / first_half.total() == pytest.approx(0.15, abs=0.015)


def test_fold_balance(spark, shop):
    folds = collect_rows(risk.fold_balance(spark, shop))
    assert len(folds) == 3 and np.ptp([fold["rto_rate"] for fold in folds]) < 0.002
    for fold in folds:
        weights = compute_class_weights(
            fold["rto_count"], fold["orders"] - fold["rto_count"]
        )
        assert (fold["returned_weight"], fold["kept_weight"]) == pytest.approx(weights)
    assert compute_class_weights(10, 90) == pytest.approx((5.0, 0.5556), abs=1e-4)


def build_design_matrix(data_dir):
    """Return order IDs, feature names, the feature matrix and labels, using the SQL feature definitions."""
    numeric_rows = query_duckdb_rows(
        load_sql_definition("standardized_features"), data_dir
    )
    one_hot_rows = query_duckdb_rows(load_sql_definition("one_hot_features"), data_dir)
    ids = [row["order_id"] for row in numeric_rows]
    names = [
        *list(numeric_rows[0])[1:],
        *sorted({row["feature"] for row in one_hot_rows}),
    ]
    active_features = {(row["order_id"], row["feature"]) for row in one_hot_rows}
    matrix = np.array(
        [
            [
                row.get(name, (row["order_id"], name) in active_features)
                for name in names
            ]
            for row in numeric_rows
        ],
        dtype=float,
    )
    labels_by_id = {
        row["order_id"]: row["rto_status"]
        for row in query_duckdb_rows("FROM placed_orders", data_dir)
    }
    return (
        ids,
        names,
        matrix,
        np.array([labels_by_id[order_id] for order_id in ids], dtype=float),
    )


@pytest.mark.parametrize("tables", ["shop", "awkward_shop"])
def test_logistic_coefficients_minimise_penalised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, names, matrix, labels = build_design_matrix(data_dir)
    x = np.column_stack([matrix, np.ones(len(labels))])[~np.isnan(labels)]
    y = labels[~np.isnan(labels)]
    weights = 0.5 * len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))
    penalty_mask = np.append(np.ones(len(names)), 0)

    def objective(beta):
        return (
            weights @ (np.logaddexp(0, x @ beta) - y * (x @ beta))
            + 0.5 * penalty_mask @ beta**2
        )

    optimal_beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ optimal_beta))
        gradient = x.T @ (weights * (p - y)) + penalty_mask * optimal_beta
        hessian = (x.T * weights * p * (1 - p)) @ x + np.diag(penalty_mask)
        optimal_beta -= np.linalg.solve(hessian, gradient)

    drivers = collect_by_key(risk.logistic_risk_drivers(spark, data_dir), "feature")
    assert set(drivers) == {*names, "intercept"}
    fitted_beta = np.array(
        [drivers[name]["coefficient"] for name in [*names, "intercept"]]
    )
    assert objective(fitted_beta) <= objective(optimal_beta) * 1.0001
    ranked = sorted(names, key=lambda name: (-abs(drivers[name]["coefficient"]), name))
    assert [drivers[name]["driver_rank"] for name in [*ranked, "intercept"]] == [
        *range(1, len(names) + 1),
        None,
    ]
    assert [name for name in ranked if drivers[name]["is_top_driver"]] == ranked[:15]


def test_order_factors_match_published_coefficients(spark, awkward_shop, tmp_path):
    ids, names, matrix, _ = build_design_matrix(awkward_shop)
    orders = ORDERS.read(spark, awkward_shop)
    outputs = risk_model.publish_factors(
        orders.union(create_df(spark, ORDERS, [{"order_id": "blank"}])), tmp_path
    )
    coefficients = collect_by_key(outputs["coefficients"], "feature")
    factors = collect_by_key(outputs["factors"], "order_id", "factor_rank")
    assert len(factors) == 3 * (len(ids) + 1)
    assert [factors["blank", rank]["feature"] for rank in (1, 2, 3)] == sorted(names)[
        :3
    ]
    for order_id, contributions in zip(
        ids, matrix * [coefficients[name]["coefficient"] for name in names]
    ):
        for rank, (negated_contribution, name) in enumerate(
            sorted(zip(-contributions, names))[:3], start=1
        ):
            assert (
                factors[order_id, rank]["feature"],
                factors[order_id, rank]["contribution"],
            ) == (name, pytest.approx(-negated_contribution))


@pytest.mark.parametrize(
    "query",
    [
        risk.stratified_split,
        risk.logistic_order_factors,
        risk.boosted_risk_drivers,
        risk.model_comparison,
        risk.risk_model_train_and_score,
        risk.outcome_feedback_retrain,
        scores.isotonic_calibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).count() == 0


def test_queries_handle_no_positive_labels(spark, tmp_path):
    append_data_file(
        tmp_path,
        ORDERS,
        [{"order_id": "kept", "rto_status": False, "order_date": datetime(2025, 1, 1)}],
    )
    append_data_file(
        tmp_path, SCORES, [{"order_id": "unknown", "shadow_probability": 0.3}]
    )
    append_data_file(
        tmp_path,
        REQUESTS,
        [{"order_session_id": "S1", "requested_at": datetime(2025, 9, 1)}],
    )
    append_data_file(tmp_path, PROFILES, [])
    assert risk.logistic_risk_drivers(spark, tmp_path).count() == 0
    assert (
        scores.isotonic_calibration(spark, tmp_path).first().calibrated_probability
        is None
    )
    assert streams.checkout_scoring_stream(
        spark, tmp_path
    ).first().rto_probability == pytest.approx(1 / 3)


@pytest.mark.parametrize(("size", "returned"), [(1, True), (40, False)])
def test_single_class_orders_are_scored_and_evaluated(spark, tmp_path, size, returned):
    orders = create_df(
        spark,
        ORDERS,
        [{"order_id": f"O{i}", "rto_status": returned} for i in range(size)],
    )
    outputs = risk_model.train_and_score(orders, tmp_path, Boosting(trees=2))
    probabilities = [
        row["rto_probability"] for row in collect_rows(outputs["scored_orders"])
    ]
    assert probabilities == [float(returned)] * round(0.15 * size)
    metrics = [
        (row["orders"], row["roc_auc"]) for row in collect_rows(outputs["metrics"])
    ]
    assert metrics == [(len(probabilities), None)] * 4


SCORING_SCRIPT = """
import sys
from doorstep.cli import main
from doorstep.session import build_session

cores, data, out = sys.argv[1:]
settings = {"spark.sql.shuffle.partitions": cores, "spark.checkpoint.dir": f"{out}/shared", "spark.driver.memory": "2g"}
build_session(f"local[{cores}]", settings)
main(["ship", "--trees", "4", "--data", data, "--out", out])
main(["score", "--data", data, "--out", out])
"""


def test_scores_are_independent_of_core_count(spark, large_shop, tmp_path):
    assert (
        with_folds(ORDERS.read(spark, large_shop)).filter("fold = 'train'").count()
        > 90_000
    )
    commands = (
        [sys.executable, "-c", SCORING_SCRIPT, cores, large_shop, tmp_path / cores]
        for cores in "24"
    )
    processes = [
        subprocess.Popen(command, cwd=Path(__file__).parents[1]) for command in commands
    ]
    assert [process.wait(600) for process in processes] == [0, 0]
    two_core_scores, four_core_scores = (
        spark.read.parquet(f"{tmp_path}/{cores}/scores/*") for cores in "24"
    )
    assert (
        two_core_scores.select("rto_probability").distinct().count() > 5
        and two_core_scores.exceptAll(four_core_scores).isEmpty()
    )


def test_high_cardinality_model_trains_saves_loads_and_scores(spark, tmp_path):
    high_cardinality_columns = [
        name for name in ORDER_FEATURES.categorical if name != "payment_method"
    ]
    rows = [
        {
            "order_id": f"O{i}",
            "rto_status": i % 4 == 0,
            "payment_method": "CoD" * (i % 4 == 0),
        }
        | {name: f"it's no. {i}" for name in high_cardinality_columns}
        for i in range(4_200)
    ]
    orders = create_df(spark, ORDERS, rows)
    assert (
        risk_model.train_and_save_model(orders, tmp_path, Boosting(trees=2, depth=1))
        .stages[-2]
        .numFeatures
        > 20_000
    )
    scores = collect_by_key(
        risk_model.score_with_saved_model(orders, tmp_path), "order_id"
    )
    assert all(
        scores[row["order_id"]]["rto_probability"] == row["rto_status"] for row in rows
    )
    factors = collect_by_key(
        risk_model.publish_factors(orders, tmp_path)["factors"],
        "order_id",
        "factor_rank",
    )
    assert factors["O0", 1]["feature"] == "payment_method_CoD"


def test_stratified_sample_preserves_class_ratio_regardless_of_partitioning(
    spark, tiny_tasks
):
    orders = spark.range(20_000).selectExpr(
        "'O' || id as order_id", "id % 5 = 0 as rto_status", "id as amount"
    )
    sample = collect_by_key(sample_stratified(orders, "order_id", 1_000), "order_id")
    assert Counter(row["rto_status"] for row in sample.values()) == {
        True: 200,
        False: 800,
    }
    assert (
        collect_by_key(
            sample_stratified(orders.repartition(3), "order_id", 1_000), "order_id"
        )
        == sample
    )
    training = prepare_training_set(
        orders, FeatureSet({"amount": "amount"}, ()), max_rows=1_000
    )
    assert (training.returned, training.kept, training.examples.count()) == (
        200,
        800,
        1_000,
    )


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(TooFewLabels):
        BoostedTrees.fit(
            prepare_training_set(create_df(spark, ORDERS, []), ORDER_FEATURES)
        )


def test_perfect_predictor_has_highest_feature_importance(spark, small_shop):
    orders = ORDERS.read(spark, small_shop).withColumn("shipping_fee", lit(40))
    labelled = orders.withColumn("rto_status", col("warehouse_zone").eqNullSafe("West"))
    model = BoostedTrees.fit(
        prepare_training_set(labelled, ORDER_FEATURES), Boosting(trees=5)
    )
    importances = collect_by_key(model.importance_table(spark, top=1_000), "feature")
    assert importances["warehouse_zone_West"]["driver_rank"] == 1
    assert importances["shipping_fee"]["importance"] == 0
    assert sum(row["importance"] for row in importances.values()) == pytest.approx(1)
    assert [
        row["driver_rank"] for row in collect_rows(model.importance_table(spark))
    ] == list(range(1, 16))


@pytest.mark.parametrize("depth", [3, 6])
def test_explanations_match_shapley_values_and_sum_to_prediction(
    spark, small_shop, depth
):
    features = FeatureSet(
        {
            "order_value_inr": "order_value_inr",
            "historical_rto_rate": "historical_rto_rate",
        },
        ("city_tier", "payment_method"),
    )
    feature_names = [*features.numeric, *features.categorical]
    orders = ORDERS.read(spark, small_shop)
    labelled = orders.filter(is_labelled())
    model = BoostedTrees.fit(
        prepare_training_set(labelled, features), Boosting(trees=6, depth=depth)
    )
    explanations = collect_by_key(
        explain_orders(model, orders, feature_names), "order_id"
    )
    predictions = collect_by_key(
        score_orders(model.calibrate(labelled), orders), "order_id"
    )
    vectors = dict(
        model.encoder.transform(orders)
        .select("order_id", vector_to_array(col("features")))
        .collect()
    )
    assert set(explanations) == set(predictions)
    for order_id, row in explanations.items():
        assert row["raw_probability"] == pytest.approx(
            predictions[order_id]["raw_probability"]
        )
        total_contribution = sum(row[f"{name}_contribution"] for name in feature_names)
        assert row["base_log_odds"] + total_contribution == pytest.approx(
            row["log_odds"]
        )

    trees = model.weighted_trees(spark)

    def expected_output(tree, node, values, coalition):
        if node.leftChild < 0:
            return node.prediction
        children = (tree[node.leftChild], tree[node.rightChild])
        index = node.split.featureIndex
        if model.encoder.inputs[index].source in coalition:
            return expected_output(
                tree,
                children[values[index] > node.split.leftCategoriesOrThreshold[0]],
                values,
                coalition,
            )
        return (
            sum(
                child.rawCount * expected_output(tree, child, values, coalition)
                for child in children
            )
            / node.rawCount
        )

    def log_odds(values, coalition):
        return 2 * sum(
            weight * expected_output(tree, tree[0], values, coalition)
            for tree, weight in trees
        )

    for order_id in sorted(explanations)[:25]:
        values = vectors[order_id]
        for name in feature_names:
            coalitions = [
                set(permutation[: permutation.index(name)])
                for permutation in permutations(feature_names)
            ]
            marginal_contributions = [
                log_odds(values, coalition | {name}) - log_odds(values, coalition)
                for coalition in coalitions
            ]
            assert explanations[order_id][f"{name}_contribution"] == pytest.approx(
                np.mean(marginal_contributions), abs=1e-12
            )


@pytest.mark.parametrize("tables", ["small_shop", "awkward_shop"])
def test_isotonic_calibration_matches_least_squares_monotone_fit(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = query_duckdb_rows(
        "FROM order_scores LEFT JOIN placed_orders USING (order_id) WHERE shadow_probability IS NOT NULL",
        data_dir,
    )
    raw_scores, labels = np.array(
        [
            (row["shadow_probability"], row["rto_status"])
            for row in rows
            if row["rto_status"] is not None
        ]
    ).T
    unique_scores, inverse_indices = np.unique(raw_scores, return_inverse=True)
    cum_counts, cum_sums = (
        np.append(0, np.bincount(inverse_indices, weights).cumsum())
        for weights in (None, labels)
    )

    def compute_fitted_value(i):
        """Return the isotonic fit at i: the max over starts <= i of the min interval mean over ends >= i."""
        means = (cum_sums[None, i + 1 :] - cum_sums[: i + 1, None]) / (
            cum_counts[None, i + 1 :] - cum_counts[: i + 1, None]
        )
        return means.min(axis=1).max()

    fitted = [compute_fitted_value(i) for i in range(len(unique_scores))]
    with configured(spark, NO_COALESCE_CONF):
        calibrated = collect_by_key(
            scores.isotonic_calibration(spark, data_dir), "order_id"
        )
    expected = {
        row["order_id"]: np.interp(row["shadow_probability"], unique_scores, fitted)
        for row in rows
    }
    assert {
        order_id: row["calibrated_probability"] for order_id, row in calibrated.items()
    } == pytest.approx(expected)


def test_retrained_model_outperforms_logged_score(spark, shop):
    rows = collect_by_key(
        risk.outcome_feedback_retrain(spark, shop), "order_session_id"
    )
    holdout_rows = query_duckdb_rows(
        f"SELECT order_session_id, outcome FROM ({load_sql_definition('checkout_session_log')}) JOIN checkout_requests "
        "USING (order_session_id) WHERE outcome IN ('RTO', 'Delivered') "
        "AND risk_score IS NOT NULL AND requested_at >= '2025-10-13'",
        shop,
    )
    assert {key: row["actual_rto"] for key, row in rows.items()} == {
        row["order_session_id"]: row["outcome"] == "RTO" for row in holdout_rows
    }
    actual, logged, retrained = np.array(
        [list(row.values())[1:] for row in rows.values()]
    ).T
    assert np.mean((retrained - actual) ** 2) < np.mean((logged - actual) ** 2)
    assert pairwise_auc(actual, retrained) >= pairwise_auc(actual, logged) - 0.01


def test_holdout_outcomes_do_not_leak_into_retrained_model(spark, awkward_shop):
    events, requests, profiles = (
        table.read(spark, awkward_shop) for table in (EVENTS, REQUESTS, PROFILES)
    )
    holdout_ids = [
        row["order_session_id"]
        for row in collect_rows(requests.filter("requested_at >= '2025-09-08'"))
    ]
    relabelled_payload = when(
        col("order_session_id").isin(holdout_ids),
        replace("payload", lit("RTO"), lit("Delivered")),
    )
    baseline, relabelled = (
        collect_by_key(
            retrain_on_outcomes(event_log, requests, profiles, datetime(2025, 9, 8)),
            "order_session_id",
        )
        for event_log in (
            events,
            events.withColumn("payload", coalesce(relabelled_payload, "payload")),
        )
    )
    assert any(row["actual_rto"] for row in baseline.values())
    assert not any(row["actual_rto"] for row in relabelled.values())
    for session_id, row in baseline.items():
        assert relabelled[session_id]["retrained_probability"] == pytest.approx(
            row["retrained_probability"]
        )
