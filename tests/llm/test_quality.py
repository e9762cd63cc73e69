"""The ordinal model recovers known parameters and grades unseen documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, left, lit, pmod, xxhash64

from doorstep.llm.ordinal import (
    SparseRows,
    score_features,
    fit_cumulative_link,
    build_objective,
    sigmoid,
)
from doorstep.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    SelectionCriteria,
    extract_text_features,
)
from doorstep.llm.tables import CLEAN, JUNK, TOXIC, labels_to_grades, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import collect_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def simulate_ordinal_data(num_rows, weights, thresholds):
    rng = np.random.default_rng(6)
    features = rng.normal(size=(num_rows, len(weights)))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=num_rows)
    )
    return SparseRows(*np.nonzero(features), features.ravel()), levels


def test_gradient_matches_finite_differences():
    objective = build_objective(
        *simulate_ordinal_data(60, [1, -2], [-1, 0, 2]), penalty=0.3
    )
    params = np.array([-0.5, 0.2, -0.4, 0.7, 0.1])
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_weights_and_thresholds_for_five_grades():
    features, levels = simulate_ordinal_data(40_000, [1.5, -0.7, 0.0], [-2, -0.5, 0, 3])
    weights, thresholds = fit_cumulative_link(
        features, levels, np.array([1.0, 3.0, 1.0]), penalty=0.01
    )
    assert [*weights, *thresholds] == pytest.approx(
        [1.5, -0.7, 0, -2, -0.5, 0, 3], abs=0.06
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same", "same!", *(text or "" for text in EDGE_CASE_TEXTS)]
    batch_features = extract_text_features(pa.array(texts))
    for row_index, text in enumerate(texts):
        row_features = extract_text_features(pa.array([text]))
        assert np.array_equal(
            row_features[1:],
            [field[batch_features.rows == row_index] for field in batch_features[1:]],
        )


def test_skipping_zero_weight_words_preserves_scores():
    texts = pa.array([text or "" for _, text in make_edge_case_documents()])
    rng = np.random.default_rng(3)
    weights = rng.normal(size=NUM_FEATURES) * (rng.random(NUM_FEATURES) < 0.1)
    all_features = extract_text_features(texts)
    pruned_features = extract_text_features(texts, weights)
    assert len(pruned_features.rows) < len(all_features.rows) / 4
    assert np.array_equal(
        pruned_features.times(weights, len(texts)),
        all_features.times(weights, len(texts)),
    )


def test_feature_score_is_positive_only_for_large_significant_differences():
    informative, rare, common, balanced = score_features(
        np.array([[30, 1, 900, 5], [0, 0, 500, 5]]), np.array([1000, 1000])
    )
    assert informative > 0 and rare == common == balanced == 0


def test_generalises_to_unseen_words_with_predictive_stem(spark):
    def make_text(seed):
        return generate_text(seed, 120) + (f" grrx{seed:x}" if seed % 4 == 0 else "")

    ratings_df = create_partitioned_df(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(200)], RATINGS_SCHEMA
    )
    docs_df = create_partitioned_df(
        spark, [(seed, make_text(seed)) for seed in range(260)]
    )
    graded_df = QualityModel.fit(docs_df, ratings_df).grade(
        docs_df.filter("doc_id >= 200")
    )
    assert collect_sorted_tuples(graded_df, "doc_id", "keep") == [
        (seed, seed % 4 > 0) for seed in range(200, 260)
    ]


def generate_text_for_grade(seed, grade):
    """Generate synthetic text whose proportion of filler words decreases as the grade rises from 1 to 5."""
    words = generate_text(seed, 150).split()
    return " ".join(
        f"{word} buy" if index % 10 < 2 * (5 - grade) else word
        for index, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(doc_id, (1, 3, 5)[doc_id % 3]) for doc_id in range(150)]
    docs = [
        (doc_id, generate_text_for_grade(doc_id, grade)) for doc_id, grade in ratings
    ] + [(150, None), (None, "no id")]
    edge_case_ratings = [(0, 5), (1, None), (150, 4), (None, 2), (999, 2)]
    return QualityModel.fit(
        create_partitioned_df(spark, docs + docs[:5]),
        create_partitioned_df(spark, ratings + edge_case_ratings, RATINGS_SCHEMA),
    )


def test_reloaded_model_predicts_grades_and_tail_probabilities_for_unseen_texts(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    assert (
        loaded_model.grades.tolist() == [1, 3, 5]
        and loaded_model.thresholds[0] < loaded_model.thresholds[1]
    )
    unseen_df = create_partitioned_df(
        spark,
        [
            (grade, generate_text_for_grade(seed, grade))
            for seed in range(200, 210)
            for grade in (1, 3, 5)
        ],
    )
    for row in collect_rows(loaded_model.grade(unseen_df, SelectionCriteria(grade=2))):
        tail_probabilities = sigmoid(row["score"] - model.thresholds)
        assert (row["tail_probability"], row["expected_grade"]) == pytest.approx(
            (tail_probabilities[0], 1 + 2 * tail_probabilities.sum())
        )
        assert row["expected_grade"] == pytest.approx(row["doc_id"], abs=0.5) and row[
            "keep"
        ] == (row["doc_id"] > 1)


def test_grades_every_edge_case_document_and_rejects_blank_texts(spark, model):
    docs_df = create_partitioned_df(spark, make_edge_case_documents())
    lenient_criteria = SelectionCriteria(grade=1)
    blank_doc_ids = [
        doc_id
        for doc_id, text in make_edge_case_documents()
        if not (text or "").strip()
    ]
    results = collect_sorted_tuples(model.grade(docs_df, lenient_criteria))
    assert len(results) == len(make_edge_case_documents())
    assert [row for row in results if not row[-1]] == sort_rows(
        (doc_id, None, 1.0, 0.0, False) for doc_id in blank_doc_ids
    )
    selected_df = model.select(docs_df, lenient_criteria)
    assert selected_df.columns == docs_df.columns
    assert collect_sorted_tuples(selected_df, "doc_id", "text") == sort_rows(
        row for row in make_edge_case_documents() if row[0] not in blank_doc_ids
    )
    assert collect_sorted_tuples(model.grade(create_partitioned_df(spark, []))) == []


@pytest.mark.parametrize(("ratings", "grade"), [([], 0.0), ([(1, 4)], 4.0)])
def test_model_with_fewer_than_two_grades_keeps_all_non_blank_documents(
    spark, ratings, grade
):
    docs_df = create_partitioned_df(spark, [(1, "some words"), (2, "other words")])
    fitted_model = QualityModel.fit(
        docs_df, create_partitioned_df(spark, ratings, RATINGS_SCHEMA)
    )
    assert (
        collect_sorted_tuples(fitted_model.grade(docs_df), "expected_grade", "keep")
        == [(grade, True)] * 2
    )


def test_capped_training_sample_is_independent_of_partitioning(spark, small_shop):
    docs_df = read_table(spark, small_shop, "documents")
    ratings_df = labels_to_grades(read_table(spark, small_shop, "labels"))
    baseline_model, repartitioned_model = (
        QualityModel.fit(df, ratings_df, max_rows=60)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline_model.weights.size and np.array_equal(
        baseline_model.weights, repartitioned_model.weights
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_shop):
    docs_df = read_table(spark, large_shop, "documents")
    ratings_df = labels_to_grades(read_table(spark, large_shop, "labels"))
    # Split on a hash of the text prefix so that duplicate documents end up in the same split.
    is_held_out = pmod(xxhash64(left("text", lit(200))), 3) == 0
    graded_df = (
        QualityModel.fit(docs_df.filter(~is_held_out), ratings_df)
        .grade(docs_df.filter(is_held_out))
        .join(ratings_df, "doc_id")
    )
    keep_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[TOXIC] < 0.05
        and keep_rates[JUNK] < 0.03
    )
