"""Document quality scoring with an ordinal regression model trained on labelled examples.

The features are hashed words and stems, character-class bigrams, and the frequency of consecutive repeated words.
A single weight vector produces a score, and ordered thresholds convert it to the probability of reaching each grade,
so the same model supports both lenient and strict filtering.

Executors first compute each word's document frequency per grade. Only discriminative words are used for training and
inference, so the driver collects a small sparse matrix and scoring skips most of a text's words.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, xxhash64

from doorstep.llm.ordinal import (
    SparseRows,
    score_features,
    fit_cumulative_link,
    sigmoid,
)
from doorstep.llm.ragged import Ragged
from doorstep.llm.tasks import make_text_udf
from doorstep.llm.words import WORD_CHARACTER, Words
from doorstep.sources.literals import create_small_dataframe
from doorstep.sources.scratch import materialize_as_parquet

_FEATURE_BITS = 20
NUM_FEATURES = 1 << _FEATURE_BITS
# Stem length is unknown, so approximate stems with several prefixes. This lets inflected forms share features.
_STEM_BYTES = (4, 5, 6, 7)

# Lookup table from byte to character class. Lower-case letters and all non-ASCII bytes are class 0.
_CLASS_MEMBERS = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_CLASS_MEMBERS, 1)
            if chr(byte) in members
        )
        for byte in range(256)
    ],
    np.uint16,
)
_NUM_CLASSES = len(_CLASS_MEMBERS) + 1
_REPEAT_FEATURE = _NUM_CLASSES**2

_FEATURES_TYPE = "array<struct<column: int, value: float>>"
_MODEL_SCHEMA = "grades array<bigint>, thresholds array<double>, features array<bigint>, weights array<double>"
_GRADING_TYPE = "struct<score: double, expected_grade: double, tail_probability: double, keep: boolean>"


def extract_text_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> SparseRows:
    """Return a sparse matrix, sorted by row, holding the square root of each feature's count per word.

    Values are damped for short texts, which carry little signal. Words and stems whose entry in ``wanted`` is zero
    are skipped.
    """
    words, utf8 = Words(texts), Ragged.of_texts(texts)
    word_hashes = words.hashed()
    word_rows = word_hashes.owners()
    # Invert stem hashes so that a stem does not collide with the word of the same spelling.
    stems = [
        (~words.hashed(size).values, words.byte_lengths > size) for size in _STEM_BYTES
    ]
    hashes = np.concatenate(
        [word_hashes.values, *(stem[has_suffix] for stem, has_suffix in stems)]
    )
    buckets = np.maximum(
        (hashes >> 64 - _FEATURE_BITS).view(np.int64), _REPEAT_FEATURE + 1
    )
    buckets[1 : len(word_rows)][
        (word_hashes.values[1:] == word_hashes.values[:-1])
        & (word_rows[1:] == word_rows[:-1])
    ] = _REPEAT_FEATURE
    raw_keys = (
        np.concatenate([word_rows, *(word_rows[has_suffix] for _, has_suffix in stems)])
        << _FEATURE_BITS
        | buckets
    )
    word_keys, word_counts = np.unique(
        raw_keys if wanted is None else raw_keys[wanted[buckets] != 0],
        return_counts=True,
    )

    classes = _CLASS_OF_BYTE.take(utf8.values)
    prev_classes = np.roll(classes, 1)
    prev_classes[utf8.offsets[:-1][utf8.lengths() > 0]] = _CLASS_OF_BYTE[ord(" ")]
    bigrams = np.repeat(np.arange(len(texts)) * _NUM_CLASSES**2, utf8.lengths()) + (
        prev_classes * _NUM_CLASSES + classes
    )
    bigram_counts = np.bincount(bigrams)
    observed = np.flatnonzero(bigram_counts)
    keys = np.concatenate(
        [
            word_keys,
            observed // _NUM_CLASSES**2 << _FEATURE_BITS | observed % _NUM_CLASSES**2,
        ]
    )
    order = np.argsort(keys, kind="stable")
    rows = keys[order] >> _FEATURE_BITS
    counts = np.concatenate([word_counts, bigram_counts[observed]])[order]
    return SparseRows(
        rows,
        keys[order] & NUM_FEATURES - 1,
        np.sqrt(np.minimum(counts / (word_hashes.lengths() + 8)[rows], 1)),
    )


@dataclass(frozen=True)
class SelectionCriteria:
    """Keep a text if its probability of reaching ``grade`` (default: the highest) is at least ``probability``."""

    grade: int | None = None
    probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, thresholds between adjacent grades, and non-zero feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rows: int = 10_000,
        penalty: float = 0.01,
    ) -> QualityModel:
        """Train on up to ``max_rows`` documents with an integer ``grade`` in ``ratings``, sampled by id hash.

        Features are extracted and filtered on the executors. The model is fitted on the driver, with ``max_rows``
        bounding the data collected. Rows with a null id, grade or text are dropped. Duplicate ratings resolve to the
        lowest grade, and duplicate documents to the text that sorts first. If there is only one grade, it is
        predicted for every text; if there are no ratings, that grade is 0.
        """
        examples = _sample_rated_docs(docs, ratings, max_rows)
        scale = _feature_scale(examples)
        feature_mask = docs.sparkSession.sparkContext.broadcast(scale > 0)
        features_udf = make_text_udf(
            lambda texts: _feature_lists(texts, feature_mask.value), _FEATURES_TYPE
        )
        table = (
            examples.select("doc_id", "grade", features_udf("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )

        feature_lists = table["features"].combine_chunks()
        columns, values = (
            field.to_numpy() for field in feature_lists.flatten().flatten()
        )
        features = SparseRows(
            feature_lists.value_parent_indices().to_numpy(),
            columns.astype(np.int64),
            values,
        )
        grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
        weights, thresholds = fit_cumulative_link(features, levels, scale, penalty)
        return cls(
            grades if grades.size else np.array([0]),
            thresholds,
            np.flatnonzero(weights),
            weights[weights != 0],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        create_small_dataframe(
            spark, [tuple(vars(self).values())], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow()
        return cls(*(column[0].values.to_numpy() for column in table.columns))

    def grade(
        self, docs: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``keep`` for each input row.

        Texts are scored in full. A null text or one without words gets a null score, the lowest grade and tail
        probability 0, and is never kept. Duplicate rows and null ids are preserved, other columns are ignored,
        and empty input produces empty output. No shuffle is required.
        """
        return docs.select(
            "doc_id", self._grading(criteria)("text").alias("grading")
        ).select("doc_id", "grading.*")

    def select(
        self, docs: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as ``keep``, preserving all columns."""
        return docs.filter(self._grading(criteria)("text")["keep"])

    def _grading(self, criteria: SelectionCriteria) -> Callable[[str], Column]:
        target_level = (
            len(self.grades) - 1
            if criteria.grade is None
            else np.searchsorted(self.grades, criteria.grade)
        )
        weights = np.zeros(NUM_FEATURES)
        weights[self.features] = self.weights
        weights_bc = SparkSession.active().sparkContext.broadcast(weights)

        def grade_texts(texts: pa.Array) -> pa.Array:
            has_words = pc.match_substring_regex(texts, WORD_CHARACTER).to_numpy(
                zero_copy_only=False
            )
            scores = (
                extract_text_features(texts, weights_bc.value)
                .times(weights_bc.value, len(texts))
                .astype(float)
            )
            # Column j holds P(grade >= grades[j]).
            tail_probs = (
                sigmoid(scores[:, None] - [-np.inf, *self.thresholds, np.inf])
                * has_words[:, None]
            )
            expected = self.grades[0] + tail_probs[:, 1:-1] @ np.diff(self.grades)
            target_prob = tail_probs[:, target_level].copy()
            fields = [
                pa.array(scores, mask=~has_words),
                expected,
                target_prob,
                has_words & (target_prob >= criteria.probability),
            ]
            return pa.StructArray.from_arrays(
                fields, ["score", "expected_grade", "tail_probability", "keep"]
            )

        return make_text_udf(grade_texts, _GRADING_TYPE)


def _sample_rated_docs(docs: DataFrame, ratings: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``grade`` and ``text`` for the rated documents with the lowest id hashes.

    Only the sampled texts are shuffled.
    """
    texts = docs.select("doc_id", "text")
    min_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("bigint").alias("grade"))
        .dropna()
    )
    sample = (
        min_grades.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = (
        texts.dropna().join(broadcast(sample), "doc_id").groupBy("doc_id", "grade")
    )
    return materialize_as_parquet(
        examples.agg(F.min("text").alias("text")), "rated-sample"
    )


def _feature_scale(examples: DataFrame) -> np.ndarray:
    """Compute a scale factor per feature, where zero excludes the feature.

    Character-class and repetition features are always included; word features only if they are predictive of the
    grade. The driver collects at most one count per grade and hash bucket.
    """
    grade_counts = examples.groupBy("grade").count().toArrow().sort_by("grade")
    feature_col = explode(
        make_text_udf(_feature_lists, _FEATURES_TYPE)("text")["column"]
    )
    counts = (
        examples.select("grade", feature_col.alias("column"))
        .groupBy("grade", "column")
        .count()
        .toArrow()
    )
    grade, column, count = (values.to_numpy() for values in counts.columns)
    feature_ids, feature_indices = np.unique(column, return_inverse=True)
    doc_freqs = np.zeros((len(grade_counts), len(feature_ids)))
    doc_freqs[
        np.searchsorted(grade_counts["grade"].to_numpy(), grade), feature_indices
    ] = count
    scale = (np.arange(NUM_FEATURES) <= _REPEAT_FEATURE).astype(float)
    scale[feature_ids] += score_features(doc_freqs, grade_counts["count"].to_numpy())
    return scale


def _feature_lists(texts: pa.Array, wanted: np.ndarray | None = None) -> pa.Array:
    rows, columns, values = extract_text_features(texts, wanted)
    entries = pa.StructArray.from_arrays(
        [columns.astype(np.int32), values.astype(np.float32)], ["column", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), entries
    )
