"""Tests license scanning against a brute-force comparison of every block and word window with every template."""

import random
import re
import textwrap

import pytest

from doorstep.llm import queries
from doorstep.llm.licenses import PHRASES, TEMPLATES, WORD, scan_licenses
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_documents,
    sort_rows,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import get_physical_plan


def split_words(text):
    return re.findall(WORD, lower_ascii(text))


def compute_reference_coverage(text, template):
    """Yield, for each line, the highest fraction of template words found in the line or a word window starting in it.

    A window counts only if its first word is a template word that does not occur again in that window.
    """
    lines = [split_words(line) for line in (text or "").split("\n")]
    template_words = set(template)
    words, line_start = [word for line in lines for word in line], 0
    for line in lines:
        windows = (
            words[start : start + 2 * len(template) - 1]
            for start, word in enumerate(line, line_start)
            if word in template_words
        )
        candidates = [
            line,
            *(window for window in windows if window.count(window[0]) == 1),
        ]
        yield max(
            len(template_words.intersection(candidate)) for candidate in candidates
        ) / len(template_words)
        line_start += len(line)


def run_reference_scan(doc_id, text, templates=TEMPLATES, threshold=0.8):
    words = split_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = {
        (block, label, containment)
        for label, template in templates
        for block, containment in enumerate(
            compute_reference_coverage(text, split_words(template))
        )
        if containment >= threshold
    }
    phrase_starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(phrase_starts, default=None),
        max(phrase_starts, default=None),
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {label for _, label, _ in template_matches})),
        max((containment for *_, containment in template_matches), default=0.0),
        [
            dict(zip(("block", "label", "containment"), match))
            for match in sorted(template_matches)
        ],
    )


def test_scan_matches_hand_computed_results(spark):
    texts = [
        "Photo: CC\nBY. All_rights-RESERVED",
        "The Apache License (version 2.0) is what this is licensed under.",
        "acc by écc by, general license public",
        "Under the MIT roof\nthere is a license",
    ]
    assert collect_sorted_tuples(
        scan_licenses(create_partitioned_df(spark, list(enumerate(texts)))).drop(
            "matches"
        )
    ) == [
        (0, 6, 2, 1, 3, "cc-by,reserved", "cc-by,reserved", 0.0),
        (1, 12, 0, None, None, "", "apache-2.0", 1.0),
        (2, 7, 0, None, None, "", "", 0.0),
        (3, 8, 0, None, None, "", "", 0.0),
    ]


def test_detects_line_wrapped_headers(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\nare met:",
        "  This Source Code Form is subject to the terms of the Mozilla Public\n"
        "  License, v. 2.0. If a copy of the MPL was not distributed with this\n  file, You can obtain one",
        "Read the\nnotes. Released under the MIT\nLicense.",
        " * under\r\n *\r\n * the very permissive MIT\r\n * License",
    ]
    assert collect_sorted_tuples(
        scan_licenses(create_partitioned_df(spark, list(enumerate(texts)))),
        "doc_id",
        "labels",
        "score",
        "matches",
    ) == [
        (doc_id, label, 1.0, [{"block": block, "label": label, "containment": 1.0}])
        for doc_id, (label, block) in enumerate(
            [("bsd", 0), ("mpl-2.0", 0), ("mit", 1), ("mit", 0)]
        )
    ]


def test_every_template_fully_matches_at_every_line_width(spark):
    wrapped_notices = sorted(
        {
            (
                label,
                textwrap.fill(
                    f"Some words before. {text} and some after.",
                    width,
                    break_long_words=False,
                ),
            )
            for label, text in TEMPLATES
            for width in range(1, 130)
        }
    )
    rows = scan_licenses(
        create_partitioned_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(wrapped_notices)]
        )
    ).collect()
    full_matches = {
        (row.doc_id, match.label)
        for row in rows
        for match in row.matches
        if match.containment == 1.0
    }
    assert full_matches >= {
        (doc_id, label) for doc_id, (label, _) in enumerate(wrapped_notices)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{index}" for index in range(18)]
    weights = [1 / (rank + 1) for rank in range(18)]
    templates = [
        (f"t{index % 9}", " ".join(rng.sample(vocabulary, rng.randint(3, 12))))
        for index in range(14)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))
                for _ in range(5)
            ),
        )
        for doc_id in range(150)
    ]
    expected = [run_reference_scan(*row, templates, threshold) for row in rows]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        scan_licenses(
            create_partitioned_df(spark, rows), templates, threshold=threshold
        )
    ) == sort_rows(expected)


def test_edge_case_documents_with_trailing_notice_match_reference(spark):
    rows = make_edge_case_documents() + [
        (doc_id, f"{text}\ncc by cc by-sa")
        for doc_id, text in make_edge_case_documents()
    ]
    assert collect_sorted_tuples(
        scan_licenses(create_partitioned_df(spark, rows))
    ) == sort_rows(run_reference_scan(*row) for row in rows)


def test_handles_empty_documents_or_templates(spark):
    assert collect_sorted_tuples(scan_licenses(create_partitioned_df(spark, []))) == []
    assert collect_sorted_tuples(
        scan_licenses(create_partitioned_df(spark, [(1, "cc by")]), [])
    ) == [run_reference_scan(1, "cc by", [])]


def test_sample_corpus_matches_reference_without_python_udfs_or_cross_joins(
    spark, shop
):
    notices_df = queries.license_notices(spark, shop)
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_physical_plan(notices_df)
    )
    assert collect_sorted_tuples(notices_df) == sort_rows(
        run_reference_scan(*row)[:-1]
        for row in read_parquet_rows(shop, "documents", "doc_id", "text")
    )
