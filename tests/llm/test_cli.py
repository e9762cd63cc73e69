"""Tests that the output of each CLI command accounts for every token of every document."""

import numpy as np
import pytest

from doorstep.llm.cli import main
from doorstep.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from doorstep.llm.token_files import read_token_files
from tests.llm.corpus import (
    serialize_token_ids,
    get_reference_token_ids,
    generate_text,
    create_partitioned_df,
    collect_sorted_tuples,
)

ROWS = [
    (1, generate_text(1, 200)),
    (2, generate_text(2, 9)),
    (3, None),
    (4, generate_text(4, 15)),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    docs_path = str(tmp_path_factory.mktemp("corpus") / "docs")
    create_partitioned_df(spark, ROWS).write.parquet(docs_path)
    return docs_path


def test_sequences_preserve_all_tokens(spark, docs, tmp_path):
    main(
        [
            "sequences",
            "--docs",
            docs,
            "--out",
            f"{tmp_path}/out",
            "--length",
            "100",
            "--pad-id",
            "60000",
        ]
    )
    sequences = [
        np.frombuffer(ids, "<u4")
        for (ids,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out"), "ids"
        )
    ]
    expected = [
        token
        for _, text in ROWS
        for token in [*get_reference_token_ids(BYTE_VOCABULARY, text), 1]
    ]
    assert sorted(
        token for ids in sequences for token in ids if token != 60000
    ) == sorted(expected)
    assert all(len(ids) == 100 or len(ids).bit_count() == 1 for ids in sequences)


def test_token_files_match_reference_token_ids(spark, docs, tmp_path):
    main(["token-files", "--docs", docs, "--out", f"{tmp_path}/out", "--end-id", "7"])
    assert collect_sorted_tuples(
        read_token_files(spark, f"{tmp_path}/out"), "doc_id", "ids"
    ) == [
        (
            doc_id,
            serialize_token_ids([*get_reference_token_ids(WORD_VOCABULARY, text), 7]),
        )
        for doc_id, text in ROWS
    ]


def test_count_tokens_uses_cache_on_second_run(spark, docs, tmp_path):
    for run, cached in (("first", False), ("second", True)):
        main(
            [
                "count-tokens",
                "--docs",
                docs,
                "--out",
                f"{tmp_path}/{run}",
                "--cache",
                f"{tmp_path}/cache",
            ]
        )
        assert collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/{run}"), "doc_id", "n_tokens", "cached"
        ) == [
            (doc_id, len(get_reference_token_ids(BYTE_VOCABULARY, text)), cached)
            for doc_id, text in ROWS
        ]
