"""Each pipeline stage consumes the previous stage's output, and a run can be resumed."""

import pytest

import corpus_pipeline
from doorstep.llm import queries
from doorstep.llm.tables import COLUMNS
from tests.llm.corpus import (
    get_reference_token_ids,
    make_edge_case_documents,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.llm.test_simhash import compute_reference_groups

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_runs_end_to_end_and_resumes_on_sample_corpus(spark, shop, tmp_path):
    pieces = collect_sorted_tuples(corpus_pipeline.run(spark, shop, str(tmp_path)))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name / "0")) for name in STAGE_NAMES[:-1]
    ]
    assert all(tuple(df.columns) == COLUMNS["documents"] for df in stage_dfs)
    quality_filtered, deduplicated, decontaminated = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    assert set(quality_filtered) == {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            queries.quality_grades(spark, shop).filter("keep"), "doc_id"
        )
    }
    labels = read_parquet_rows(shop, "labels", "doc_id", "quality", "toxic")
    assert all(
        (doc_id in quality_filtered) == bool(quality)
        for doc_id, quality, toxic in labels
        if not (quality and toxic)
    )
    assert set(deduplicated) == {
        component
        for *_, component in compute_reference_groups(quality_filtered.items())
    }
    contaminated_ids = {
        doc_id
        for doc_id, is_contaminated, *_ in collect_sorted_tuples(
            queries.benchmark_contamination(spark, shop)
        )
        if is_contaminated
    }
    assert set(decontaminated) == set(deduplicated) - contaminated_ids and len(
        quality_filtered
    ) > len(deduplicated) > len(decontaminated)
    assert {(piece[0], piece[4]) for piece in pieces} == {
        (doc_id, len(get_reference_token_ids(queries.BYTE_VOCABULARY, text)) + 1)
        for doc_id, text in decontaminated.items()
    }

    (tmp_path / STAGE_NAMES[-1] / "0" / "_SUCCESS").unlink()
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, shop, str(tmp_path))) == pieces
    )
    assert [len(list((tmp_path / name).iterdir())) for name in STAGE_NAMES] == [
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_stages_preserve_columns_on_empty_and_edge_case_input(spark, small_shop, rows):
    docs_df = create_partitioned_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, small_shop)
        assert filtered_df.columns == docs_df.columns and set(
            collect_sorted_tuples(filtered_df, "doc_id", "text")
        ) <= set(rows)
    assert corpus_pipeline.pack(spark, docs_df, small_shop).filter(
        "start = 0"
    ).count() == len(rows)
