"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage's output is checkpointed to Parquet and read back as the next stage's input, so no stage is recomputed and
an interrupted run resumes after the last completed stage when given the same output directory. The first three stages
only filter rows and preserve the schema; all four accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm import queries
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.simhash import drop_near_duplicates
from doorstep.llm.tables import read_table
from doorstep.session import build_session
from doorstep.sources import hadoop
from doorstep.sources.scratch import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir``, then drop junk, toxic and zero-word documents."""
    return queries.train_quality_model(spark, sf_dir).select(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing half of a benchmark item in any order, or any of its word 13-grams.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, one row per chunk. A null or empty text yields only its EOS token."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to ``out_dir`` or the shared scratch directory."""
    out_dir = out_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not hadoop.find(spark, out_dir, f"{name}/*/_SUCCESS"):
            attempt = len(hadoop.find(spark, out_dir, f"{name}/*"))
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}/{attempt}")
            hadoop.touch(spark, f"{out_dir}/{name}/{attempt}/_SUCCESS")
        docs = spark.read.parquet(
            hadoop.find(spark, out_dir, f"{name}/*/_SUCCESS")[0].removesuffix(
                "/_SUCCESS"
            )
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="where each stage's result is written")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
