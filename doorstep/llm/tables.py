"""Column definitions and helpers for reading the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

JUNK, TOXIC, CLEAN = range(3)

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the two binary labels to an ordinal grade (junk < well-formed but toxic < clean), or null if unknown."""
    grade = when(col("quality") == 0, JUNK)
    grade = grade.when(
        col("quality") == 1,
        when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN),
    )
    return labels.select("doc_id", grade.alias("grade"))
