"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from doorstep.llm.decontamination import contamination_report
from doorstep.llm.licenses import scan_licenses
from doorstep.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from doorstep.llm.page_diff import extract_main_text
from doorstep.llm.quality import QualityModel
from doorstep.llm.simhash import find_near_duplicate_groups
from doorstep.llm.tables import labels_to_grades, read_table
from doorstep.llm.token_counts import TokenCountCache, count_tokens
from doorstep.llm.token_files import read_token_files, write_token_files
from doorstep.llm.tokenizer import SharedTokenizer, tokenizer_path
from doorstep.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from doorstep.llm.vector_search import quantise, top_inner_products
from doorstep.sources.literals import create_literal_dataframe
from doorstep.sources.scratch import make_scratch_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 2

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    return QualityModel.fit(
        read_table(spark, data_dir, "documents"),
        labels_to_grades(read_table(spark, data_dir, "labels")),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path(BYTE_VOCABULARY))
    pieces = tokenize_and_split(
        docs, tokenizer, end_id=BYTE_END_ID, capacity=SEQUENCE_TOKENS
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(checksummed, SEQUENCE_TOKENS)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep flag."""
    return train_quality_model(spark, data_dir).grade(
        read_table(spark, data_dir, "documents")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each query vector (those with an id divisible by 20)."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and best-matching rule, and whether the page is allowed."""
    rules = create_literal_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "token-files")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(WORD_VOCABULARY))
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer,
        end_id=WORD_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, starting from an empty cache."""
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(BYTE_VOCABULARY))
    cache = TokenCountCache(spark, make_scratch_path(spark, "token-counts"))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, cache)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence phrases and templates found in each document, whether on one line or line-wrapped."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of lines removed by neighbour comparison and by markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "neighbour_id",
        "n_shared_lines",
        "n_marked_lines",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, which item it is, and the extent of the overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark).drop("tiles")
