"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import string
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from doorstep.llm.tokenizer import tokenizer_path
from doorstep.sources.literals import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = """address best block component_id count digest fingerprint grade grading host ids keep key
    length lines offset path piece position rank row score sequence_id shard size start tokens words""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa té vö zu ba di fo".split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  WORDS\x0b",
    "İstanbul ΣΊΣΥΦΟΣ \u212a straße\u00a0 x\u3000 y 😀 e\u0301 \x00 end",
    "It's <|endoftext|> a ~ test\n\n  indented\r\n1234 ",
    "a" * 70_000,
    generate_text(99, 60_000),
]


def make_edge_case_documents(
    num_regular_docs: int = 20,
) -> list[tuple[int | None, str | None]]:
    """Return regular and edge-case documents, plus a duplicate text with a new ID, a duplicate row and a null-ID row."""
    texts = [
        generate_text(seed, 20 + 37 * seed % 700) for seed in range(num_regular_docs)
    ] + EDGE_CASE_TEXTS
    rows = [(3 * index - 5, text) for index, text in enumerate(texts)]
    return [*rows, (10_000, texts[1]), rows[2], (None, generate_text(98, 30))]


def create_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions in operators."""
    df = create_small_dataframe(spark, rows, schema)
    extra_columns = {
        name: lit("x") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def query_duckdb_tuples(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(sql).fetchall())


@cache
def _load_reference_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(vocabulary))


def get_reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer library."""
    return (
        _load_reference_tokenizer(vocabulary)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
