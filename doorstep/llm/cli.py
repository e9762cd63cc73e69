"""Write a table of documents as training sequences, token files or token counts."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from doorstep.llm import queries
from doorstep.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from doorstep.llm.token_counts import TokenCountCache, count_tokens
from doorstep.llm.token_files import write_token_files
from doorstep.llm.tokenizer import SharedTokenizer, tokenizer_path
from doorstep.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    tokenizer = SharedTokenizer.load(
        spark, arguments.tokenizer or tokenizer_path(arguments.vocabulary)
    )
    arguments.job(spark.read.parquet(arguments.docs), tokenizer, arguments)


def _run_sequences(
    docs: DataFrame, tokenizer: SharedTokenizer, arguments: argparse.Namespace
) -> None:
    """Pack the documents into padded training sequences."""
    pieces = assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer, arguments.end_id, arguments.length),
        arguments.length,
    )
    assemble_sequences(pieces, arguments.pad_id, arguments.length).write.parquet(
        arguments.out
    )


def _run_token_files(
    docs: DataFrame, tokenizer: SharedTokenizer, arguments: argparse.Namespace
) -> None:
    """Write the documents' ids in compressed, checksummed blocks."""
    write_token_files(docs, arguments.out, tokenizer, arguments.end_id)


def _run_count_tokens(
    docs: DataFrame, tokenizer: SharedTokenizer, arguments: argparse.Namespace
) -> None:
    """Count each document's tokens, encoding only the texts that the cache has not seen."""
    count_tokens(
        docs, tokenizer, TokenCountCache(docs.sparkSession, arguments.cache)
    ).write.parquet(arguments.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, vocabulary: str, end_id: int | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, vocabulary=vocabulary)
        subparser.add_argument(
            "--docs", required=True, help="a Parquet table with doc_id and text"
        )
        subparser.add_argument(
            "--out", required=True, help="a folder that does not exist yet"
        )
        subparser.add_argument(
            "--tokenizer",
            help=f"a vocabulary file; by default {vocabulary} in TOKENIZER_DIR",
        )
        if end_id is not None:
            subparser.add_argument(
                "--end-id",
                type=int,
                default=end_id,
                help="the id that ends each document",
            )
        return subparser

    sequences_parser = add_command(
        "sequences", _run_sequences, queries.BYTE_VOCABULARY, queries.BYTE_END_ID
    )
    sequences_parser.add_argument(
        "--length",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="the ids in a full sequence",
    )
    sequences_parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills a sequence up"
    )
    add_command(
        "token-files", _run_token_files, queries.WORD_VOCABULARY, queries.WORD_END_ID
    )
    counts_parser = add_command(
        "count-tokens", _run_count_tokens, queries.BYTE_VOCABULARY
    )
    counts_parser.add_argument(
        "--cache", required=True, help="the folder of counts that runs share and add to"
    )
    return parser
