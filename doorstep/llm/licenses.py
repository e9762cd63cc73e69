"""Detect license notices in documents using only built-in Spark functions.

Two matching methods are used. Phrases match as exact word sequences. Templates match through an exact set-similarity
join, following Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): a block of text matches
a template if it contains enough of the template's distinct words, in any order, which also catches notices that were
reworded or filled in.

A notice may span any number of blocks, so each full document is also included in the join. If it contains enough of a
template's words, a sliding window just under twice the template's length is compared with the template. This allows
for filled-in details while avoiding false positives from words scattered across neighbouring paragraphs.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from doorstep.functions.columns import prevent_inlining, let, lower_ascii, named_struct
from doorstep.sources.literals import create_literal_dataframe
from doorstep.sources.scratch import materialize_as_parquet

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard one-line notices for common licenses, as (label, text) pairs.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU GPL",
    ),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_delimiter: str = r"\n",
) -> DataFrame:
    """Scan the full ``text`` of each document for license notices, returning one row per input row.

    ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are the start positions of the first
    and last, and ``base_labels`` lists their labels. ``matches`` lists every block (a line by default) that contains
    at least ``threshold`` of a template's words or starts a window that does, with the label and best containment.
    ``score`` is the highest containment, or 0 if there is none, and ``labels`` combines phrase and template labels.
    ``block_delimiter`` is a regex that must not match word characters.

    Null or empty text has no words or labels. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns an empty result. Texts are read once and never shuffled.
    """
    template_words = [
        (label, words) for label, text in templates if (words := _split_words(text))
    ]
    min_overlaps = [
        max(1, math.ceil(threshold * len(set(words)) - 1e-9))
        for _, words in template_words
    ]
    vocabulary = sorted(set().union(*(words for _, words in template_words)))
    scanned = materialize_as_parquet(
        _scan(docs, phrases, vocabulary, min(min_overlaps, default=1), block_delimiter),
        "license-blocks",
    )
    full_docs = scanned.filter(size("tokens") >= min(min_overlaps, default=1)).select(
        "row", "tokens", "hits"
    )
    blocks = scanned.select("row", inline("blocks")).unionByName(
        full_docs, allowMissingColumns=True
    )
    block_matches = _best_per_block(
        _containment_join(blocks, template_words, min_overlaps, vocabulary)
    )
    match = struct("block", "label", "containment")
    matches_by_row = block_matches.groupBy("row").agg(
        array_sort(collect_set(match)).alias("found")
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    matches = coalesce("found", array())
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        format_labels(col("base_labels")).alias("base_labels"),
        format_labels(concat("base_labels", matches["label"])).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _scan(
    docs: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: list[str],
    min_overlap: int,
    block_delimiter: str,
) -> DataFrame:
    """Match phrases and filter each block to the template vocabulary, since other words cannot add to an overlap.

    ``hits`` lists every occurrence of a template word with its position and block; ``tokens`` lists the distinct words.
    """
    blocks = split(lower_ascii(coalesce("text", lit(""))), block_delimiter)
    block_words = transform(
        blocks, lambda block: regexp_extract_all(block, lit(WORD), 0)
    )
    tokenized = docs.select(
        "doc_id", prevent_inlining(block_words).alias("block_words")
    )
    tokenized = tokenized.withColumn("words", prevent_inlining(flatten("block_words")))
    empty_matches = array().cast("array<struct<start: bigint, label: string>>")
    phrase_matches = concat(
        empty_matches,
        *(_places(_split_words(phrase), label) for phrase, label in phrases.items()),
    )

    def build_block(words: Column, block_index: Column) -> Column:
        return named_struct(
            block=block_index,
            tokens=array_distinct(F.filter(words, lambda word: word.isin(vocabulary))),
        )

    def build_hit(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary),
            named_struct(word=word, place=position, block=col("word_blocks")[position]),
        )

    word_blocks = flatten(
        transform(
            "block_words",
            lambda words, block_index: array_repeat(block_index, size(words)),
        )
    )
    tokenized = tokenized.withColumn("word_blocks", prevent_inlining(word_blocks))
    tokenized = tokenized.withColumn(
        "hits", prevent_inlining(array_compact(transform("words", build_hit)))
    )
    return tokenized.withColumn("places", prevent_inlining(phrase_matches)).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        size("places").cast("bigint").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_distinct("places.label").alias("base_labels"),
        F.filter(
            transform("block_words", build_block),
            lambda block: size(block["tokens"]) >= min_overlap,
        ).alias("blocks"),
        array_distinct("hits.word").alias("tokens"),
        "hits",
    )


def _places(phrase: Sequence[str], label: str) -> Column:
    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice("words", start + 1, len(phrase)) == lit(list(phrase))
        )
        return when(is_match, named_struct(start=start.cast("bigint"), label=label))

    matches = array_compact(transform("words", match_at))
    return when(array_contains("words", phrase[0]), matches).otherwise(array())


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, list[str]]],
    min_overlaps: Sequence[int],
    vocabulary: list[str],
) -> DataFrame:
    """Return the (block, template) pairs whose shared word count reaches the template's entry in ``min_overlaps``.

    Candidates are pruned by prefix and positional filtering before comparison: with words sorted by ascending corpus
    frequency, a matching pair must share a word within both prefixes and have enough words after it on both sides.
    """
    # Safe to collect: the counts and the index are no larger than the templates, which are already on the driver.
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda word: (token_counts.get(word, 0), word))
    index_rows = []
    for (label, words), min_overlap in zip(templates, min_overlaps):
        tokens = [word for word in token_order if word in words]
        span = 2 * len(words) - 1
        index_rows += [
            (word, label, tokens, min_overlap, span)
            for word in tokens[: len(tokens) - min_overlap + 1]
        ]
    schema = "token string, label string, template array<string>, needed int, span int"
    prefix_index = create_literal_dataframe(blocks.sparkSession, index_rows, schema)

    # array_intersect preserves the order of its first argument.
    sorted_tokens = array_intersect(split(lit(" ".join(token_order)), " "), "tokens")
    blocks = blocks.select(
        "row", "block", "hits", prevent_inlining(sorted_tokens).alias("tokens")
    )
    prefix = F.slice("tokens", 1, size("tokens") - min(min_overlaps, default=1) + 1)
    candidates = blocks.select("*", posexplode(prefix).alias("position", "token")).join(
        broadcast(prefix_index), "token"
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    shared_tokens = array_intersect("template", "tokens")
    is_first_shared = get(shared_tokens, 0) == col("token")
    return candidates.filter(
        length_filter
        & positional_filter
        & is_first_shared
        & (size(shared_tokens) >= col("needed"))
    ).select(
        "row",
        "block",
        "hits",
        "label",
        "template",
        "needed",
        "span",
        size(shared_tokens).alias("overlap"),
    )


def _best_per_block(pairs: DataFrame) -> DataFrame:
    """Return each template's best containment per block, including multi-block ``span``-word windows starting there."""

    def match_window(first_hit: Column, index: Column) -> Column:
        def is_in_window(hit: Column) -> Column:
            return hit["place"] - first_hit["place"] < col("span")

        def count_overlap(window: Column) -> Column:
            return size(array_distinct(window["word"]))

        def evaluate_window(window: Column) -> Column:
            # If the first word repeats, the next window contains every word that this one does.
            is_first_unique = (
                size(array_remove(window["word"], first_hit["word"]))
                == size(window) - 1
            )
            spans_blocks = count_overlap(window) > count_overlap(
                F.filter(window, lambda hit: hit["block"] == first_hit["block"])
            )
            is_match = (
                (count_overlap(window) >= col("needed"))
                & is_first_unique
                & spans_blocks
            )
            return when(
                is_match,
                named_struct(block=first_hit["block"], overlap=count_overlap(window)),
            )

        has_enough_hits = is_in_window(get("hits", index + col("needed") - 1))
        return when(
            has_enough_hits,
            let(
                F.filter(F.slice("hits", index + 1, col("span")), is_in_window),
                evaluate_window,
            ),
        )

    template_hits = F.filter(
        "hits", lambda hit: array_contains("template", hit["word"])
    )
    window_matches = array_compact(transform("hits", match_window))
    matches = when(col("block").isNull(), window_matches).otherwise(
        array(struct("block", "overlap"))
    )
    block_matches = pairs.withColumn("hits", prevent_inlining(template_hits)).select(
        "row", "label", "template", inline(matches)
    )
    containment = F.max("overlap") / size("template")
    return block_matches.groupBy("row", "block", "label", "template").agg(
        containment.alias("containment")
    )
