"""Judging URLs by allow and block rules, without joining or shuffling the pages.

Every rule that could fit a URL is spelled by one of a few keys: a suffix of its host followed by a prefix of its
path. One Bloom cascade, built over the keys of all pages, says which of them are rules; a second, built over the
rules, says which rules block. Both are exact, and only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from doorstep.functions.columns import prevent_inlining, lower_ascii
from doorstep.llm.bloom_cascade import BloomCascade
from doorstep.sources.literals import literal_array
from doorstep.sources.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """The lower-cased host, the path and the query with its ``?``; all empty for null or a text without ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS, group) for group in (1, 2, 3)
    )
    return lower_ascii(host), path, query


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 500_000,
) -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, the ``rule`` that decides, if any, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path starts
    with the rule's. The longest rule wins, then the one with the longer host, and block wins over allow in a
    repeated rule. Without a rule the verdict is ``default``; that includes null and malformed URLs. A null rule path
    is empty, and rules without a host or a verdict are void. Other columns are ignored; either table may be empty.

    Cascades travel with the plan, so a longer list than ``rules_per_pass`` is applied in several passes.
    """
    rules = _aggregate_rules_by_key(rules)
    host, path, _ = split_url("url")
    no_match = lit(None).cast(
        "struct<length: int, host_length: int, rule: string, blocks: boolean>"
    )
    judged = pages.select(
        "page_id",
        prevent_inlining(struct(host.alias("host"), path.alias("path"))).alias("url"),
    )
    judged = judged.select("page_id", "url.*", no_match.alias("best"))
    passes = -(-rules.count() // rules_per_pass)
    page_count = pages.count()
    for number in range(passes):
        judged = materialize_as_parquet(judged, "judged-urls") if number else judged
        share = rules.filter(pmod(F.hash("key"), passes) == number)
        judged = judged.withColumn(
            "best", greatest("best", _best_match(judged, page_count, share))
        )
    verdict = (
        when(col("best").isNull(), default)
        .when(col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return judged.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _aggregate_rules_by_key(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    can_fit = col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/|\z)")
    keyed = rules.filter(can_fit & col("verdict").isin(ALLOW, BLOCK)).groupBy(
        concat("host", "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    return materialize_as_parquet(
        keyed.agg(bool_or(col("verdict") == BLOCK).alias("blocks")), "url-rules"
    )


def _best_match(urls: DataFrame, url_count: int, rules: DataFrame) -> Column:
    rule_count, labels, lengths = rules.agg(
        count("*"), collect_set("labels"), collect_set("path_length")
    ).first()
    keys = _candidate_keys(labels, lengths)
    universe = urls.select(explode(keys).alias("key"))
    listed = BloomCascade.build(rules, universe, url_count * len(labels) * len(lengths))
    blocking = BloomCascade.build(rules.filter("blocks"), rules, rule_count)

    def match(key: Column) -> Column:
        return struct(
            F.length(key).alias("length"),
            F.length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            blocking.contains(key).alias("blocks"),
        )

    return array_max(transform(F.filter(keys, lambda key: listed.contains(key)), match))


def _candidate_keys(label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Only the suffix depths and prefix lengths that some rule has, so that a very long URL has no more keys."""

    def keys_of(labels: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -labels)
        return transform(
            literal_array(path_lengths, "int"),
            lambda length: concat(suffix, left("path", length)),
        )

    return flatten(transform(literal_array(label_counts, "int"), keys_of))
