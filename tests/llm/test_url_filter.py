"""URL verdicts match a brute-force evaluation of every rule. All hosts and rules are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from doorstep.llm import queries
from doorstep.llm.bloom_cascade import BloomCascade
from doorstep.llm.definitions import URL_VERDICTS_SQL
from doorstep.llm.url_filter import apply_url_rules
from tests.llm.corpus import (
    query_duckdb_tuples,
    sort_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import get_physical_plan

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

CASES = {
    "https://Shop.Example.COM/en/a?x=/es/#f": (
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "block"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
    "x://net/es/http://a.com/": ("net", "/es/http://a.com/", "net/es/", "block"),
    "http://İ.internet/fr/\n": ("İ.internet", "/fr/\n", None, "block"),
    f"http://{'a.' * 20_000}net/fr/{'b' * 50_000}": (
        f"{'a.' * 20_000}net",
        f"/fr/{'b' * 50_000}",
        "net/fr/",
        "block",
    ),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def test_known_url_verdicts_with_duplicate_row_and_null_id(spark):
    rows = [*enumerate(CASES), *list(enumerate(CASES))[:1], (None, "")]
    verdicts_df = apply_url_rules(
        create_partitioned_df(spark, rows, PAGES),
        create_partitioned_df(spark, queries.URL_RULES, RULES),
        default="block",
    )
    assert collect_sorted_tuples(verdicts_df) == sort_rows(
        (page_id, *CASES[url]) for page_id, url in rows
    )


def test_bloom_cascade_is_exact_with_undersized_filters(spark):
    universe_df = spark.range(6_000).select(
        (col("id") % 3_000).cast("string").alias("key")
    )
    members_df = spark.range(0, 3_300, 30).select(col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(members_df, universe_df, universe_size=0, probes=2)
    assert len(cascade.levels) > 3
    assert collect_sorted_tuples(
        universe_df.union(members_df).filter(cascade.contains(col("key"))).distinct()
    ) == collect_sorted_tuples(members_df)


def test_rules_applied_in_two_passes_match_brute_force(spark):
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ] + [("c.c", "", "block")]
    url_parts = [generate_host_and_path() for _ in range(1_500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_match and best_match[0] + best_match[1],
                best_match[2] if best_match else "allow",
            )
        )
    pages_df = create_partitioned_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    raw_rules = [
        *rules[:-1],
        ("C.c", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
    ]
    assert collect_sorted_tuples(
        apply_url_rules(
            pages_df, create_partitioned_df(spark, raw_rules, RULES), rules_per_pass=200
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("pages", "rules", "expected"),
    [
        ([], queries.URL_RULES, []),
        ([(1, "http://a.com/")], [], [(1, "a.com", "/", None, "allow")]),
    ],
)
def test_handles_empty_pages_or_rules(spark, pages, rules, expected):
    assert (
        collect_sorted_tuples(
            apply_url_rules(
                create_partitioned_df(spark, pages, PAGES),
                create_partitioned_df(spark, rules, RULES),
            )
        )
        == expected
    )


def test_sample_page_verdicts_match_duckdb_without_join_shuffle_or_python_udf(
    spark, shop
):
    verdicts_df = queries.url_verdicts(spark, shop)
    assert not re.search(
        "Join|Exchange|Python|InArrow|html", get_physical_plan(verdicts_df)
    )
    assert collect_sorted_tuples(verdicts_df) == query_duckdb_tuples(
        URL_VERDICTS_SQL, shop, "pages"
    )
