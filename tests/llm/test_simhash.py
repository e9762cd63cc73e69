"""SimHash near-duplicate groups match a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from doorstep.llm import queries
from doorstep.llm.simhash import (
    agreement_masks,
    compare_tiles,
    drop_near_duplicates,
    compute_fingerprints,
    find_linking_edges,
    find_near_duplicate_groups,
)
from doorstep.session import configured
from doorstep.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import NO_COALESCE_CONF


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text, shingle_words=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a > b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def compute_reference_groups(rows, radius=4):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_reference_on_edge_case_texts(shingle_words):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a b c d e", "A  b\nc d", ""]
    expected = [compute_reference_fingerprint(text, shingle_words) for text in texts]
    assert compute_fingerprints(pa.array(texts), shingle_words).tolist() == expected
    assert compute_fingerprints(pa.array(["", ""]), shingle_words).tolist() == [0, 0]


@pytest.mark.parametrize("count", [10, 10**6, 10**10, 10**12])
@pytest.mark.parametrize("radius", [0, 3, 4])
def test_fingerprints_within_radius_match_under_some_mask_at_any_corpus_size(
    count, radius
):
    masks = agreement_masks(count, radius, 4_096)
    rng = random.Random(1)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not flipped_bits & mask for mask in masks)


def test_near_duplicate_cluster_yields_spanning_tree_instead_of_all_pairs():
    cluster = np.array([1 << a | 1 << b for a in range(40) for b in range(a)])
    assert compare_tiles(cluster, cluster, 4).shape == (2, len(cluster) - 1)


@pytest.mark.parametrize(("radius", "tile_rows"), [(4, 8), (4, 1_024), (2, 20)])
def test_tiling_preserves_components_for_chains_clusters_and_extreme_bit_counts(
    spark, radius, tile_rows
):
    rng, fingerprints = random.Random(radius), set()
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(20):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, radius, radius, radius + 1])
                )
            )
    fingerprints |= {12_345 << 40 ^ rng.getrandbits(12) for _ in range(250)}
    fingerprints_df = create_small_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    with configured(spark, NO_COALESCE_CONF):
        edges = collect_sorted_tuples(
            find_linking_edges(fingerprints_df, radius, tile_rows)
        )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_deduplicates_edge_case_documents_and_large_duplicate_groups(spark, tiny_tasks):
    near_duplicates = [(2_000 + i, f"{generate_text(7, 900)} {i}") for i in range(15)]
    rows = (
        make_edge_case_documents()
        + near_duplicates
        + [(1_000 + i, generate_text(3, 40)) for i in range(90)]
    )
    docs_df = create_partitioned_df(spark, rows)
    expected = compute_reference_groups(rows)
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df, tile_rows=4)
    ) == sort_rows(expected)
    assert sum(component == 2_000 for *_, component in expected) == 15

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row, expected_row in zip(rows, expected) if row[0] == expected_row[2]}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(drop_near_duplicates(create_partitioned_df(spark, [])))
        == []
    )


def test_sample_corpus_groups_match_reference(spark, shop):
    expected = compute_reference_groups(
        read_parquet_rows(shop, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, shop)) == sort_rows(
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    )
