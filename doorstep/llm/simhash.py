"""Near-duplicate detection using exact, tiled comparison of 64-bit SimHash fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared exhaustively with XOR
and popcount, unless their popcounts differ by more than the Hamming radius, which rules out any match.

Comparing all tiles would be quadratic, so a large corpus is first bucketed into groups with no loss of recall
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007): if the 64 bits are split into more than
``radius`` bands, matching fingerprints differ in at most ``radius`` of them. A skewed group just has more tiles, and
its tile pairs are distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from doorstep.llm.frames import filter_and_deduplicate
from doorstep.llm.ragged import Ragged, ragged_ranges
from doorstep.llm.tasks import make_text_udf
from doorstep.llm.words import word_spans
from doorstep.operators.components import find_local_roots, find_connected_components
from doorstep.operators.skew import lookup
from doorstep.session import distribute_package
from doorstep.sources.scratch import materialize_as_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` and the group's ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``radius``, and each connected component is identified by
    its smallest document id. A text shorter than ``shingle_words`` words forms one shingle; null or blank texts have
    fingerprint zero and are matched normally. Duplicate rows are preserved, null ids are ignored when choosing
    component ids, other columns are ignored, and empty input produces empty output. Fingerprints are deduplicated
    before comparison, and texts are never shuffled.
    """
    fingerprint_udf = make_text_udf(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "bigint"
    )
    fingerprints = materialize_as_parquet(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint")),
        "fingerprints",
    )
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = find_connected_components(
        find_linking_edges(distinct, radius, tile_rows)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(components, "fingerprint", "left").withColumn(
        "anchor", coalesce("anchor", "fingerprint")
    )
    with_roots = materialize_as_parquet(with_roots, "anchored-fingerprints")
    component_ids = with_roots.groupBy("anchor").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(
        with_roots, component_ids, "anchor", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return lookup(fingerprints, assignments, "fingerprint", spread_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same ``doc_id`` (including null) are treated as one document; the row whose text sorts first is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    keep_flags = groups.select(
        struct("doc_id").alias("key"), expr("doc_id <=> component_id").alias("keep")
    )
    return filter_and_deduplicate(docs, struct("doc_id"), keep_flags)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from its shingles (space-joined word n-grams).

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    data, offsets = Ragged.of_texts(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = word_spans(in_word, offsets)
    words = Ragged.of_lengths(
        np.insert(data[in_word], np.cumsum(ends - starts), ord(" ")), ends - starts + 1
    )
    word_bytes = words.values.tobytes()

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    shingles = ragged_ranges(
        word_offsets[:-1], np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    shingle_rows = shingles.owners()
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(shingle_rows), _SHINGLE_BATCH_SIZE):
        start_words, rows = (
            values[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
            for values in (shingles.values, shingle_rows)
        )
        end_words = np.minimum(start_words + shingle_words, word_offsets[rows + 1])
        spans = zip(
            words.offsets[start_words].tolist(), (words.offsets[end_words] - 1).tolist()
        )
        hashes = np.fromiter(
            (xxh64_intdigest(word_bytes[start:end], _SEED) for start, end in spans),
            "<u8",
            len(start_words),
        )
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(rows * 256 + values, minlength=256 * len(texts))
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingles.lengths()[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_linking_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return (``node``, ``anchor``) edges with the same connected components as the full set of matching pairs.

    ``fingerprints`` must be deduplicated and materialized.
    """
    distribute_package(fingerprints.sparkSession)
    tiles = _tiles(fingerprints, radius, tile_rows)
    left_tiles = tiles.select("group", col("tile").alias("left_tile"), "most_bits")
    right_tiles = tiles.select("group", col("tile").alias("right_tile"), "fewest_bits")
    pairs = left_tiles.join(right_tiles, "group").filter(
        f"left_tile <= right_tile AND fewest_bits - most_bits <= {radius:d}"
    )
    # Pair rows are tiny until the tile contents are joined in, so Spark must not coalesce these partitions by size.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for side in ("left", "right"):
        members = tiles.select(
            "group", col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.repartition(n_partitions, "group", f"{side}_tile").join(
            members, ["group", f"{side}_tile"]
        )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                compare_tiles(a.values.to_numpy(), b.values.to_numpy(), radius)
                for a, b in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "anchor"]
            )

    return pairs.select("left", "right").mapInArrow(
        compare_tile_pairs, "node bigint, anchor bigint"
    )


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles, rather than every matching pair.

    Row 0 holds the larger endpoint of each edge and row 1 the smaller.
    """
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = find_local_roots(
        np.array([node_indices[rows], node_indices[len(left) + columns]]), len(nodes)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.array([nodes[non_roots], nodes[roots[non_roots]]])


def agreement_masks(n_fingerprints: int, radius: int, group_rows: int) -> list[int]:
    """Return bit masks such that matching fingerprints are equal under at least one, minimising comparisons."""

    def estimate_comparisons(n_bands: int) -> float:
        return math.comb(n_bands, radius) * max(
            n_fingerprints / 2 ** (64 * (n_bands - radius) / n_bands), group_rows
        )

    n_bands = min(range(max(radius, 1), radius + 5), key=estimate_comparisons)
    masks = [
        (1 << 64 * (index + 1) // n_bands) - (1 << 64 * index // n_bands)
        for index in range(n_bands)
    ]
    return [
        int(np.uint64(sum(subset)).astype(np.int64))
        for subset in combinations(masks, n_bands - radius)
    ]


def _tiles(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    n_fingerprints = fingerprints.count()
    group_rows = 4 * tile_rows
    groups_per_mask = n_fingerprints // group_rows + 1
    group_keys = [
        index * groups_per_mask
        + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), groups_per_mask)
        for index, mask in enumerate(
            agreement_masks(n_fingerprints, radius, group_rows)
        )
    ]
    bucketed = fingerprints.select(
        explode(array(*group_keys)).alias("group"),
        bit_count("fingerprint").alias("bits"),
        "fingerprint",
    )
    sorted_df = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch["group"].to_numpy()
            popcounts = batch["bits"].to_numpy()
            starts = np.flatnonzero(
                (np.arange(len(group)) - np.searchsorted(group, group)) % tile_rows == 0
            )
            offsets = np.append(starts, len(group))
            members = pa.ListArray.from_arrays(offsets, batch["fingerprint"])
            columns = [
                group[starts],
                popcounts[starts],
                popcounts[offsets[1:] - 1],
                members,
            ]
            yield pa.record_batch(
                columns, ["group", "fewest_bits", "most_bits", "members"]
            )

    tiles = sorted_df.mapInArrow(
        split_into_tiles,
        "group bigint, fewest_bits int, most_bits int, members array<bigint>",
    )
    return materialize_as_parquet(
        tiles.withColumn("tile", monotonically_increasing_id()), "tiles"
    )
