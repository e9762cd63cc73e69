"""Detect and remove documents that leak benchmark items.

Each document's word n-grams are matched against the benchmark's with a map-side hash join, so the corpus is never
shuffled and common phrases cause no hot keys. The matching n-grams (seeds) give upper bounds on an item's coverage
and longest excerpt. If either bound reaches its threshold, greedy string tiling computes both exactly.

The benchmark's size is measured first. If it is too large to broadcast, it is split into blocks, one pass per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline_outer,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from doorstep.llm.ragged import Ragged, ragged_ranges
from doorstep.llm.tasks import make_text_udf
from doorstep.llm.tiling import RollingHash, Tile, greedy_tiles
from doorstep.llm.words import Words
from doorstep.sources.scratch import materialize_as_parquet

_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", _TILES_TYPE)]
    )
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for leak detection.

    A document leaks an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the item's words.
    A single tile of at least ``min_excerpt`` words also counts, since a quotation from a long item has low coverage.
    Set ``min_excerpt`` to ``None`` to use coverage only.

    Words are case-insensitive runs of letters and digits. ``block_bytes`` is the amount of benchmark text broadcast
    at a time; it affects the number of passes but not the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_excerpt: int | None = 13
    block_bytes: int = 16 << 20

    def is_leak(self, coverage: float, tiles: list[Tile]) -> bool:
        has_excerpt = self.min_excerpt is not None and any(
            tile.length >= self.min_excerpt for tile in tiles
        )
        return has_excerpt or coverage >= self.min_coverage


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (in words).

    Texts that are null, empty or shorter than ``min_match`` words never match, on either side. Items are deduplicated
    by text, keeping the smallest id. Duplicate documents each produce their own rows, null ids are preserved, and
    other columns are ignored. The result is empty if either input is empty.
    """
    results = [
        docs.select("doc_id", inline_outer(leak_udf("text")))
        for leak_udf in _build_leak_udfs(benchmark, tiling)
    ]
    return reduce(DataFrame.union, results).where(col("coverage").isNotNull())


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``contaminated`` flag, leak count and highest-coverage item.

    Ties are broken by the smallest ``item_id``. A clean document has a null item, null tiles and coverage 0.
    """
    doc_leaks = find_leaks(docs, benchmark, tiling).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    leak = when(
        col("coverage").isNotNull(),
        struct((-col("coverage")).alias("lack"), "item_id", "tiles"),
    )
    return (
        doc_leaks.groupBy("doc_id")
        .agg(F.min(leak).alias("best"), count("coverage").alias("n_leaks"))
        .select(
            "doc_id",
            (col("n_leaks") > 0).alias("contaminated"),
            coalesce(-col("best.lack"), lit(0.0)).alias("coverage"),
            "best.item_id",
            "n_leaks",
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, as defined by ``find_leaks``. All columns are preserved."""
    for block, leak_udf in enumerate(_build_leak_udfs(benchmark, tiling)):
        docs = (
            materialize_as_parquet(docs, "partly-decontaminated") if block else docs
        ).where(size(leak_udf("text")) == 0)
    return docs


def _build_leak_udfs(
    benchmark: DataFrame, tiling: TilingConfig
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark block, mapping a text to the items it leaks."""

    def make_leak_udf(index: Broadcast) -> Callable[[str], Column]:
        return make_text_udf(
            lambda texts: index.value.leaks(texts),
            from_arrow_type(_LEAKS_TYPE).simpleString(),
        )

    num_blocks = (
        benchmark.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // tiling.block_bytes + 1
    for block in range(num_blocks):
        items = benchmark.where(
            col("text").isNotNull() & (pmod(F.hash("text"), num_blocks) == block)
        )
        items = (
            items.groupBy("text")
            .agg(F.min("item_id").cast("bigint").alias("item_id"))
            .toArrow()
        )
        index = SeedIndex(
            items["item_id"].to_pylist(),
            Words(items["text"].combine_chunks()).hashed(),
            tiling,
        )
        yield make_leak_udf(benchmark.sparkSession.sparkContext.broadcast(index))


class SeedIndex:
    """An inverted index from seeds (n-grams of ``min_match`` words) to their positions in a benchmark block."""

    def __init__(
        self, item_ids: list[int | None], items: Ragged, tiling: TilingConfig
    ) -> None:
        self._item_ids = item_ids
        self._items = items
        self._tiling = tiling
        self._owners = items.owners().astype(np.int32)
        hashes = RollingHash(items.values).windows(tiling.min_match)
        starts = np.flatnonzero(
            self._owners[: len(hashes)] == self._owners[tiling.min_match - 1 :]
        )
        self._seed_at = np.full(len(items.values), -1, np.int32)
        self._seeds, self._seed_at[starts], counts = np.unique(
            hashes[starts], return_inverse=True, return_counts=True
        )
        self._places = Ragged.of_lengths(
            starts[np.argsort(hashes[starts])].astype(np.int32), counts
        )
        # A sparse bitmap of seed hash prefixes rejects most document n-grams before the binary search.
        prefix_bits = len(self._seeds).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._seeds >> self._shift] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items each text leaks, with their coverage and tiles."""
        docs = Words(texts).hashed()
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, seeds, starts in self._shared_seeds(docs):
            for item_idx in self._candidate_items(np.unique(seeds)):
                item_words, tiles = self._items.row(item_idx), self._tiles(
                    item_idx, docs.row(doc_idx), seeds, starts
                )
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if self._tiling.is_leak(coverage, tiles):
                    leaks_by_doc[doc_idx].append(
                        (self._item_ids[item_idx], coverage, sorted(tiles))
                    )
        return pa.array(leaks_by_doc, _LEAKS_TYPE)

    def _shared_seeds(
        self, docs: Ragged
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matching document's index, its sorted seed indices and their start offsets in the document."""
        hashes = RollingHash(docs.values).windows(self._tiling.min_match)
        starts = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        seeds = np.searchsorted(self._seeds, hashes[starts])
        doc_indices = np.searchsorted(docs.offsets, starts, "right") - 1
        in_bounds = starts + self._tiling.min_match <= docs.offsets[doc_indices + 1]
        hits = np.flatnonzero(
            in_bounds & (self._seeds.take(seeds, mode="clip") == hashes[starts])
        )
        hits = hits[np.lexsort((seeds[hits], doc_indices[hits]))]
        hit_docs, group_starts = np.unique(doc_indices[hits], return_index=True)
        for doc_idx, doc_hits in zip(
            hit_docs.tolist(), np.split(hits, group_starts[1:])
        ):
            yield doc_idx, seeds[doc_hits], starts[doc_hits] - docs.offsets[doc_idx]

    def _candidate_items(self, seeds: np.ndarray) -> list[int]:
        """Return the items that could meet the coverage or excerpt threshold.

        Every word of a tile lies in a shared seed, so seed coverage is an upper bound on an item's coverage.
        """
        positions, offsets = self._places
        starts = positions[
            ragged_ranges(offsets[seeds], offsets[seeds + 1] - offsets[seeds]).values
        ]
        items, covered = np.unique(
            self._owners[self._seeded_words(starts)], return_counts=True
        )
        lengths = self._items.offsets[items + 1] - self._items.offsets[items]
        return np.union1d(
            items[covered / lengths >= self._tiling.min_coverage],
            self._quotable_items(starts),
        ).tolist()

    def _quotable_items(self, starts: np.ndarray) -> np.ndarray:
        """Return the items with enough consecutive shared seeds to form an excerpt of ``min_excerpt`` words."""
        if self._tiling.min_excerpt is None:
            return self._owners[:0]
        starts = np.sort(starts)
        span = max(self._tiling.min_excerpt - self._tiling.min_match, 0)
        last_starts = starts[span:]
        return self._owners[
            last_starts[last_starts - starts[: len(last_starts)] == span]
        ]

    def _tiles(
        self,
        item_idx: int,
        doc_words: np.ndarray,
        seeds: np.ndarray,
        starts: np.ndarray,
    ) -> list[Tile]:
        """Tile only the spans covered by this item's seeds, to avoid scanning the rest of a long document."""
        item_seeds = np.unique(Ragged(self._seed_at, self._items.offsets).row(item_idx))
        lo = np.searchsorted(seeds, item_seeds)
        hi = np.searchsorted(seeds, item_seeds, "right")
        positions = self._seeded_words(starts[ragged_ranges(lo, hi - lo).values])
        # No word hashes to zero, so use it as a separator between spans.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        span_words, positions = np.insert(doc_words[positions], gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = greedy_tiles(
            self._items.row(item_idx), span_words, self._tiling.min_match
        )
        return [tile._replace(doc_word=int(positions[tile.doc_word])) for tile in tiles]

    def _seeded_words(self, starts: np.ndarray) -> np.ndarray:
        return np.unique(starts[:, None] + np.arange(self._tiling.min_match))
