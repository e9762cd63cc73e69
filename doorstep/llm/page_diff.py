"""Extract a page's main text by diffing it against the page with the nearest URL on the same host.

Pages with similar paths share a template. Their lines are aligned by longest common subsequence and the shared lines
are removed, which needs no site-specific rules. Diffing alone makes two kinds of error, and markup corrects both where
available: paragraphs marked up as an article are kept even if the neighbour quotes them, and marked-up boilerplate is
removed even if it varies between pages, as ads and comments do. Without such markup, lines that differ from the
neighbour are kept, except for links and short fragments outside the main body of text.

Pages are paired by URL alone, a neighbour is shuffled as an 8-byte hash per line, and a page's own lines are
compressed and shuffled once. No step requires all of a host's pages in a single partition.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, compress, dropwhile, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    split,
    struct,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from doorstep.llm.alignment import longest_common_subsequence
from doorstep.llm.frames import with_row_position
from doorstep.llm.html_lines import (
    FURNITURE,
    IN_ARTICLE,
    IN_MAIN,
    LINKS_ONLY,
    MOSTLY_LINKS,
    PROSE,
    TITLE,
    Line,
    extract_lines,
)
from doorstep.llm.tasks import make_text_udf
from doorstep.llm.url_filter import split_url
from doorstep.operators.skew import lookup

# If the diff leaves less than this fraction of a page's text, the neighbour is a near-duplicate, not a template.
DUPLICATE_REMAINDER_RATIO = 0.05
# Containers with the same path and fewer characters than this in total are treated as labels or slogans, not content.
MIN_PASSAGE_LENGTH = 40

_RESULT_SCHEMA = "page_id bigint, url string, neighbour_id bigint, text string, n_shared_lines bigint, n_marked_lines bigint"


class MainText(NamedTuple):
    text: str
    n_shared_lines: int
    n_marked_lines: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return one row per input row with ``page_id``, ``url``, the main ``text`` (one block per line) and diagnostics.

    ``neighbour_id`` is the page diffed against, ``n_shared_lines`` counts the lines removed by the diff, and
    ``n_marked_lines`` counts those removed for their markup or as peripheral fragments. An address is a host, path and
    query. The nearest address is the adjacent one in sort order with the longer common prefix, or the earlier on a tie.
    It is represented by its page with the smallest id, so a page is never compared with another crawl of itself.

    A page without a host or a neighbour is cleaned using markup alone. Null or empty ``html`` produces empty text.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    host, path, query = split_url("url")
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        "html",
        host.alias("host"),
        concat(host, path, query).alias("address"),
    )
    page_lines = pages.select(
        "page_id",
        "url",
        "address",
        make_text_udf(_compress_page_lines, "binary")("html").alias("lines"),
    )
    page_pairs = lookup(
        page_lines,
        _nearest_neighbour_hashes(pages.filter("host <> ''")),
        "address",
        spread_by="page_id",
    )
    return page_pairs.select(
        "page_id", "url", "neighbour_id", "lines", "outline"
    ).mapInArrow(_extract_batches, _RESULT_SCHEMA)


def remove_boilerplate(
    lines: Sequence[Line], neighbour_hashes: Sequence[int]
) -> MainText:
    """Remove the lines aligned with the neighbour's, then those that the markup identifies as non-content."""
    candidate_lines = [line for line in lines if not line.marks & FURNITURE]
    region_flag = next(
        (
            flag
            for flag in (IN_ARTICLE, IN_MAIN)
            if any(line.marks & flag for line in candidate_lines)
        ),
        0,
    )

    def is_content(line: Line) -> bool:
        return not line.marks & FURNITURE and bool(
            line.marks & region_flag if region_flag else not line.marks & LINKS_ONLY
        )

    def count_content_chars(subset: Sequence[Line]) -> int:
        return sum(len(line.text) for line in subset if is_content(line))

    aligned_indices = longest_common_subsequence(hash_lines(lines), neighbour_hashes)
    template_indices = {
        i
        for i in aligned_indices
        if not (region_flag and lines[i].marks & PROSE and is_content(lines[i]))
    }
    remaining_lines = [
        line for i, line in enumerate(lines) if i not in template_indices
    ]
    if count_content_chars(
        remaining_lines
    ) < DUPLICATE_REMAINDER_RATIO * count_content_chars(lines):
        remaining_lines = lines
    content_lines = [line for line in remaining_lines if is_content(line)]
    content_lines = (
        content_lines if region_flag else _filter_peripheral_lines(content_lines)
    )
    return MainText(
        "\n".join(line.text for line in content_lines),
        len(lines) - len(remaining_lines),
        len(remaining_lines) - len(content_lines),
    )


def _filter_peripheral_lines(lines: list[Line]) -> list[Line]:
    """Drop short fragments and links outside the largest container's path, if it holds at least a third of the text.

    The title is kept, as is the container of the first paragraph after it, in case a comment is longer than the
    article. Any other line that is not mostly links is kept if its container path has at least ``MIN_PASSAGE_LENGTH``
    characters, or if it is a paragraph or heading of any length adjacent to retained text.
    """
    chars_by_container: Counter[tuple[int, str]] = Counter()
    chars_by_path: Counter[str] = Counter()
    for line in lines:
        chars_by_container[line.container, line.path] += len(line.text)
        chars_by_path[line.path] += 0 if line.marks & MOSTLY_LINKS else len(line.text)
    if not lines or 3 * max(chars_by_container.values()) < chars_by_container.total():
        return lines
    lines_from_title = dropwhile(lambda line: not line.marks & TITLE, lines)
    paragraph_paths = (
        line.path for line in lines_from_title if line.marks & (PROSE | TITLE) == PROSE
    )
    content_paths = [
        max(chars_by_container, key=chars_by_container.get)[1],
        *islice(paragraph_paths, 1),
    ]
    keep_mask = [
        bool(line.marks & TITLE)
        or any(
            line.path.startswith(path) or path.startswith(line.path)
            for path in content_paths
        )
        or (
            not line.marks & MOSTLY_LINKS
            and chars_by_path[line.path] >= MIN_PASSAGE_LENGTH
        )
        for line in lines
    ]
    candidate_indices = [
        i
        for i, line in enumerate(lines)
        if keep_mask[i] or not line.marks & MOSTLY_LINKS
    ]
    for adjacent_index, i in chain(
        pairwise(candidate_indices), pairwise(reversed(candidate_indices))
    ):
        if keep_mask[adjacent_index] and lines[i].marks & PROSE:
            keep_mask[i] = True
    return list(compress(lines, keep_mask))


def hash_lines(lines: Sequence[Line]) -> list[int]:
    """Return a 63-bit hash of each line's text."""
    return [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]


def _nearest_neighbour_hashes(pages: DataFrame) -> DataFrame:
    """Return the id and line hashes of the nearest neighbour's representative page, for each address that has one."""
    ranked = with_row_position(
        pages.select("host", "address").distinct(), "host", "address"
    )
    adjacent_position = explode(array(col("position") - 1, col("position") + 1))
    candidates = ranked.select(
        "host", col("address").alias("other"), adjacent_position.alias("position")
    )
    sort_key = struct(
        (-_first_mismatch_position("address", "other")).alias("distance"), "other"
    )
    nearest = ranked.join(candidates, ["host", "position"]).groupBy(
        "host", "position", "address"
    )
    nearest = nearest.agg(F.min(sort_key)["other"].alias("other"))

    page = struct(
        col("page_id").alias("neighbour_id"),
        make_text_udf(_hash_page_lines, "binary")("html").alias("outline"),
    )
    page_hashes = pages.select(col("address").alias("other"), page.alias("page"))
    return nearest.join(
        page_hashes.groupBy("other").agg(F.min("page").alias("page")), "other"
    ).select("address", "page.*")


def _first_mismatch_position(left: str, right: str) -> Column:
    """Return the 1-based position of the first character at which two unequal strings differ."""
    return array_position(
        zip_with(split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)), False
    )


def _hash_page_lines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.array(hash_lines(extract_lines(html)), "<i8").tobytes()
            for html in pages.to_pylist()
        ],
        pa.binary(),
    )


def _compress_page_lines(pages: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = (
        json.dumps(extract_lines(html), ensure_ascii=False, separators=",:")
        for html in pages.to_pylist()
    )
    return pa.array(
        [compressor.compress(payload.encode()) for payload in payloads], pa.binary()
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()

    def clean_page(compressed_lines: bytes, neighbour_hashes: bytes | None) -> MainText:
        lines = [
            Line(*line)
            for line in json.loads(decompressor.decompress(compressed_lines))
        ]
        return remove_boilerplate(
            lines, np.frombuffer(neighbour_hashes or b"", "<i8").tolist()
        )

    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
            results = map(
                clean_page, chunk["lines"].to_pylist(), chunk["outline"].to_pylist()
            )
            columns = [*chunk.columns[:3], *map(pa.array, zip(*results))]
            yield pa.record_batch(columns, [*chunk.column_names[:3], *MainText._fields])
