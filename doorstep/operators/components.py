"""Connected components of a graph given as an edge table.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the path length, the edge table never
grows, and skew from high-degree nodes is handled by partial aggregation and salted joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from doorstep.functions.columns import explode_records, named_struct
from doorstep.operators.skew import lookup
from doorstep.sources.scratch import materialize

# Arrow batches per path compression chunk: about a million edges, or tens of megabytes per task.
_BATCHES_PER_SHORTCUT = 100


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` (string or numeric) to its ``anchor``, the smallest node in its component.

    ``edges`` has the same two columns, with each edge directed from the larger node to the smaller. The smallest
    node of a component has no output row.
    """
    edges = _compress_local_paths(edges.distinct())
    while not _is_star_forest(edges):
        edges = _compress_local_paths(_small_star(materialize(_large_star(edges))))
    return edges


def find_local_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph, given as two rows of node indices."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("anchor").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its anchor's smallest anchor, if there is one."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "anchor")
    joined = lookup(edges, min_neighbors, "anchor", spread_by="node")
    return joined.select(
        "node", coalesce("lowest", "anchor").alias("anchor")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest anchor, and connect its other anchors to that one."""
    joined = lookup(edges, _get_min_neighbors(edges), "node", spread_by="anchor")
    source_node = when(col("anchor") == col("lowest"), col("node")).otherwise(
        col("anchor")
    )
    return joined.select(
        source_node.alias("node"), col("lowest").alias("anchor")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one anchor and no anchor has an anchor of its own."""
    endpoints = edges.select(
        explode_records(
            named_struct(end=col(name), points=name == "node")
            for name in ("node", "anchor")
        )
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within bounded chunks of each partition to reduce the number of iterations.

    Small partitions are coalesced to about one chunk each, since fuller chunks contain longer paths.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_SHORTCUT)):
            columns = pa.Table.from_batches(chunk).columns
            nodes = (
                pa.chunked_array(columns[0].chunks + columns[1].chunks).unique().sort()
            )
            roots = find_local_roots(
                np.array([pc.index_in(column, nodes).to_numpy() for column in columns]),
                len(nodes),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "anchor": nodes.take(roots[non_roots])}
            )

    node_type = edges.schema["node"].dataType.simpleString()
    chunk_size = _BATCHES_PER_SHORTCUT * int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    edges = materialize(edges.select("node", "anchor"))
    coalesced = edges.coalesce(edges.count() // max(chunk_size, 1) + 1)
    return materialize(
        coalesced.mapInArrow(
            compress_partition, f"node {node_type}, anchor {node_type}"
        )
    )
