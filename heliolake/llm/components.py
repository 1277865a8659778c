"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, min_by

from heliolake.llm.words import mix64
from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import materialize

# Number of edges a task buffers before contracting them.
_MAX_EDGES_IN_MEMORY = 2**20
_STAR_EDGE_SCHEMA = "a long, b long, rank long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``a, b`` (longs) to ``root``, its component's representative.

    Each iteration merges every node into its neighbour with the lowest random rank. This shrinks
    any graph by a constant factor, so even a path graph converges in O(log n) iterations. Each
    iteration is materialized to shared storage. To limit skew, high-degree nodes only go through
    aggregations and salted joins.
    """
    mappings = []
    for iteration in count():
        star_edges = materialize(
            edges.mapInArrow(
                partial(_build_star_edges, seed=iteration), _STAR_EDGE_SCHEMA
            )
        )
        if star_edges.isEmpty():
            break
        endpoints = star_edges.withColumn("node", explode(array("a", "b")))
        mapping = materialize(
            endpoints.groupBy("node").agg(min_by("b", "rank").alias("root"))
        )
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(star_edges.drop("rank"), "a", mapping), "b", mapping
        ).filter("a != b")
    roots = (
        mappings.pop() if mappings else star_edges.selectExpr("a AS node", "b AS root")
    )
    for mapping in reversed(mappings):
        roots = materialize(_relabel_nodes(mapping, "root", roots))
    return roots


def spanning_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to about one per node while preserving connectivity."""
    return (
        star_edges.drop_columns("rank")
        for star_edges in _build_star_edges(batches, seed=0)
    )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _build_star_edges(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Connect each node ``a`` to the lowest-``rank`` node ``b`` reachable via buffered edges."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= _MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.concat_batches(buffer), seed)
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer), seed)


def _contract_edges(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    nodes = np.concatenate([edges["a"], edges["b"]])
    hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    node_ids = nodes[first_indices]
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parents != np.arange(len(node_ids)))
    roots = parents[leaves]
    return pa.record_batch(
        {"a": node_ids[leaves], "b": node_ids[roots], "rank": ranks[roots]}
    )
