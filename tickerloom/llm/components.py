"""Distributed connected components for graphs that do not fit on a single machine.

Each task first contracts its own edges locally. Alternating large-star and small-star steps
(Kiveris et al. 2014) then merge components across tasks. The number of iterations is logarithmic
in the component size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from tickerloom.operators.joins import join_salted
from tickerloom.storage import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node id in its connected component.

    ``edges`` holds undirected (``node``, ``root``) pairs. The result is materialized and has no
    rows for the component roots themselves.
    """
    contract = partial(_contract_batches, limit=edges_per_task)
    while True:
        edges = materialize(edges)
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        edges = materialize(edges.coalesce(n_tasks).mapInArrow(contract, EDGE_SCHEMA))
        if n_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: the edges form disjoint stars, so nothing is left to merge."""
    return (
        _aggregate_neighbourhoods(edges)
        .filter("least < vertex AND n_rows > 1")
        .isEmpty()
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degree (``n_rows``) and closed-neighbourhood minimum (``least``)."""
    vertices = edges.select(explode(array("node", "root")).alias("vertex"), "root")
    return vertices.groupBy("vertex").agg(
        count("*").alias("n_rows"), F.min("root").alias("least")
    )


def _join_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    neighbourhoods = _aggregate_neighbourhoods(edges).withColumnRenamed(
        "vertex", join_key
    )
    return join_salted(edges, neighbourhoods, [join_key], spread=["node", "root"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of its closed neighbourhood."""
    return (
        _join_min_neighbour(edges, "root")
        .selectExpr("node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    relinked_edges = _join_min_neighbour(edges, "node").selectExpr(
        "explode(array(node, root)) AS node", "least AS root"
    )
    return relinked_edges.filter("node != root").distinct()


def _contract_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.array([batch["node"], batch["root"]]))
        if sum(chunk.shape[1] for chunk in buffer) >= limit:
            yield _contract_to_stars(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star whose edges all point to its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_non_root = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]}
    )
