"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each pair of steps, every task runs union-find on its own edges, which saves most iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tasks import Columns, map_partitions
from cartcast.scratch import materialize

# Target number of edges per task, and the maximum number of batches a task holds in memory.
_EDGES_PER_TASK = 1_000_000
_BATCHES_AT_ONCE = 128


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's minimum node.

    Roots themselves are omitted. The iteration count is logarithmic in component size, and each
    iteration is materialized to shared storage. Across tasks, neighbours are only aggregated with a
    map-side partial minimum, so no task collects a full adjacency list. ``edges`` is scanned twice.
    """
    while True:
        coalesced = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
        links = materialize(
            map_partitions(coalesced, _find_local_components, "node long, root long")
        )
        if _has_converged(links):
            return links
        edges = materialize(_small_star(_large_star(links)))


def _find_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Run vectorised union-find on each chunk of edges, using min-hooking and pointer jumping."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        parent = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        roots = nodes[parent]
        yield nodes[roots != nodes], roots[roots != nodes]


def _select_links(rows: DataFrame, node: Column, root: Column) -> DataFrame:
    return rows.select(node.alias("node"), root.alias("root")).filter("node != root")


def _with_min_root(links: DataFrame, join_key: str) -> DataFrame:
    min_roots = links.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return links.join(min_roots, join_key, "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return _select_links(
        _with_min_root(links, "root"), F.col("node"), F.coalesce("least", "root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    exploded = _with_min_root(links, "node").select(
        F.explode(F.array("node", "root")), "least"
    )
    return _select_links(exploded, F.col("col"), F.col("least")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one link."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.filter("tangled").count() == 0
