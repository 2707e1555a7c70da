"""Connected components of an edge table, with most edges resolved locally within each task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import Batches, map_batches, stored
from starmart.operators.graph import connected_components

EDGES_PER_POOL = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_pool: int = EDGES_PER_POOL
) -> DataFrame:
    """Label each `node` of the materialized edges (`a`, `b`) with a representative node of its `component`.

    Each task buffers its edges into pools of about `edges_per_pool` and finds a local root for every node. Only nodes
    whose roots differ across pools are resolved by `connected_components`, which needs many iterations.
    """

    def contract_edges(batches: Batches) -> Batches:
        pool = []
        for batch in batches:
            pool.append(batch)
            if sum(map(len, pool)) >= edges_per_pool:
                yield _find_roots(pa.concat_batches(pool))
                pool = []
        if pool:
            yield _find_roots(pa.concat_batches(pool))

    coalesced_edges = edges.select("a", "b").coalesce(
        edges.count() // edges_per_pool + 1
    )
    roots = stored(map_batches(coalesced_edges, contract_edges, "node long, root long"))
    root_ranges = stored(
        roots.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
    )
    conflicts = root_ranges.filter("lowest != highest")
    if conflicts.isEmpty():
        return root_ranges.selectExpr("node", "lowest AS component")
    root_components = connected_components(
        roots.join(conflicts, "node").selectExpr("root AS a", "lowest AS b")
    )
    merged = root_ranges.join(
        root_components.toDF("lowest", "component"), "lowest", "left"
    )
    return merged.selectExpr("node", "coalesce(component, lowest) AS component")


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest node in its component, using vectorized union-find with pointer jumping."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
