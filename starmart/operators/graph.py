"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import Dimension, lookup, lookup_all
from starmart.sources.scratch import checkpointed, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected edges (`a`, `b`) to a `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration reseeds the hash and
    merges every node into the lowest-hash node in its neighbourhood. The graph shrinks by a constant
    factor regardless of topology, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = materialize_as_parquet(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = checkpointed(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        endpoint_lookups = [
            Dimension(mapping.toDF(endpoint, f"merged_{endpoint}"), [endpoint])
            for endpoint in "ab"
        ]
        remaining = lookup_all(edges, endpoint_lookups).filter("merged_a != merged_b")
        edges = materialize_as_parquet(
            remaining.selectExpr(
                "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
            ).distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, components.toDF("component", "final"), "component")
        components = checkpointed(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return neighbourhoods.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component")
    )
