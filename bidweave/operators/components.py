"""Connected components for graphs of any size, using iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from bidweave.operators.skew import lookup_join
from bidweave.sources.workspace import make_loop_materializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with its ``component``, identified by one of its members.

    ``edges`` has two non-null columns of the same type. Each iteration relabels every node with the minimum
    of itself and its neighbours and drops the resulting self-loops, until no edges remain. Iterations alternate
    between two orderings. Node ID order contracts a star centred on its smallest node in one step. A fresh
    pseudo-random order removes a constant fraction of the nodes, so even a path graph takes a logarithmic number
    of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    materialize_edges = make_loop_materializer(edges.sparkSession, "links")
    edges = materialize_edges(_deduplicate_edges(edges))
    label_maps = []
    while edge_count := edges.count():
        label_map = materialize(
            _find_min_neighbours(edges, turn=len(label_maps)), "renaming"
        )
        label_maps.append((label_map, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                label_map.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                max_rows=edge_count,
            ).drop(endpoint)
        edges = materialize_edges(_deduplicate_edges(edges))

    materialize_nodes = make_loop_materializer(edges.sparkSession, "nodes")
    components = (label_maps.pop()[0] if label_maps else edges).toDF(
        "node", "component"
    )
    for label_map, max_nodes in reversed(label_maps):
        resolved = lookup_join(
            label_map,
            components.toDF("name", "component"),
            ["name"],
            "left",
            max_rows=max_nodes,
        )
        components = materialize_nodes(
            resolved.select("node", coalesce("component", "name").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(turn), endpoint) if turn % 2 else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("name"))

    endpoints = edges.select(
        least(sort_key("a"), sort_key("b")).alias("lowest"),
        explode(array("a", "b")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["name"].alias("name"))
