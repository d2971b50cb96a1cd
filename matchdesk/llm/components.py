"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.blocks import materialize_compact, materialize_compact_with_metrics
from matchdesk.llm.joins import is_small, salted_join, with_key_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, where ``component`` is the smallest reachable node.

    The smallest node of each component is omitted from the result.

    Each iteration reconnects nodes to a smaller neighbour, without increasing the edge count, until every
    component is a star. The iteration count is logarithmic in component size, and high-degree nodes are salted.
    """
    edges = _materialize_without_stats(_canonicalize_edges(input_edges))
    while True:
        min_neighbours, metrics = materialize_compact_with_metrics(
            _find_min_neighbours(edges),
            nodes="count(*)",
            unsettled="count_if(neighbours > 1)",
        )
        if not metrics["unsettled"]:
            return edges.toDF("node", "component")
        small = is_small(input_edges.sparkSession, metrics["nodes"])
        new_edges = _large_star(edges, min_neighbours, small)
        edges = _materialize_without_stats(
            _small_star(new_edges if small else materialize_compact(new_edges), small)
        )


def _materialize_without_stats(edges: DataFrame) -> DataFrame:
    """Materialise ``edges`` as a new DataFrame, discarding the source plan's size estimate.

    A checkpoint preserves that estimate, and a join multiplies the estimates of its inputs. The number of
    digits would quadruple with every iteration, until query planning took far longer than execution.
    """
    spark = edges.sparkSession
    jdf = materialize_compact(edges)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour. In a star, the degree is 1."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("lowest"), F.count("*").alias("neighbours")
    )
    return nodes.filter("lowest IS NOT NULL")


def _large_star(edges: DataFrame, min_neighbours: DataFrame, small: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = salted_join(
        edges,
        min_neighbours.selectExpr("node AS low", "lowest"),
        ["low"],
        "high",
        "left",
        small,
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = with_key_aggregate(
        edges, ["high"], "low", "min(low) AS lowest", small=small
    )
    return _canonicalize_edges(
        joined.selectExpr("if(low = lowest, high, low) AS a", "lowest AS b")
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable node over the edges ``left``-``right``, computed within one task."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
