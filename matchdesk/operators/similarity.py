"""k-nearest-neighbour search over agents' destination experience, without an all-pairs comparison.

Each agent is represented as a unit vector of confirmed bookings per destination and assigned to the
Voronoi cell of the nearest of a few pivot agents. Each agent's own shard of that cell is searched first.
Another shard is probed only if the bound from the hyperplane between the two pivots allows a neighbour
whose similarity exceeds the current k-th best by more than the tolerance. Every similarity is therefore
within the tolerance of the exact value at its rank, and a tolerance of 0 gives the exact result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.operators.relational import cogroup
from matchdesk.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_lookup,
)

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHARD_KEY = ["cell", "shard"]
_MAX_PIVOTS = 20_000
_VISITORS_PER_TASK = 5000
_BATCH_ROWS = _BATCH_COLUMNS = 256


def find_nearest_agents(
    experience: DataFrame, k: int, tolerance: float, cell_size: int = 500
) -> DataFrame:
    """Find each agent's ``k`` nearest neighbours by cosine in ``experience``: agent_id, destination, confirmed > 0."""
    vectors, agent_count = materialize_with_count(
        experience.groupBy("agent_id").agg(
            F.expr("collect_list(struct(destination, confirmed)) AS vector"),
            F.expr("sqrt(sum(double(confirmed) * confirmed)) AS length"),
        )
    )
    pivot_count = min(_MAX_PIVOTS, max(1, math.ceil(agent_count / cell_size)))
    pivot_vectors = (
        vectors.orderBy(F.xxhash64("agent_id"), "agent_id").limit(pivot_count).toArrow()
    )
    sc = vectors.sparkSession.sparkContext
    pivots = sc.broadcast(pivot_vectors)
    num_partitions = max(
        min(pivot_count, sc.defaultParallelism),
        math.ceil(agent_count / _VISITORS_PER_TASK),
    )

    assigned = materialize(_assign_cells(vectors, pivots))
    # Split oversized cells, such as those with many identical vectors, into shards of bounded size.
    shards = materialize_lookup(
        assigned.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {4 * cell_size}) AS shards")
        )
    )
    sharded = assigned.join(shards, "cell").selectExpr(
        *assigned.columns, "pmod(hash(agent_id), shards) AS shard"
    )
    local_neighbours = materialize(
        _find_neighbours_in_groups(sharded, sharded, _SHARD_KEY, k, num_partitions)
    )

    thresholds = local_neighbours.groupBy("agent_id").agg(
        F.expr(f"if(count(*) = {k}, min(similarity) + {tolerance}D, -1) AS bar")
    )
    queries = (
        sharded.join(thresholds, "agent_id", "left")
        .fillna(-1, ["bar"])
        .filter("bar < 1")
    )
    probes = materialize(_route_to_candidate_shards(queries, shards, pivots))
    # Salt the probes of hot shards, and replicate each shard's vectors once per salt.
    salt_counts = probes.groupBy(_SHARD_KEY).agg(
        F.expr(f"ceil(count(*) / {_VISITORS_PER_TASK}) AS turns")
    )
    salted_probes = probes.join(salt_counts, _SHARD_KEY).selectExpr(
        "*", "pmod(xxhash64(agent_id), turns) AS turn"
    )
    replicated = sharded.join(salt_counts, _SHARD_KEY).selectExpr(
        "*", "explode(sequence(0, turns - 1)) AS turn"
    )
    remote_neighbours = _find_neighbours_in_groups(
        salted_probes, replicated, [*_SHARD_KEY, "turn"], k, num_partitions
    )

    window = Window.partitionBy("agent_id").orderBy(
        F.desc("similarity"), "neighbour_id"
    )
    ranked = (
        local_neighbours.unionByName(remote_neighbours)
        .withColumn("place", F.row_number().over(window))
        .filter(f"place <= {k}")
    )
    return ranked.selectExpr(
        "agent_id", "bigint(place) AS neighbour_rank", "neighbour_id", "similarity"
    )


def _assign_cells(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield batch.append_column(
                "cell",
                pa.array(
                    _pairwise_cosine_similarity(batch, pivots.value).argmax(axis=1)
                ),
            )

    return vectors.mapInArrow(
        assign_nearest_pivot, f"{vectors.schema.toDDL()}, cell bigint"
    )


def _route_to_candidate_shards(
    queries: DataFrame, shards: DataFrame, pivots: Broadcast
) -> DataFrame:
    """Replicate each query to every other shard that could contain a neighbour above its threshold (``bar``)."""

    def find_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            query_idx, cell_idx = np.nonzero(
                _cosine_upper_bounds(batch, pivots.value)
                > batch["bar"].to_numpy()[:, None]
            )
            yield batch.take(query_idx).append_column("visited", pa.array(cell_idx))

    return (
        queries.mapInArrow(
            find_candidate_cells, f"{queries.schema.toDDL()}, visited bigint"
        )
        .join(shards.withColumnRenamed("cell", "visited"), "visited")
        .selectExpr("*", "explode(sequence(0, shards - 1)) AS visited_shard")
        .filter("visited != cell OR visited_shard != shard")
        .selectExpr(
            "agent_id", "vector", "length", "visited AS cell", "visited_shard AS shard"
        )
    )


def _find_neighbours_in_groups(
    queries: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    k: int,
    num_partitions: int,
) -> DataFrame:
    """Return the ``k`` most similar candidates in the same group for each query agent."""

    def search_group(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids = left["agent_id"].to_numpy()
        candidate_ids = right["agent_id"].to_numpy()
        similarity = np.where(
            query_ids[:, None] == candidate_ids,
            -1.0,
            _pairwise_cosine_similarity(left, right),
        )
        top_k_idx = np.argsort(-similarity, axis=1)[:, :k]
        row_idx = np.repeat(np.arange(len(query_ids)), top_k_idx.shape[1])
        col_idx = top_k_idx.ravel()
        neighbours = pa.table(
            {
                "agent_id": query_ids[row_idx],
                "neighbour_id": candidate_ids[col_idx],
                "similarity": similarity[row_idx, col_idx],
            }
        )
        return neighbours.filter(pc.field("similarity") >= 0)

    schema = "agent_id bigint, neighbour_id bigint, similarity double"
    return cogroup(queries, candidates, keys, num_partitions).applyInArrow(
        search_group, schema
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _BATCH_ROWS)
    )


def _pairwise_cosine_similarity(
    left: pa.Table | pa.RecordBatch, right: pa.Table
) -> np.ndarray:
    """Compute the left-by-right cosine similarity matrix, accumulating over chunks of destinations."""
    destinations = pc.unique(
        pc.struct_field(pc.list_flatten(left["vector"]), "destination")
    )
    cosines = np.zeros((left.num_rows, right.num_rows))
    for start in range(0, len(destinations), _BATCH_COLUMNS):
        chunk = destinations.slice(start, _BATCH_COLUMNS)
        cosines += (
            _to_normalized_dense(left, chunk) @ _to_normalized_dense(right, chunk).T
        )
    return np.minimum(cosines, 1.0)


def _to_normalized_dense(
    rows: pa.Table | pa.RecordBatch, destinations: pa.Array
) -> np.ndarray:
    entries = pc.list_flatten(rows["vector"])
    row_idx = np.repeat(
        np.arange(rows.num_rows), pc.list_value_length(rows["vector"]).to_numpy()
    )
    col_idx = (
        pc.index_in(pc.struct_field(entries, "destination"), destinations)
        .fill_null(len(destinations))
        .to_numpy()
    )
    dense = np.zeros((rows.num_rows, len(destinations) + 1))
    dense[row_idx, col_idx] = pc.struct_field(entries, "confirmed").to_numpy()
    return dense[:, :-1] / rows["length"].to_numpy()[:, None]


def _cosine_upper_bounds(rows: pa.RecordBatch, pivots: pa.Table) -> np.ndarray:
    """Compute an upper bound on each row's cosine similarity to any vector in each pivot's cell."""
    assigned_cells = rows["cell"].to_numpy()
    pivot_similarity = _pairwise_cosine_similarity(rows, pivots)
    similarity_gap = (
        pivot_similarity[np.arange(len(assigned_cells)), assigned_cells][:, None]
        - pivot_similarity
    )
    pivot_distance = np.sqrt(
        2 - 2 * _pairwise_cosine_similarity(pivots.take(assigned_cells), pivots)
    )
    hyperplane_distance = np.clip(
        similarity_gap / np.maximum(pivot_distance, 1e-6), 0, 1
    )
    return np.sqrt(1 - hyperplane_distance**2)
