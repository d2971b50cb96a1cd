"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantises several
Gaussian projections into intervals, and vectors that match on all of them share a bucket. Buckets are
compared in tiles of bounded size, which return counts and a spanning forest instead of every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.arrays import hash_rows
from matchdesk.llm.components import connected_components, local_connected_components
from matchdesk.llm.joins import salted_join, with_key_aggregate
from matchdesk.llm.texts import Batches, Columns, map_batches
from matchdesk.sources.scratch import materialize, materialize_with_count

# Vectors and directions are scaled by these factors and rounded to integers. Projections are then exact
# in double precision, so bucket assignment is deterministic across machines.
_VECTOR_SCALE, _DIRECTION_SCALE = 1 << 20, 1 << 10

_HASH_BATCH_SIZE = 512


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each quantising ``projections`` projections into intervals of ``width``."""

    width: float
    projections: int
    tables: int
    _planes: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def tuned(cls, n_vectors: int, threshold: float, recall: float) -> PStableLSH:
        """Choose parameters that find a pair at the cosine ``threshold`` with probability ``recall``, at any scale.

        Uses enough projections that a vector collides with an unrelated one in only a few of its buckets.
        """
        near_dist = max(math.sqrt(2 - 2 * threshold), 1e-3)
        far_dist = math.sqrt(2)
        width = 4 * near_dist
        projections = math.ceil(
            math.log(16 * max(n_vectors, 1))
            / -math.log(_collision_probability(width / far_dist))
        )
        log_miss_prob = math.log1p(
            -(_collision_probability(width / near_dist) ** projections)
        )
        return cls(width, projections, math.ceil(math.log1p(-recall) / log_miss_prob))

    def buckets(self, unit_vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return the bucket of each unit vector (columns) in each of the first ``n_tables`` tables (rows)."""
        dim = unit_vectors.shape[1]
        width = round(self.width * _VECTOR_SCALE * _DIRECTION_SCALE)
        if dim not in self._planes:
            rng = np.random.default_rng(dim)
            n_directions = self.tables * self.projections
            directions = np.rint(
                rng.standard_normal((n_directions, dim)) * _DIRECTION_SCALE
            )
            self._planes[dim] = directions, rng.integers(width, size=(n_directions, 1))
        directions, offsets = (
            array[: n_tables * self.projections] for array in self._planes[dim]
        )
        intervals = np.floor(
            (directions @ np.rint(unit_vectors.T * _VECTOR_SCALE) + offsets) / width
        ).astype(np.int64)
        by_projection = (
            intervals.view(np.uint64)
            .reshape(n_tables, self.projections, len(unit_vectors))
            .swapaxes(0, 1)
        )
        return hash_rows(by_projection)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share an interval, given the ``ratio`` of its width to their distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = 1024,
) -> DataFrame:
    """Cluster vectors by linking LSH candidates whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``
    (whether this row has that id). ``recall`` applies at the threshold; closer pairs are missed far less often.
    Buckets larger than ``block_vectors`` are split into blocks, and every pair of blocks is compared.

    An ``embedding`` never matches if it is null or zero, has null or non-finite elements, or has a null id.
    Vectors of different dimensions never match, and identical valid vectors always do. Rows with the same
    id are deduplicated by keeping the greatest vector.
    """
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    fingerprint = f"if({is_valid}, struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b), NULL) AS fingerprint"
    deduplicated = embeddings.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    rows = materialize(deduplicated.selectExpr("*", fingerprint))
    vectors, n_vectors = materialize_with_count(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    hashing = PStableLSH.tuned(n_vectors, threshold, recall)
    tiles = _tiles(vectors, hashing, block_vectors)
    edges = materialize(
        map_batches(
            tiles,
            partial(_find_tile_edges, hashing, threshold),
            "a long, b long, links long",
        )
    )

    counts = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(edges).toDF("id", "component")
    summary = (
        vectors.select("fingerprint", "id", "copies")
        .join(counts, "id", "left")
        .join(components, "id", "left")
    )
    return salted_join(
        rows.select("vec_id", "fingerprint"), summary, ["fingerprint"], "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, id, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _tiles(vectors: DataFrame, hashing: PStableLSH, block_vectors: int) -> DataFrame:
    """Return one row per pair of blocks in a bucket, with their vectors. Singleton buckets shuffle only an id."""

    def hash_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                for start in range(0, len(dim_batch), _HASH_BATCH_SIZE):
                    chunk = dim_batch.slice(start, _HASH_BATCH_SIZE)
                    buckets = hashing.buckets(
                        _l2_normalize(_to_matrix(chunk["embedding"])), hashing.tables
                    )
                    yield {
                        "id": np.tile(chunk["id"], hashing.tables),
                        "table": np.repeat(np.arange(hashing.tables), len(chunk)),
                        "size": np.full(buckets.size, dim),
                        "bucket": buckets.ravel().view(np.int64),
                    }

    keys = ["table", "size", "bucket"]
    hashed = map_batches(
        vectors.select("id", "embedding"),
        hash_vectors,
        "id long, table int, size int, bucket long",
    )
    collisions = with_key_aggregate(
        materialize(hashed), keys, "id", "count(*) AS crowd", having="crowd > 1"
    )
    block_count_expr = f"ceil(crowd / {block_vectors}) AS blocks"
    block_assignments = collisions.selectExpr(
        *keys, "id", block_count_expr, "pmod(xxhash64(id), blocks) AS block"
    )
    members = block_assignments.join(vectors, "id").selectExpr(
        *keys,
        "explode(sequence(0, blocks - 1)) AS other",
        "block",
        "id",
        "copies",
        "embedding",
    )
    by_tile = members.groupBy(
        *keys,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    member_expr = "struct(id, copies, block = least(block, other) AS is_low, embedding)"
    tiles = by_tile.agg(F.expr(f"sort_array(collect_list({member_expr})) AS members"))
    return tiles.selectExpr("table", "low = high AS within", "members")


def _find_tile_edges(
    hashing: PStableLSH, threshold: float, batches: Batches
) -> Iterator[Columns]:
    """Yield each tile's spanning edges ``(a, b)``, with the number of rows newly matched by each vector ``a``."""
    for batch in batches:
        members, results = batch["members"].flatten(), []
        ids, copies, is_low = (
            np.asarray(members.field(name)) for name in ("id", "copies", "is_low")
        )
        values = members.field("embedding").values.to_numpy()
        offsets = members.field("embedding").offsets.to_numpy()
        bounds = batch["members"].offsets.to_numpy()
        for table, same_block, (start, stop) in zip(
            batch["table"].tolist(), batch["within"].tolist(), pairwise(bounds)
        ):
            matrix = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            left, right = _find_similar_pairs(
                matrix, is_low[start:stop], same_block, threshold
            )
            if not len(left):
                continue
            # Deduplicate across tables: count a pair only in the first table where it collides.
            for earlier_buckets in hashing.buckets(_l2_normalize(matrix), table):
                is_new = earlier_buckets[left] != earlier_buckets[right]
                left, right = left[is_new], right[is_new]
                if not len(left):
                    break
            else:
                results.append(
                    _summarise_components(
                        ids[start:stop], copies[start:stop], left, right
                    )
                )
        if results:
            yield dict(zip(("a", "b", "links"), np.concatenate(results, axis=1)))


def _find_similar_pairs(
    matrix: np.ndarray, is_low: np.ndarray, same_block: bool, threshold: float
) -> tuple[np.ndarray, ...]:
    low_indices = np.flatnonzero(is_low)
    high_indices = low_indices if same_block else np.flatnonzero(~is_low)
    unit_vectors = _l2_normalize(matrix)
    left, right = np.nonzero(
        unit_vectors[low_indices] @ unit_vectors[high_indices].T >= threshold
    )
    left = low_indices[left]
    right = high_indices[right]
    return (left[left < right], right[left < right]) if same_block else (left, right)


def _summarise_components(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the ids, component root ids and link counts of the matched vectors, stacked as three rows."""
    counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    return np.stack(
        [
            ids,
            ids[local_connected_components(len(ids), left, right)],
            counts.astype(np.int64),
        ]
    )[:, counts > 0]


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length in double precision. Scaling first prevents overflow on extreme values."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))
