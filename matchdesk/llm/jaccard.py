"""Near-duplicate document detection using an exact, grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Two sets can be similar only if their prefixes share a token. Sets with the same size and prefix form a
**group**, which is indexed and filtered once for all its members. Only group pairs that pass the filter
are expanded to their members and verified.

Thousands of near-duplicates would still produce millions of pairs, so pairs are never fully enumerated.
Each group is assigned to its **anchor**, its most frequent prefix token, and its members are verified
against that anchor's **leader** set. This splits each anchor into two **cells**: the members connected to
the leader, and the rest. The remaining comparisons between and within cells run in tiles of bounded size.
A pair is skipped only if the filter rules it out or it is already connected, so components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.arrays import lengths_to_parent_indices, ranges, sorted_distinct
from matchdesk.llm.blocks import limit_arrow_batch_bytes, materialize_compact
from matchdesk.llm.components import connected_components, local_connected_components
from matchdesk.llm.joins import (
    broadcast_if,
    materialize_for_joins,
    salted_join,
    salted_joins,
    with_key_aggregate,
)
from matchdesk.llm.shingles import build_ordered_sets
from matchdesk.llm.texts import Batches, Columns, map_batches

# Fixed per-set overhead counted against a block's token budget, which caps the number of sets per block.
_SET_WEIGHT = 256

_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 512, 2048


def find_near_duplicate_texts(
    docs: DataFrame, width: int = 5, percent: int = 80, block_tokens: int = 400_000
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest reachable id) and
    ``kept`` (whether this row has that id). Words are split on ASCII whitespace, with A-Z lower-cased.

    A text shorter than ``width`` words is one shingle. A null or blank text has no shingles and never matches,
    nor does a row with a null id. Rows with the same id are deduplicated by keeping the one with the most shingles.
    """
    with limit_arrow_batch_bytes(docs.sparkSession):
        sizes, all_sets = build_ordered_sets(docs, width, percent)
        aggregates = (
            F.first(name).alias(name) for name in ("size", "prefix", "group", "tokens")
        )
        distinct_sets = all_sets.groupBy("identity").agg(
            F.min("doc_id").alias("id"), *aggregates
        )
        sets, few_sets = materialize_for_joins(distinct_sets, "size(tokens)")
        components = connected_components(
            _find_spanning_edges(sets, few_sets, percent, block_tokens)
        )

    components = broadcast_if(few_sets, components.toDF("id", "component"))
    labelled = sets.select("identity", "id").join(components, "id", "left")
    members = salted_join(
        all_sets.select("doc_id", "identity"),
        labelled,
        ["identity"],
        "doc_id",
        small=few_sets,
    )
    return sizes.join(members, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, id, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def _find_spanning_edges(
    sets: DataFrame, few_sets: bool, percent: int, block_tokens: int
) -> DataFrame:
    """Return verified edges ``(a, b)`` that span every component of the distinct sets' similarity graph."""
    postings = materialize_compact(_build_group_postings(sets, percent))
    members = materialize_compact(
        _verify_pairs(
            _pair_with_leaders(sets, few_sets, postings), few_sets, sets, percent
        )
    )
    cells = members.selectExpr(
        "a AS id", "group", "weight", "struct(b AS leader, linked AS settled) AS cell"
    )
    candidates = _find_candidate_cell_pairs(cells, few_sets, postings).selectExpr(
        "*", "left.leader AS a", "right.leader AS b"
    )
    candidates, broadcast_pairs = materialize_for_joins(candidates)
    pairs = materialize_compact(
        _verify_pairs(candidates, broadcast_pairs, sets, percent)
    )
    unresolved_pairs = pairs.filter(
        "NOT (linked AND left.settled AND right.settled)"
    ).select("left", "right")
    tiles = _tiles(unresolved_pairs, cells, sets, few_sets, block_tokens)
    tile_edges = map_batches(
        tiles, partial(_find_tile_edges, percent), "a long, b long"
    )
    return tile_edges.union(members.filter("linked").select("a", "b")).union(
        pairs.filter("linked").select("a", "b")
    )


def _build_group_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per group and prefix token, for tokens in several sets' prefixes; ``listed`` counts those sets.

    ``reach`` is the maximum size of a similar set if this is the first token in common. Comparing it
    with a candidate's size applies the positional filter, which implies the length filter.
    """
    groups = sets.groupBy(
        "group",
        "size",
        F.expr("size(tokens) AS shared"),
        F.expr("slice(tokens, 1, prefix) AS head"),
    )
    max_size_expr = f"(shared - place) * {100 + percent}L div {percent} - size AS reach"
    postings = (
        groups.count()
        .selectExpr(
            "group", "size", "shared", "count", "posexplode(head) AS (place, token)"
        )
        .selectExpr("token", "group", "size", "count", max_size_expr)
    )
    return with_key_aggregate(
        postings, ["token"], "group", "sum(count) AS listed", having="listed > 1"
    ).drop("count")


def _pair_with_leaders(
    sets: DataFrame, few_sets: bool, postings: DataFrame
) -> DataFrame:
    """Pair each set ``a`` that has a candidate with its anchor's leader ``b``, the set with fewest unshared tokens."""
    anchors = postings.groupBy("group").agg(
        F.expr("max(struct(listed, token)).token AS anchor")
    )
    set_stats = sets.selectExpr(
        "id AS a",
        "group",
        f"size(tokens) + {_SET_WEIGHT} AS weight",
        "struct(size - size(tokens) AS own, -tokens[0] AS rarity, id) AS oddness",
    )
    with_anchors = materialize_compact(
        salted_join(set_stats, anchors, ["group"], "a", small=few_sets)
    )
    with_leaders = with_key_aggregate(
        with_anchors, ["anchor"], "a", "min(oddness).id AS b", small=few_sets
    )
    return materialize_compact(with_leaders.drop("anchor", "oddness"))


def _verify_pairs(
    pairs: DataFrame, broadcast_pairs: bool, sets: DataFrame, percent: int
) -> DataFrame:
    """Add ``linked``: whether sets ``a`` and ``b`` meet the similarity threshold. ``b`` may be heavily skewed."""
    left, right = (
        sets.selectExpr(f"id AS {s}", f"size AS size_{s}", f"tokens AS tokens_{s}")
        for s in "ab"
    )
    joined = salted_join(
        broadcast_if(broadcast_pairs, pairs).join(left, "a"), right, ["b"], "a"
    )
    overlap_expr = "bigint(size(array_intersect(tokens_a, tokens_b)))"
    linked_expr = f"a = b OR {overlap_expr} * {100 + percent} >= {percent} * (size_a + size_b) AS linked"
    return joined.select(*pairs.columns, F.expr(linked_expr))


def _find_candidate_cell_pairs(
    cells: DataFrame, few_sets: bool, postings: DataFrame
) -> DataFrame:
    """Return cell pairs whose groups may pass the filter, based on each cell's minimum size and maximum ``reach``."""
    cell_bounds = (
        postings.join(
            broadcast_if(few_sets, cells.select("group", "cell").distinct()), "group"
        )
        .groupBy("token", "cell")
        .agg(F.min("size"), F.max("reach"))
    )
    left, right = (
        cell_bounds.toDF("token", side, f"{side}_size", f"{side}_reach")
        for side in ("left", "right")
    )
    pair_filter = "left < right OR (left = right AND NOT left.settled)"
    positional_filter = "left_size <= right_reach AND right_size <= left_reach"
    return (
        left.join(right, "token")
        .filter(pair_filter)
        .filter(positional_filter)
        .select("left", "right")
        .distinct()
    )


def _tiles(
    pairs: DataFrame,
    cells: DataFrame,
    sets: DataFrame,
    few_sets: bool,
    block_tokens: int,
) -> DataFrame:
    """Split the paired cells into blocks of bounded size and return one row per block pair, with both blocks' sets."""
    paired_cells = pairs.selectExpr("explode(array(left, right)) AS cell").distinct()
    splits = (
        cells.groupBy("cell")
        .agg(F.ceil(F.sum("weight") / block_tokens).alias("parts"))
        .join(paired_cells, "cell")
    )
    splits = materialize_compact(splits)
    members = salted_join(
        cells.select("id", "cell"), splits, ["cell"], "id", small=few_sets
    )
    blocks = materialize_compact(
        broadcast_if(few_sets, members)
        .join(sets, "id")
        .groupBy("cell", F.expr("pmod(xxhash64(id), parts) AS part"))
        .agg(
            F.collect_list(F.struct("id", "size", "prefix", "group", "tokens")).alias(
                "sets"
            )
        ),
        "size(flatten(sets.tokens))",
    )
    for side in ("left", "right"):
        pairs = pairs.join(broadcast_if(few_sets, splits.toDF(side, "parts")), side)
        pairs = pairs.withColumn(
            f"{side}_part", F.expr("explode(sequence(0, parts - 1))")
        ).drop("parts")
    unique_pairs = pairs.filter("left < right OR left_part <= right_part")
    tiles = materialize_compact(unique_pairs.selectExpr("*", "xxhash64(*) AS tile"))
    lookups = [
        (blocks.toDF(side, f"{side}_part", f"{side}_sets"), [side, f"{side}_part"])
        for side in ("left", "right")
    ]
    return salted_joins(tiles, lookups, "tile").select("left_sets", "right_sets")


class _Block(NamedTuple):
    """The sets on one side of a tile. ``delegates`` holds one representative per group; ``groups`` indexes into it."""

    ids: np.ndarray
    sizes: np.ndarray
    prefixes: np.ndarray
    shared: np.ndarray
    starts: np.ndarray
    tokens: np.ndarray
    delegates: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> _Block:
        tokens = sets.field("tokens")
        groups = sets.field("group").dictionary_encode().indices.to_numpy()
        columns = [
            *map(sets.field, ("id", "size", "prefix")),
            tokens.value_lengths(),
            tokens.offsets,
            tokens.values,
        ]
        return cls(
            *(column.to_numpy() for column in columns),
            np.unique(groups, return_index=True)[1],
            groups,
        )

    def heads(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``lengths`` tokens of the given sets, concatenated, and the token count per set."""
        return self.tokens[ranges(self.starts[rows], lengths[rows])], lengths[rows]


def _find_tile_edges(percent: int, batches: Batches) -> Iterator[Columns]:
    """Yield edges that span the connected components of each tile's similar pairs."""
    for batch in batches:
        for left_sets, right_sets in zip(batch["left_sets"], batch["right_sets"]):
            ids, roots = _find_tile_components(
                left_sets.values, right_sets.values, percent
            )
            if (ids != roots).any():
                yield {"a": ids[ids != roots], "b": roots[ids != roots]}


def _find_tile_components(
    left_sets: pa.StructArray, right_sets: pa.StructArray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's ids and each one's smallest reachable id. Merges in chunks, since every pair may be similar."""
    right = _Block.of(right_sets)
    ids = np.union1d(left_sets.field("id").to_numpy(), right.ids)
    roots = np.arange(len(ids))
    right_nodes = np.searchsorted(ids, right.ids)
    for start in range(0, len(left_sets), _ROWS_AT_ONCE):
        left = _Block.of(left_sets.slice(start, _ROWS_AT_ONCE))
        rows, columns = _find_similar_pairs(left, right, percent)
        left_roots = roots[np.searchsorted(ids, left.ids)]
        right_roots = roots[right_nodes]
        roots = local_connected_components(
            len(ids), left_roots[rows], right_roots[columns]
        )[roots]
    return ids, ids[roots]


def _find_similar_pairs(
    left: _Block, right: _Block, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter group pairs, expand the remaining candidates to their members, and verify the member pairs."""

    def meets_threshold(
        overlap: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return overlap * np.int64(100 + percent) >= percent * np.add.outer(
            left.sizes[rows], right.sizes[columns]
        )

    rows, columns = left.delegates, right.delegates
    is_candidate = meets_threshold(
        np.minimum.outer(left.shared[rows], right.shared[columns]), rows, columns
    )
    is_candidate &= (
        _count_overlaps(
            left.heads(rows, left.prefixes), right.heads(columns, right.prefixes)
        )
        > 0
    )
    rows, columns = np.flatnonzero(is_candidate.any(1)[left.groups]), np.flatnonzero(
        is_candidate.any(0)[right.groups]
    )
    overlaps = _count_overlaps(
        left.heads(rows, left.shared), right.heads(columns, right.shared)
    )
    matches = np.nonzero(meets_threshold(overlaps, rows, columns))
    return rows[matches[0]], columns[matches[1]]


def _count_overlaps(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Count the tokens common to each left and right token list by multiplying their incidence matrices."""
    common_tokens = np.intersect1d(
        *(sorted_distinct(tokens) for tokens, _ in sides), assume_unique=True
    )
    overlaps = np.zeros([len(lengths) for _, lengths in sides], np.int64)
    for left, right in zip(
        *(
            _iter_incidence_matrices(tokens, lengths, common_tokens)
            for tokens, lengths in sides
        )
    ):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _iter_incidence_matrices(
    tokens: np.ndarray, lengths: np.ndarray, common_tokens: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the 0/1 incidence matrix of token lists by ``common_tokens``, in column chunks of bounded size."""
    rows = lengths_to_parent_indices(lengths)
    columns = np.searchsorted(common_tokens, tokens)
    for start in range(0, len(common_tokens), _COLUMNS_AT_ONCE):
        matrix = np.zeros(
            (len(lengths), min(_COLUMNS_AT_ONCE, len(common_tokens) - start)),
            np.float32,
        )
        chunk_indices = np.flatnonzero(
            (columns >= start) & (columns < start + matrix.shape[1])
        )
        matches = chunk_indices[
            common_tokens[columns[chunk_indices]] == tokens[chunk_indices]
        ]
        matrix[rows[matches], columns[matches] - start] = 1
        yield matrix
