"""Rank a large set of agents using score arrays, without sorting one row per profile-agent pair.

Each agent gets an index (``seat``) in tie-break order, which is the same for every profile, so a
ranking is a stable sort of the indices by score. A tile pairs a page of profiles with a block of
consecutive agents, both bounded in size. Each tile is ranked locally, and a profile's blocks are
then merged using their run-length encoded scores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchdesk.config import COMPONENT_SCORES, DIMENSIONS, PROFILE_COLUMNS, Weights
from matchdesk.operators.relational import number_rows, union_all
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import ranking_order

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SEATS = 65_536
PROFILES_PER_PAGE = 256

_LOOKUP_COMPONENTS = [dimension.component for dimension in DIMENSIONS]
_UINT16_MAX = 2**16 - 1


def with_seats(book: Scorebook) -> Scorebook:
    """Add a zero-based ``seat`` index to the scorecards, in tie-break order."""
    numbered = number_rows(book.cards, ranking_order()[1:], "seat")
    return replace(book, cards=numbered.withColumn("seat", F.expr("int(seat - 1)")))


class Block:
    """The agent scorecards of one tile, sorted by ``seat``. Null scores are represented as NaN."""

    def __init__(self, cards: pa.Table, weights: Mapping[str, float]):
        cards = cards.sort_by("seat")
        score_maps = {
            component: cards[f"{component}_scores"].combine_chunks()
            for component in _LOOKUP_COMPONENTS
        }

        @lru_cache(64)
        def look_up_scores(component: str, value_hash: int) -> np.ndarray:
            maps = score_maps[component]
            matches = np.flatnonzero(maps.keys.to_numpy() == value_hash)
            scores = np.full(len(maps), weights["default_score"], float)
            scores[np.searchsorted(maps.offsets.to_numpy(), matches, "right") - 1] = (
                maps.items.to_numpy()[matches]
            )
            return scores

        self.seats = cards["seat"].to_numpy()
        self.agent_ids = cards["agent_id"].to_numpy()
        self._baselines = cards["baseline_quality_score"].to_numpy()
        self._look_up = look_up_scores
        self._weights = weights

    def sub_scores(self, profile: Mapping, component: str) -> np.ndarray:
        """Return each agent's unrounded score for one component."""
        return (
            self._look_up(component, profile[f"{component}_hash"])
            if component in _LOOKUP_COMPONENTS
            else self._baselines
        )

    def final_scores(self, profile: Mapping) -> np.ndarray:
        """Return each agent's final score in hundredths, matching :func:`matchdesk.operators.scoring.final_score`."""
        return round_to_hundredths(
            sum(
                float(self._weights[c]) * self.sub_scores(profile, c)
                for c in COMPONENT_SCORES
            )
        )


@dataclass(frozen=True)
class Tiling:
    """A scorebook indexed by ``seat``, and distinct ``profiles`` with a zero-based ``profile_id`` in sort order."""

    book: Scorebook
    profiles: DataFrame
    profile_count: int
    weights: Weights

    @staticmethod
    def of(book: Scorebook, profiles: DataFrame, weights: Weights) -> Tiling:
        numbered = number_rows(profiles, PROFILE_COLUMNS, "profile_id").withColumn(
            "profile_id", F.expr("profile_id - 1")
        )
        return Tiling(book, numbered, numbered.count(), weights)

    @property
    def blocks(self) -> int:
        return max(1, math.ceil(self.book.size / BLOCK_SEATS))

    def map(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, Block], Iterator[pa.RecordBatch]],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each tile in a separate task. ``rows`` must have one row per profile and ``block``."""
        num_blocks = self.blocks
        weights = asdict(self.weights)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_pages = max(
            math.ceil(self.profile_count / PROFILES_PER_PAGE),
            math.ceil(parallelism / num_blocks),
        )
        tiled_profiles = rows.selectExpr(
            "*",
            *(
                f"xxhash64({dimension.name}) AS {dimension.component}_hash"
                for dimension in DIMENSIONS
            ),
            f"int(profile_id * {num_pages} div {max(1, self.profile_count)} * {num_blocks} + block) AS tile",
        )
        block_expr = f"int(seat * {num_blocks}L div {max(1, self.book.size)})"
        card_columns = [
            "seat",
            "agent_id",
            "baseline_quality_score",
            *(f"{component}_scores" for component in _LOOKUP_COMPONENTS),
        ]
        tiled_cards = self.book.cards.selectExpr(
            *card_columns,
            f"explode(sequence({block_expr}, {num_pages * num_blocks - 1}, {num_blocks})) AS tile",
        )

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if tile_batches := list(batches):
                tile = pa.Table.from_batches(tile_batches)
                page = tile.filter(tile["seat"].is_null())
                cards = tile.select(card_columns).filter(tile["seat"].is_valid())
                if len(page) and len(cards):
                    yield from func(page.sort_by("profile_id"), Block(cards, weights))

        return (
            union_all([tiled_profiles, tiled_cards])
            .repartitionById(num_pages * num_blocks, "tile")
            .mapInArrow(process_tile, schema)
        )

    def runs(self, list_seats: bool) -> DataFrame:
        """Return the distinct ``scores`` (descending) and their ``counts`` per ``profile_id`` and ``block``.

        Arrays are packed as binary. With ``list_seats``, ``seats`` holds the block's agent indices in rank order.
        """
        rows = self.profiles.selectExpr(
            "*", f"explode(sequence(0, {self.blocks - 1})) AS block"
        )
        schema = (
            "profile_id long, block long, scores binary, counts binary, seats binary"
        )
        return self.map(rows, partial(_rank_block, list_seats), schema)

    def map_rankings(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each profile's score runs and agent indices, shuffling them only to merge multiple blocks."""
        if self.blocks > 1:
            return (
                self.runs(list_seats=True)
                .groupBy("profile_id")
                .applyInArrow(func, schema)
            )

        def rank_and_apply(page: pa.Table, block: Block) -> Iterator[pa.RecordBatch]:
            for runs in _rank_block(True, page, block):
                yield from func(pa.Table.from_batches([runs])).to_batches()

        return self.map(
            self.profiles.selectExpr("*", "0 AS block"), rank_and_apply, schema
        )


def _rank_block(
    list_seats: bool, page: pa.Table, block: Block
) -> Iterator[pa.RecordBatch]:
    for profile in page.to_pylist():
        order, scores, counts = sort_and_run_length_encode(block.final_scores(profile))
        arrays = {
            "scores": scores,
            "counts": counts,
            "seats": block.seats[order if list_seats else order[:0]],
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        yield pa.record_batch(
            {
                "profile_id": [profile["profile_id"]],
                "block": [profile["block"]],
                **packed,
            }
        )


def merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the global rank offset and length of each run, given all of one profile's runs in block order."""
    order = _argsort_descending(unpack_arrays(runs["scores"], np.float64))
    counts = unpack_arrays(runs["counts"], np.int32)
    offsets = np.empty_like(counts)
    offsets[order] = np.cumsum(counts[order]) - counts[order]
    return offsets, counts


def expand_run_positions(ahead: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand run offsets (``ahead``) and lengths (``counts``) into each agent's zero-based global rank."""
    return np.arange(counts.sum()) + np.repeat(
        ahead - (np.cumsum(counts) - counts), counts
    )


def unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column of packed arrays into one concatenated array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def sort_and_run_length_encode(
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``scores`` descending, the distinct scores in that order, and their counts."""
    order = _argsort_descending(scores)
    sorted_scores = np.fmax(scores[order], -np.inf)
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_scores[1:] != sorted_scores[:-1], [True]])
    )
    return order, scores[order[bounds[:-1]]], np.diff(bounds).astype(np.int32)


def round_to_hundredths(scores: np.ndarray) -> np.ndarray:
    """Convert scores to whole hundredths, rounding like :func:`matchdesk.functions.arithmetic.round_score`."""
    return np.floor(scores * 100 + 0.5 + 1e-9)


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Return a stable descending argsort of integer-valued scores, with NaN last.

    Uses 16-bit keys when the range allows, because NumPy sorts them in linear time.
    """
    sort_keys = np.fmax.reduce(scores) - scores
    if np.fmax.reduce(sort_keys) < _UINT16_MAX:
        sort_keys = np.fmin(sort_keys, _UINT16_MAX).astype(np.uint16)
    return np.argsort(sort_keys, kind="stable")
