"""Compute every agent's rank and scores for every profile without sorting or shuffling the output rows.

A first pass over the tiles counts agents per score. Those counts give each tile its rank offsets, the
number of agents ranked ahead of each of its scores, and a second pass produces the final rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructType

from matchdesk.config import COMPONENT_SCORES, SCORE_COLUMNS, Weights
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.tiles import (
    Block,
    Tiling,
    round_to_hundredths,
    merge_runs,
    expand_run_positions,
    sort_and_run_length_encode,
    with_seats,
)
from matchdesk.schemas import ID, struct
from matchdesk.sources.scratch import run_in_parallel, materialize, materialize_lookup

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An agent's rows for this many adjacent profiles are emitted together. Most of their column values repeat, so
# Parquet encodes them compactly, while a single-profile lookup can still skip nearly all of the table.
_INTERLEAVED_PROFILES = 32
_BATCH_AGENTS = 1024


def compute_full_rankings(
    scorebook: Scorebook, profiles: DataFrame, weights: Weights
) -> DataFrame:
    """Return every agent's ``agent_rank``, ``agent_id`` and rounded scores for each row of distinct ``profiles``."""
    indexed_scorebook, profiles = run_in_parallel(
        profiles.sparkSession,
        partial(with_seats, scorebook),
        partial(materialize, profiles),
    )
    tiling = Tiling.of(indexed_scorebook, profiles, weights)
    runs = tiling.runs(list_seats=False).groupBy("profile_id")
    rank_offsets = runs.applyInArrow(
        _compute_rank_offsets, "profile_id long, block long, ahead binary"
    )
    ranking_schema = struct(
        agent_rank=LongType(), agent_id=ID, **dict.fromkeys(SCORE_COLUMNS, DoubleType())
    )
    profile_offsets = rank_offsets.join(
        materialize_lookup(tiling.profiles), "profile_id"
    )
    return tiling.map(
        profile_offsets,
        partial(_iter_ranked_batches, profiles.columns),
        StructType([*profiles.schema, *ranking_schema]),
    )


def _compute_rank_offsets(runs: pa.Table) -> pa.Table:
    runs = runs.sort_by("block")
    block_ends = np.cumsum(
        [len(np.frombuffer(counts, np.int32)) for counts in runs["counts"].to_pylist()]
    )
    rank_offsets = [
        chunk.tobytes() for chunk in np.split(merge_runs(runs)[0], block_ends[:-1])
    ]
    return pa.table(
        {
            "profile_id": runs["profile_id"],
            "block": runs["block"],
            "ahead": rank_offsets,
        }
    )


def _iter_ranked_batches(
    carried: Sequence[str], page: pa.Table, block: Block
) -> Iterator[pa.RecordBatch]:
    for profile_batch in page.combine_chunks().to_batches(_INTERLEAVED_PROFILES):
        profiles = profile_batch.to_pylist()
        final_scores = [block.final_scores(profile) for profile in profiles]
        sub_scores = {
            column: [block.sub_scores(p, name) for p in profiles]
            for name, column in COMPONENT_SCORES.items()
        }
        ranks = np.empty((len(profiles), len(block.seats)), np.int64)
        for profile, scores, profile_ranks in zip(profiles, final_scores, ranks):
            order, _, counts = sort_and_run_length_encode(scores)
            profile_ranks[order] = (
                expand_run_positions(np.frombuffer(profile["ahead"], np.int32), counts)
                + 1
            )
        repeated_profiles = profile_batch.select(carried).take(
            np.tile(np.arange(len(profiles)), _BATCH_AGENTS)
        )
        for start in range(0, len(block.seats), _BATCH_AGENTS):
            agent_slice = slice(start, start + _BATCH_AGENTS)
            rounded = {
                column: round_to_hundredths(_interleave_by_agent(scores, agent_slice))
                for column, scores in sub_scores.items()
            }
            rounded["final_score"] = _interleave_by_agent(final_scores, agent_slice)
            agent_ids = np.repeat(block.agent_ids[agent_slice], len(profiles))
            yield pa.record_batch(
                {
                    **{
                        column: repeated_profiles[column][: len(agent_ids)]
                        for column in carried
                    },
                    "agent_rank": _interleave_by_agent(ranks, agent_slice),
                    "agent_id": agent_ids,
                    **{
                        column: pa.array(values / 100, from_pandas=True)
                        for column, values in rounded.items()
                    },
                }
            )


def _interleave_by_agent(
    values_by_profile: Sequence[np.ndarray], agent_slice: slice
) -> np.ndarray:
    return np.stack(
        [values[agent_slice] for values in values_by_profile], axis=1
    ).ravel()
