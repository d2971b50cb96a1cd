"""Tiled cross joins of all agents with all profiles or dimension values.

The result is a Cartesian product regardless of the query plan. It is computed tile by tile: both sides
are hash-partitioned, each pair of partitions is one task, and nothing is broadcast. Jobs that need
only the top agents use :mod:`matchdesk.operators.search` instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import DEFAULT_WEIGHTS, Weights
from matchdesk.operators.relational import number_within_partitions
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import ranking_order
from matchdesk.sources.scratch import materialize_with_count

TILE_AGENTS = 25_000
TILE_ROWS = 112


def with_every_agent(
    rows: DataFrame, agents: DataFrame, agent_count: int, tile_agents: int = TILE_AGENTS
) -> DataFrame:
    """Cross join ``rows`` with ``agents``, adding a ``row_id`` that identifies the source row in ``rows``.

    Tiles with more agents than the default get proportionally fewer rows.
    """
    rows, row_count = materialize_with_count(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    num_blocks = max(1, math.ceil(agent_count / tile_agents))
    tile_rows = max(1, TILE_ROWS * TILE_AGENTS // max(tile_agents, TILE_AGENTS))
    num_pages = max(1, math.ceil(row_count / tile_rows))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if num_pages > parallelism:
        # Tiles have similar run times, so a small final wave of tasks would leave most cores idle.
        num_pages = math.ceil(num_pages / parallelism) * parallelism
    page_sql = f"int(pmod(hash(row_id), {num_pages}))"
    block_sql = f"int(pmod(hash(agent_id), {num_blocks}))"
    last_tile = num_pages * num_blocks - 1
    left = rows.selectExpr(
        "*",
        f"explode(sequence({page_sql} * {num_blocks}, ({page_sql} + 1) * {num_blocks} - 1)) AS tile",
    )
    right = agents.selectExpr(
        "*", f"explode(sequence({block_sql}, {last_tile}, {num_blocks})) AS tile"
    )
    left, right = (df.repartitionById(last_tile + 1, "tile") for df in (left, right))
    return left.join(right.hint("merge"), "tile").drop("tile")


def rank_all(
    scorebook: Scorebook,
    profiles: DataFrame,
    columns: Sequence[str],
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank all agents for each row of ``profiles`` and select ``columns``, which may include ``agent_rank``.

    Each tile holds a few profiles and all agents, and is scored and ranked in one partition with a sort that can
    spill. The cross join output is therefore never shuffled, and each profile's rows are contiguous, best first.
    """
    agent_count = max(1, scorebook.size)
    scored = scorebook.score(
        with_every_agent(
            profiles, scorebook.cards, agent_count, tile_agents=agent_count
        ),
        weights,
    )
    required_columns = {
        "row_id",
        "final_score",
        "rating",
        "years_of_service",
        "agent_id",
        *columns,
    }
    pruned = scored.drop(*set(scored.columns) - required_columns)
    numbered = number_within_partitions(
        pruned, ["row_id", *ranking_order()], "position"
    )
    return numbered.selectExpr(
        "*", f"(position - 1) % {agent_count} + 1 AS agent_rank"
    ).select(*columns)
