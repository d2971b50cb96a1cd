"""Find the highest-ranked agent available at the time of each request.

Requests are never joined to the agent roster. Instead, each profile gets a timeline of its top agents'
absence events, encoded as changes to a bitmask of absent agents. Requests are merged into that
timeline, and the lowest unset bit at the request time identifies the best available agent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS
from matchdesk.operators.relational import running_totals, union_all
from matchdesk.operators.requests import distinct_profiles, deduplicate_requests
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.shortlist import get_top_agents
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    materialize_lookup,
)

_MASK_BITS = 56
_PROFILE_KEY = f"struct({', '.join(PROFILE_COLUMNS)}) AS profile"


def filter_valid_absences(absences: DataFrame) -> DataFrame:
    """Return absences that have an agent id and a start time, and are open-ended or end after they start."""
    return absences.dropna(subset=["agent_id", "starts_at"]).filter(
        "ends_at IS NULL OR ends_at > starts_at"
    )


def find_best_available_agents(
    scorebook: Scorebook, requests: DataFrame, absences: DataFrame, first_depth: int = 8
) -> DataFrame:
    """Return the highest-ranked available agent for each distinct request, or nulls if none is available.

    Nearly every request matches one of its top few agents. Only unmatched requests are retried, with
    eight times the search depth in each pass. Requests that arrive while all agents are absent are not retried.
    """
    requests, events = run_in_parallel(
        requests.sparkSession,
        partial(materialize, deduplicate_requests(requests, "requested_at")),
        lambda: materialize(
            _build_absence_events(
                filter_valid_absences(absences).join(
                    scorebook.cards, "agent_id", "left_semi"
                )
            )
        ),
    )
    matches = [_find_best_in_rank_range(scorebook, requests, events, 0, first_depth)]
    depth = first_depth
    unmatched, unmatched_count = materialize_with_count(
        requests.join(matches[0], "request_id", "left_anti")
    )
    if unmatched_count:
        unmatched, unmatched_count = materialize_with_count(
            _filter_staffed_requests(unmatched, events, scorebook.size)
        )
    while unmatched_count:
        matches.append(
            _find_best_in_rank_range(scorebook, unmatched, events, depth, 8 * depth)
        )
        unmatched, unmatched_count = materialize_with_count(
            unmatched.join(matches[-1], "request_id", "left_anti")
        )
        depth *= 8
    return requests.select("request_id").join(union_all(matches), "request_id", "left")


def _build_absence_events(absences: DataFrame) -> DataFrame:
    """Convert each agent's absences to start (``step`` 1) and end (-1) events, merging overlapping intervals."""
    boundaries = absences.selectExpr(
        "agent_id", "stack(2, starts_at, 1, ends_at, -1) AS (requested_at, opened)"
    )
    net_changes = (
        boundaries.dropna()
        .groupBy("agent_id", "requested_at")
        .agg(F.sum("opened").alias("opened"))
    )
    step = "bigint(running_opened > 0) - bigint(running_opened - opened > 0) AS step"
    active_counts = running_totals(
        net_changes, ["agent_id"], ["requested_at"], ["opened"]
    )
    return active_counts.selectExpr("agent_id", "requested_at", step).filter(
        "step != 0"
    )


def _find_best_in_rank_range(
    scorebook: Scorebook,
    requests: DataFrame,
    events: DataFrame,
    rank_offset: int,
    max_rank: int,
) -> DataFrame:
    """Match requests to the best available agent ranked ``rank_offset + 1`` to ``max_rank``, dropping unmatched ones."""
    ranking = materialize_lookup(
        get_top_agents(scorebook, distinct_profiles(requests), max_rank)
        .filter(f"agent_rank > {rank_offset}")
        .select(*PROFILE_COLUMNS, "agent_id", "agent_rank", "final_score")
    ).selectExpr(_PROFILE_KEY, "agent_id", "agent_rank", "final_score")
    bit_index = f"(agent_rank - {rank_offset + 1})"
    mask_count = -(-(min(max_rank, scorebook.size) - rank_offset) // _MASK_BITS)
    mask_updates = ranking.join(events, "agent_id").selectExpr(
        "profile",
        "requested_at",
        f"{bit_index} div {_MASK_BITS} AS mask",
        f"shiftleft(step, int({bit_index} % {_MASK_BITS})) AS step",
    )
    mask_index_expr = f"explode(sequence(0L, {max(mask_count, 1) - 1}L)) AS mask"
    requests_by_mask = requests.selectExpr(
        "request_id", "requested_at", _PROFILE_KEY, mask_index_expr
    )
    lowest_unset_bit = "bit_count(running_step ^ (running_step + 1)) - 1"
    best_ranks = (
        _with_running_absence_count(requests_by_mask, mask_updates, ["profile", "mask"])
        .filter(f"{lowest_unset_bit} < {_MASK_BITS}")
        .groupBy("request_id", "profile")
        .agg(
            F.expr(
                f"min({rank_offset + 1} + mask * {_MASK_BITS} + {lowest_unset_bit}) AS agent_rank"
            )
        )
    )
    matches = best_ranks.join(ranking, ["profile", "agent_rank"])
    return materialize(
        matches.select("request_id", "agent_id", "agent_rank", "final_score")
    )


def _filter_staffed_requests(
    requests: DataFrame, events: DataFrame, agent_count: int
) -> DataFrame:
    """Return requests that arrive while at least one agent is available."""
    absence_counts = _with_running_absence_count(
        *(df.withColumn("company", F.lit(0)) for df in (requests, events)), ["company"]
    )
    return absence_counts.filter(f"running_step < {agent_count}").select(
        *requests.columns
    )


def _with_running_absence_count(
    requests: DataFrame, events: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add the running sum of ``step`` as of each request. Events have a null request id, so they sort first on ties."""
    net_changes = events.groupBy(*partition_keys, "requested_at").agg(
        F.sum("step").alias("step")
    )
    timeline = union_all([requests.selectExpr("*", "0L AS step"), net_changes])
    return running_totals(
        timeline, partition_keys, ["requested_at", "request_id"], ["step"]
    ).filter("request_id IS NOT NULL")
