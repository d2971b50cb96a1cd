"""Assign a backlog of requests to agents with a near-optimal total score.

Requests are initially assigned round-robin. Each pass partitions the agents into teams and reallocates
each team's requests with an auction algorithm. A search over all agents, using scores net of auction
prices, then bounds the optimality gap. If the gap exceeds the tolerance, the candidate agents found by
the search move to the teams whose requests they would improve, and the next pass begins.
"""

from __future__ import annotations

import logging
import math
import sys
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS, DEFAULT_WEIGHTS, Weights
from matchdesk.operators.relational import join_null_safe, number_rows, running_totals
from matchdesk.operators.requests import deduplicate_requests
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import explode_variants
from matchdesk.operators.search import AgentSearch
from matchdesk.operators.shortlist import build_agent_search
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_lookup,
    materialize_with_aggregates,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# An agent's capacity is this multiple of the average load, rounded up.
MAX_LOAD_FACTOR = Fraction(6, 5)

# Team size doubles each pass as long as a task's score matrix stays within this many cells.
_CELLS_PER_TASK = 4_000_000

# Number of candidate agents the search returns per profile.
_CANDIDATES_PER_PROFILE = 8


class AssignmentConvergenceError(RuntimeError):
    """Raised when the pass limit is reached before the optimality gap is within tolerance."""


def assign_backlog(
    scorebook: Scorebook,
    requests: DataFrame,
    tolerance: float = 0.05,
    weights: Weights = DEFAULT_WEIGHTS,
    team_size: int = 256,
    max_passes: int = 30,
) -> DataFrame:
    """Assign every request to an agent with a score, capping each agent at 120% of the average load, rounded up.

    The total score is guaranteed to be within ``tolerance`` of the optimum; otherwise this raises
    :class:`AssignmentConvergenceError`. ``team_size`` only affects the number of passes needed to converge.
    """
    eligible = scorebook.cards.filter("baseline_quality_score IS NOT NULL")
    spark = requests.sparkSession
    backlog, agents = run_in_parallel(
        spark,
        lambda: number_rows(
            deduplicate_requests(requests), [*PROFILE_COLUMNS, "request_id"], "position"
        ),
        lambda: number_rows(eligible, ["baseline_quality_score", "agent_id"], "seat"),
    )
    # A profile's requests have consecutive positions, so the first position serves as the profile id.
    profiles = backlog.groupBy(*PROFILE_COLUMNS).agg(
        F.min("position").alias("profile_id"), F.count("*").alias("request_count")
    )
    request_count, agent_count, profile_count, demand = run_in_parallel(
        spark,
        backlog.count,
        agents.count,
        profiles.count,
        lambda: materialize_lookup(profiles),
    )
    if not request_count or not agent_count:
        return backlog.selectExpr(
            "request_id", "bigint(NULL) AS agent_id", "double(NULL) AS final_score"
        )
    scorebook = replace(scorebook, cards=agents, size=agent_count)
    capacity = math.ceil(MAX_LOAD_FACTOR * request_count / agent_count)
    max_team_size = max(
        team_size,
        _CELLS_PER_TASK // profile_count,
        math.isqrt(_CELLS_PER_TASK // capacity),
    )

    allocations = join_null_safe(backlog, demand, PROFILE_COLUMNS).selectExpr(
        "profile_id",
        f"{agent_count} - (position - 1) % {agent_count} AS seat",
        "1L AS quota",
    )
    keyed_agents = agents.selectExpr("*", "seat AS draw")
    upper_bound = math.inf
    for pass_index in range(max_passes):
        team_count = math.ceil(
            agent_count / min(team_size << pass_index, max_team_size)
        )
        team_members = keyed_agents.selectExpr(
            "*", f"int(pmod(draw, {team_count})) AS team"
        )
        allocations, totals = materialize_with_aggregates(
            _allocate_quotas(
                scorebook,
                team_members,
                allocations,
                demand,
                team_count,
                capacity,
                tolerance / 10,
                weights,
            ),
            score="sum(quota * final_score)",
            paid="sum(quota * price)",
        )
        candidates = materialize(
            _find_top_candidates(scorebook, allocations, demand, weights)
        )
        upper_bound = min(
            upper_bound,
            totals["paid"]
            + _compute_surplus_bound(
                candidates, capacity, min(_CANDIDATES_PER_PROFILE, agent_count)
            ),
        )
        log.info(
            "Pass %d: the total score is %.2f, and none can exceed %.2f",
            pass_index + 1,
            totals["score"],
            upper_bound,
        )
        if upper_bound - totals["score"] <= tolerance * abs(upper_bound) + 1e-6:
            return _assign_requests_by_quota(backlog, allocations)
        keyed_agents = materialize(
            _regroup_agents(agents, allocations, candidates, pass_index)
        )
    raise AssignmentConvergenceError(
        f"The total score is {totals['score']:.2f}, but up to {upper_bound:.2f} may be possible"
    )


def _allocate_quotas(
    scorebook: Scorebook,
    team_members: DataFrame,
    allocations: DataFrame,
    demand: DataFrame,
    team_count: int,
    capacity: int,
    slack: float,
    weights: Weights,
) -> DataFrame:
    """Run one auction per team, returning the ``quota`` per profile and agent along with the agent's ``price``."""
    by_team_profile = allocations.join(
        team_members.select("seat", "team"), "seat"
    ).groupBy("team", "profile_id")
    team_demand = (
        by_team_profile.agg(F.sum("quota").alias("quota"))
        .join(demand, "profile_id")
        .repartitionById(team_count, "team")
    )
    scorecards = team_members.toDF(*team_members.columns).repartitionById(
        team_count, "team"
    )
    scores = scorebook.score(
        team_demand.join(scorecards.hint("shuffle_hash"), "team"), weights
    )

    def run_team_auction(scored_pairs: pa.Table) -> pa.Table:
        scored_pairs = scored_pairs.sort_by(
            [("profile_id", "ascending"), ("seat", "ascending")]
        )
        agent_count = len(scored_pairs["seat"].unique())
        score_matrix = scored_pairs["final_score"].to_numpy().reshape(-1, agent_count)
        profile_demand = scored_pairs["quota"].to_numpy()[::agent_count]
        quotas, prices = run_auction(score_matrix, profile_demand, capacity, slack)
        winner_indices = np.flatnonzero(quotas)
        winners = scored_pairs.drop_columns(["team", "quota"]).take(winner_indices)
        return winners.append_column(
            "quota", [quotas.ravel()[winner_indices]]
        ).append_column("price", [prices[winner_indices % agent_count]])

    scored_pairs = scores.select(
        "team", "profile_id", "seat", "agent_id", "final_score", "quota"
    )
    schema = "profile_id long, seat long, agent_id long, final_score double, quota long, price double"
    return scored_pairs.groupBy("team").applyInArrow(run_team_auction, schema)


def run_auction(
    scores: np.ndarray, demand: np.ndarray, capacity: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate all ``demand[p]`` requests of each profile to approximately maximise the sum of ``scores[p, agent]``.

    Requests bid for agent capacity (Bertsekas and Castanon, "The auction algorithm for the
    transportation problem", 1989), with a minimum bid increment of ``slack`` times the mean absolute
    score. Returns the quotas and each agent's price, which is 0 unless the agent is at capacity.
    """
    profile_count, agent_count = scores.shape
    epsilon = max(
        slack * np.average(np.abs(scores).mean(axis=1), weights=demand), 1e-12
    )
    prices = np.zeros(agent_count)
    unassigned = demand.copy()
    profile_idx, agent_idx, units, bids = *(
        np.zeros(0, np.int64) for _ in range(3)
    ), np.zeros(0)
    while unassigned.any():
        bidders = np.flatnonzero(unassigned)
        net_scores = scores[bidders] - prices
        best_agents = net_scores.argmax(axis=1)
        best_net_scores = net_scores.max(axis=1)
        net_scores[np.arange(len(bidders)), best_agents] = (
            -np.inf if agent_count > 1 else best_net_scores
        )
        profile_idx, agent_idx, units = (
            np.r_[profile_idx, bidders],
            np.r_[agent_idx, best_agents],
            np.r_[units, unassigned[bidders]],
        )
        bids = np.r_[
            bids, scores[bidders, best_agents] - net_scores.max(axis=1) + epsilon
        ]

        order = np.lexsort((-bids, agent_idx))
        profile_idx, agent_idx, units, bids = (
            profile_idx[order],
            agent_idx[order],
            units[order],
            bids[order],
        )
        preceding_units = np.cumsum(units) - units
        units = np.clip(
            capacity
            - (
                preceding_units - preceding_units[np.searchsorted(agent_idx, agent_idx)]
            ),
            0,
            units,
        )
        profile_idx, agent_idx, bids, units = (
            column[units > 0] for column in (profile_idx, agent_idx, bids, units)
        )
        unassigned = demand - np.bincount(profile_idx, units, profile_count).astype(
            np.int64
        )
        full_agents = np.flatnonzero(
            np.bincount(agent_idx, units, agent_count) == capacity
        )
        prices[full_agents] = bids[
            np.searchsorted(agent_idx, full_agents, side="right") - 1
        ]
    quotas = np.zeros(scores.shape, np.int64)
    np.add.at(quotas, (profile_idx, agent_idx), units)
    return quotas, prices


def _find_top_candidates(
    scorebook: Scorebook, allocations: DataFrame, demand: DataFrame, weights: Weights
) -> DataFrame:
    """Return each profile's top agents across all teams, ranked by ``net`` (score minus the agent's price)."""
    prices = allocations.groupBy("seat").agg(F.max("price").alias("price"))
    priced_agents = materialize(
        scorebook.cards.join(prices, "seat", "left").fillna(0, ["price"])
    )
    gross_search = build_agent_search(
        replace(scorebook, cards=priced_agents), [weights]
    )

    def subtract_price(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {column: F.col(column) - F.col("price") for column in columns}
        )

    entries = subtract_price(gross_search.entries, "promise", "ceiling")
    net_search = AgentSearch(
        entries,
        lambda pairs: subtract_price(gross_search.score(pairs), "final_score"),
        scorebook.size,
    )
    candidates = net_search.top(explode_variants(demand, 1), _CANDIDATES_PER_PROFILE)
    return candidates.selectExpr(
        "profile_id", "request_count", "seat", "agent_rank", "final_score AS net"
    )


def _compute_surplus_bound(
    candidates: DataFrame, capacity: int, max_rank: int
) -> float:
    """Compute a Lagrangian dual upper bound on any assignment's total score minus the price of all capacity.

    Use the net score of each profile's n-th candidate as the baseline for its requests. Only higher-ranked
    candidates exceed it, and each agent contributes that excess for at most the ``capacity`` requests that
    gain the most. Every n yields a valid bound, and the tightest is returned.
    """
    baselines = candidates.selectExpr(
        "profile_id",
        "agent_rank AS level",
        "net AS granted",
        "request_count * net AS surplus",
    )
    excess = (
        candidates.join(baselines, "profile_id")
        .filter("agent_rank < level")
        .selectExpr("*", "net - granted AS excess")
    )
    excess_window = Window.partitionBy("level", "seat").orderBy(
        F.desc("excess"), "profile_id"
    )
    gains = excess.withColumn(
        "ahead", F.sum("request_count").over(excess_window) - F.col("request_count")
    ).selectExpr(
        "level",
        f"excess * greatest(least(request_count, {capacity} - ahead), 0) AS surplus",
    )
    bounds = (
        baselines.select("level", "surplus")
        .union(gains)
        .groupBy("level")
        .sum("surplus")
    )
    return min(surplus for _, surplus in bounds.take(max_rank))


def _regroup_agents(
    agents: DataFrame, allocations: DataFrame, candidates: DataFrame, pass_index: int
) -> DataFrame:
    """Add ``draw``, a hash key that determines each agent's team. Candidates take the key of the agent they improve on.

    A profile's n-th candidate is paired with its n-th worst allocated agent. Of the agents that are
    both due to move and the target of another move, a random half keep their own key.
    """
    sort_keys = F.expr("final_score - price"), F.xxhash64("seat", F.lit(pass_index))
    worst_first_window = Window.partitionBy("profile_id").orderBy(*sort_keys)
    worst_allocations = allocations.withColumn(
        "agent_rank", F.row_number().over(worst_first_window)
    ).filter(f"agent_rank <= {_CANDIDATES_PER_PROFILE}")
    targets = worst_allocations.selectExpr(
        "profile_id", "agent_rank", "seat AS host", "final_score - price AS held_net"
    )
    candidate_moves = candidates.join(targets, ["profile_id", "agent_rank"]).selectExpr(
        "seat", "host", "net - held_net AS gain"
    )
    best_moves = (
        candidate_moves.filter("gain > 0")
        .groupBy("seat")
        .agg(F.expr("max(struct(gain, host)) AS visit"))
    )
    incoming_gains = best_moves.groupBy(F.col("visit.host").alias("seat")).agg(
        F.max("visit.gain").alias("visitor_gain")
    )
    keeps_own_key = (
        f"2 * visitor_gain > visit.gain AND xxhash64({pass_index}, seat) < 0"
    )
    return (
        agents.join(best_moves, "seat", "left")
        .join(incoming_gains, "seat", "left")
        .selectExpr(
            *agents.columns,
            f"xxhash64(if({keeps_own_key}, seat, coalesce(visit.host, seat)), {pass_index}) AS draw",
        )
    )


def _assign_requests_by_quota(backlog: DataFrame, allocations: DataFrame) -> DataFrame:
    """Expand each profile's quotas into consecutive position ranges and join them to the requests on position."""
    cumulative_quotas = running_totals(allocations, ["profile_id"], ["seat"], ["quota"])
    ranges = cumulative_quotas.withColumn(
        "end", F.col("profile_id") + F.col("running_quota")
    )
    positions = ranges.selectExpr(
        "agent_id", "final_score", "explode(sequence(end - quota, end - 1)) AS position"
    )
    return backlog.join(positions, "position").select(
        "request_id", "agent_id", "final_score"
    )
