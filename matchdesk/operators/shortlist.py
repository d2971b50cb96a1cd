"""Top-k agents for a batch of requests. Each distinct profile is ranked only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import (
    DESTINATION,
    DIMENSIONS,
    PROFILE_COLUMNS,
    SCORE_COLUMNS,
    DEFAULT_WEIGHTS,
    Weights,
)
from matchdesk.operators.relational import union_all
from matchdesk.operators.requests import distinct_profiles, deduplicate_requests
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import (
    final_score,
    with_final_score,
    with_rounded_scores,
    explode_variants,
    with_weights,
)
from matchdesk.operators.search import AgentSearch
from matchdesk.operators.skew import join_lookup

RANKING_COLUMNS = (
    "agent_rank",
    "customer_name",
    "agent_id",
    "agent_name",
    "rating",
    "years_of_service",
    *SCORE_COLUMNS,
)

_NON_DESTINATION_COMPONENTS = [
    dimension.component for dimension in DIMENSIONS if dimension is not DESTINATION
]


def build_agent_search(
    scorebook: Scorebook, weight_variants: Sequence[Weights] = (DEFAULT_WEIGHTS,)
) -> AgentSearch:
    """Build a top-k search on the final score for each of ``weight_variants``."""
    estimates = {
        name: f"coalesce({name}_spread.mean, default_score)"
        for name in _NON_DESTINATION_COMPONENTS
    }
    best_case_scores = {
        name: _best_case_score_sql(name) for name in _NON_DESTINATION_COMPONENTS
    }
    destination_sql = "coalesce(destination_score, default_score)"
    agent_lists = union_all(
        [scorebook.cards_by_destination(), scorebook.cards]
    ).withColumnRenamed("destination", "list_name")
    entries = with_weights(
        explode_variants(agent_lists, len(weight_variants)), *weight_variants
    ).select(
        "variant",
        "list_name",
        *scorebook.cards.columns,
        final_score(destination=destination_sql, **estimates).alias("promise"),
        final_score(destination=destination_sql, **best_case_scores).alias("ceiling"),
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        sub_scores = scorebook.look_up(candidates).withColumn(
            "is_listed", F.isnotnull("destination_score")
        )
        return with_final_score(sub_scores, *weight_variants)

    return AgentSearch(entries, score_candidates, scorebook.size)


def _best_case_score_sql(component: str) -> str:
    min_score = f"least({component}_spread.low, default_score)"
    max_score = f"greatest({component}_spread.high, default_score)"
    return f"if({component}_weight < 0, {min_score}, {max_score})"


def get_top_agents(
    scorebook: Scorebook,
    profiles: DataFrame,
    k: int,
    weights: Weights = DEFAULT_WEIGHTS,
    margin: float = 0.0,
) -> DataFrame:
    """Return the top ``k`` agents per row of distinct ``profiles``, with unrounded sub-scores and ``agent_rank``."""
    agent_columns = [column for column in RANKING_COLUMNS if column != "customer_name"]
    top_agents = build_agent_search(scorebook, [weights]).top(
        explode_variants(profiles, 1), k, margin
    )
    return top_agents.select(*profiles.columns, *agent_columns)


def join_rankings_to_requests(
    requests: DataFrame, rankings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its profile's ranking rows, with the scores rounded for display."""
    return join_lookup(requests, with_rounded_scores(rankings), PROFILE_COLUMNS, how)


def best_agents(
    scorebook: Scorebook,
    requests: DataFrame,
    k: int,
    weights: Weights = DEFAULT_WEIGHTS,
    margin: float = 0.0,
) -> DataFrame:
    """Return the top ``k`` agents for each distinct request, with their score breakdown.

    If the scorebook was built for other requests, the job fails on the first profile it does not cover.
    """
    profiles = (
        distinct_profiles(requests)
        if scorebook.profiles is None
        else scorebook.profiles
    )
    rankings = get_top_agents(scorebook, profiles, k, weights, margin)
    joined = join_rankings_to_requests(
        deduplicate_requests(requests, "customer_name"), rankings, "left"
    )
    error_sql = "raise_error(concat('The scorebook was not built for the profile of request ', request_id))"
    ranked = joined.filter(
        f"if(agent_rank IS NULL, {error_sql if scorebook.size else 'false'}, true)"
    )
    return ranked.select("request_id", *RANKING_COLUMNS)
