"""Rank agents by expected revenue: conversion probability times predicted sale value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS
from matchdesk.models.conversion import (
    INTERACTION_TERMS,
    SKILL_TERM,
    ConversionModel,
    probability,
)
from matchdesk.models.effects import add_effects, get_coefficients
from matchdesk.models.revenue import RevenueModel
from matchdesk.operators.relational import join_null_safe, union_all
from matchdesk.operators.search import AgentSearch
from matchdesk.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_lookup,
)

_GRADE_WIDTH = 0.5


def top_agents_by_expected_revenue(
    conversion_model: ConversionModel,
    revenue_model: RevenueModel,
    agents: DataFrame,
    profiles: DataFrame,
    k: int,
) -> DataFrame:
    """Return the exact top ``k`` agents by expected revenue for each profile.

    The request value is the same for all agents, so they are ranked by the share of it they are
    expected to earn. That share depends on the request's baseline conversion odds, so profiles are
    bucketed by log-odds and the search uses one set of upper bounds per bucket.
    """
    scored_profiles = revenue_model.with_request_value(
        conversion_model.with_request_odds(profiles)
    )
    bucketed_profiles = materialize(
        scored_profiles.selectExpr(
            "*", f"int(ceil(log_odds / {_GRADE_WIDTH}D)) AS variant"
        )
    )
    top_agents = _build_revenue_search(
        conversion_model, revenue_model, agents, bucketed_profiles
    ).top(bucketed_profiles, k)
    revenue_expr = "greatest(request_value, 0) * upselling"
    return top_agents.selectExpr(
        *PROFILE_COLUMNS,
        "agent_rank",
        "agent_id",
        "probability",
        f"{revenue_expr} AS predicted_revenue",
        f"probability * {revenue_expr} AS expected_revenue",
    )


def _build_revenue_search(
    conversion_model: ConversionModel,
    revenue_model: RevenueModel,
    agents: DataFrame,
    bucketed_profiles: DataFrame,
) -> AgentSearch:
    """Build a search that scores agents by expected revenue as a percentage of the request value.

    Each upper bound assumes the bucket's highest log-odds and the agent's largest interaction effect
    on every dimension other than destination.
    """
    destination_term, *other_terms = INTERACTION_TERMS
    headroom_expr = " + ".join(
        f"greatest(max(effect) FILTER (WHERE term = '{t.name}'), 0)"
        for t in other_terms
    )
    headroom = conversion_model.effects.groupBy("agent_id").agg(
        F.expr(f"{headroom_expr} AS headroom")
    )
    agent_features = agents.selectExpr(
        "agent_id", "rating", "years_of_service", "0D AS skill"
    )
    agent_features = revenue_model.with_upselling(
        add_effects(agent_features, conversion_model.effects, [SKILL_TERM], "skill")
    )
    agent_stats, agent_count = materialize_with_count(
        agent_features.join(headroom, "agent_id", "left").fillna(0, ["headroom"])
    )

    destination_effects = get_coefficients(
        conversion_model.effects, destination_term
    ).filter("destination IS NOT NULL")
    candidates = materialize(
        union_all(
            [agent_stats.join(destination_effects, "agent_id"), agent_stats]
        ).repartition("agent_id")
    )
    requested_keys = materialize_lookup(
        union_all(
            [
                bucketed_profiles.select("variant", "destination"),
                bucketed_profiles.select("variant"),
            ]
        ).distinct()
    )
    base_log_odds = (
        f"variant * {_GRADE_WIDTH}D + skill + coalesce({destination_term.name}, 0)"
    )
    index_entries = join_null_safe(
        candidates, requested_keys, ["destination"]
    ).selectExpr(
        "variant",
        "destination AS list_name",
        "agent_id",
        "rating",
        "years_of_service",
        "upselling",
        f"100 * upselling * {probability(base_log_odds)} AS promise",
        f"100 * upselling * {probability(f'{base_log_odds} + headroom')} + 1e-9 AS ceiling",
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        predictions = conversion_model.with_agent_chance(pairs).join(
            destination_effects, ["agent_id", "destination"], "left"
        )
        return predictions.selectExpr(
            "*",
            "100 * upselling * probability AS final_score",
            f"{destination_term.name} IS NOT NULL AS is_listed",
        )

    return AgentSearch(index_entries, score_pairs, agent_count)
