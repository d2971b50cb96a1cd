"""Scorebook analytics: top specialists, winning margins, request load and score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.config import COMPONENT_SCORES, PROFILE_COLUMNS, DEFAULT_WEIGHTS, Weights
from matchdesk.functions.arithmetic import round_score
from matchdesk.operators.grid import with_every_agent
from matchdesk.operators.relational import with_summary
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import ranking_order
from matchdesk.operators.shortlist import get_top_agents
from matchdesk.operators.tallies import STATS_KEY, VALUE_KEY
from matchdesk.sources.scratch import materialize


def all_value_scores(
    scorebook: Scorebook, default_score: float = DEFAULT_WEIGHTS.default_score
) -> DataFrame:
    """Return each agent's rounded score for every dimension value in history, falling back to ``default_score``."""
    dimension_values = scorebook.scores.select(*VALUE_KEY).distinct()
    agent_value_pairs = with_every_agent(
        dimension_values, scorebook.cards.select("agent_id"), scorebook.size
    )
    return agent_value_pairs.join(scorebook.scores, list(STATS_KEY), "left").select(
        *STATS_KEY,
        F.isnotnull("attempts").alias("has_history"),
        round_score(f"coalesce(score, {default_score}D)").alias("score"),
    )


def find_top_specialists(
    scorebook: Scorebook, k: int, default_score: float = DEFAULT_WEIGHTS.default_score
) -> DataFrame:
    """Return the top ``k`` agents for each dimension value, among those with history for that value."""
    agent_scores = scorebook.scores.join(
        scorebook.cards.select("agent_id", "rating", "years_of_service"), "agent_id"
    )
    window = Window.partitionBy(*VALUE_KEY).orderBy(*ranking_order("score"))
    return (
        agent_scores.withColumn(
            "score", round_score(f"coalesce(score, {default_score}D)")
        )
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= k)
        .selectExpr(
            *VALUE_KEY,
            "bigint(place) AS specialist_rank",
            "agent_id",
            "score",
            "attempts",
            "confirmed",
        )
    )


def winning_margins(
    scorebook: Scorebook, profiles: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the weighted points of the best agent and the runner-up for each profile and score component."""
    points_sql = ", ".join(
        f"'{name}', {getattr(weights, name)}D * {score}"
        for name, score in COMPONENT_SCORES.items()
    )
    top_two = get_top_agents(scorebook, profiles, 2, weights).selectExpr(
        *PROFILE_COLUMNS,
        "agent_rank",
        "agent_id",
        f"stack({len(COMPONENT_SCORES)}, {points_sql}) AS (component, points)",
    )
    return top_two.groupBy(*PROFILE_COLUMNS, "component").agg(
        F.expr("max(agent_id) FILTER (WHERE agent_rank = 1) AS best_agent_id"),
        F.expr("max(agent_id) FILTER (WHERE agent_rank = 2) AS runner_up_id"),
        F.expr("max(points) FILTER (WHERE agent_rank = 1) AS best_points"),
        F.expr("max(points) FILTER (WHERE agent_rank = 2) AS runner_up_points"),
    )


def compute_request_load(
    scorebook: Scorebook, demand: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count the requests for which each agent ranks first or in the top three, along with their past assignments."""
    top_counts = (
        get_top_agents(scorebook, demand, 3)
        .groupBy("agent_id")
        .agg(
            F.expr("sum(request_count) FILTER (WHERE agent_rank = 1) AS first_count"),
            F.expr("sum(request_count) AS top_three_count"),
        )
    )
    assignment_counts = assignments.groupBy("agent_id").agg(
        F.count("*").alias("past_assignments")
    )
    counts = (
        scorebook.cards.select("agent_id")
        .join(top_counts, "agent_id", "left")
        .join(assignment_counts, "agent_id", "left")
        .fillna(0)
    )
    return with_summary(
        counts, demand.selectExpr("sum(request_count) AS requests")
    ).selectExpr(*counts.columns, "coalesce(first_count / requests, 0D) AS first_share")


def score_quantiles(
    scorebook: Scorebook, profiles: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Approximate the p10, p50 and p90 of agents' final scores per profile, with relative rank error ``1 / accuracy``.

    Profiles that differ only in null or unseen values are scored once. Scores feed directly into a
    quantile sketch per tile, so per-agent rows are never sorted, shuffled or materialized.
    """
    profiles = materialize(scorebook.with_known_values(profiles))
    known_profiles = profiles.select("known.*").distinct()
    scorable_agents = scorebook.cards.filter("baseline_quality_score IS NOT NULL")
    quantiles = F.percentile_approx("final_score", [0.1, 0.5, 0.9], accuracy)
    profile_quantiles = (
        scorebook.score(
            with_every_agent(known_profiles, scorable_agents, scorebook.size)
        )
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.count("*").alias("scored"), quantiles.alias("quantiles"))
        .select(F.struct(*PROFILE_COLUMNS).alias("known"), "scored", "quantiles")
    )
    return profiles.join(profile_quantiles, "known", "left").selectExpr(
        *PROFILE_COLUMNS,
        "coalesce(scored, 0) AS scored_agents",
        "quantiles[0] AS p10",
        "quantiles[1] AS p50",
        "quantiles[2] AS p90",
    )
