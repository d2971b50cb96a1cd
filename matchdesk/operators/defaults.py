"""Analyze cases that fall back to the default score: cold-start agents and values not seen in history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import DIMENSIONS, OVERALL, PROFILE_COLUMNS, DEFAULT_WEIGHTS
from matchdesk.operators.grid import rank_all, with_every_agent
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import final_score, with_rounded_scores, with_weights
from matchdesk.operators.tallies import VALUE_KEY, stack_dimensions
from matchdesk.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)


def rank_cold_start_agents(
    scorebook: Scorebook, stats: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the scores of agents with no assignments, and their best and worst rank across ``profiles``.

    A cold-start agent's score is the same for every request, so it is computed once. Only the few
    profiles that could produce such an agent's best or worst rank are ranked.
    """
    cold_start_ids = stats.filter(f"dimension = '{OVERALL}' AND attempts = 0").select(
        "agent_id"
    )
    # Scores have two decimal places, so there are only thousands of distinct values to collect.
    cold_start_agents, aggregates = materialize_with_aggregates(
        with_rounded_scores(
            scorebook.score_by_default(scorebook.cards.join(cold_start_ids, "agent_id"))
        ),
        scores="collect_set(final_score)",
    )
    known_profiles = scorebook.with_known_values(profiles).select("known.*").distinct()
    known_profiles = materialize(
        known_profiles.withColumn("profile_id", F.monotonically_increasing_id())
    )
    competitors = _filter_competing_agents(
        scorebook.cards.join(cold_start_ids, "agent_id", "left_anti"),
        aggregates["scores"],
    )
    extreme_profiles = known_profiles.join(
        _find_extreme_profile_ids(
            scorebook, known_profiles, competitors, aggregates["scores"]
        ),
        "profile_id",
        "left_semi",
    )
    rank_ranges = (
        rank_all(scorebook, extreme_profiles, ["agent_id", "agent_rank"])
        .groupBy("agent_id")
        .agg(
            F.min("agent_rank").alias("best_rank"),
            F.max("agent_rank").alias("worst_rank"),
        )
    )
    return cold_start_agents.select(
        "agent_id", "baseline_quality_score", "final_score"
    ).join(rank_ranges, "agent_id", "left")


def _filter_competing_agents(
    agents_with_history: DataFrame, scores: list[float]
) -> DataFrame:
    """Keep agents whose score range overlaps the cold-start ``scores``. The rest always rank above or below them."""
    lower_bound = final_score(
        **{
            d.component: f"least({d.component}_spread.low, default_score)"
            for d in DIMENSIONS
        }
    )
    upper_bound = final_score(
        **{
            d.component: f"greatest({d.component}_spread.high, default_score)"
            for d in DIMENSIONS
        }
    )
    overlaps = (lower_bound <= max(scores, default=None)) & (
        upper_bound >= min(scores, default=None)
    )
    return (
        with_weights(agents_with_history, DEFAULT_WEIGHTS)
        .filter(overlaps)
        .select(*agents_with_history.columns)
    )


def _find_extreme_profile_ids(
    scorebook: Scorebook,
    profiles: DataFrame,
    competitors: DataFrame,
    scores: list[float],
) -> DataFrame:
    """Return the ids of profiles that could produce a cold-start agent's best or worst rank.

    Counting competitors per score bounds, up to ties, how many outrank each cold-start agent in a profile.
    The result includes the profile with the best bounds and any whose bounds could beat it; likewise for
    the worst. Cold-start agents with a null score rank the same in every profile, so any one suffices.
    """
    scored = scorebook.score(
        with_every_agent(profiles, *materialize_with_count(competitors))
    )
    # Cap scores above the cold-start range so they group together, and drop those below it.
    capped_score = F.least("final_score", F.lit(max(scores, default=0.0) + 1)).alias(
        "score"
    )
    relevant = scored.filter(F.col("final_score") >= min(scores, default=None))
    competitor_rows = relevant.select(
        "profile_id", capped_score, F.lit(1).alias("rival")
    )
    cold_start_rows = profiles.select(
        "profile_id", F.explode(F.lit(scores or [0.0])), F.lit(0)
    )
    rank_bounds = materialize(
        competitor_rows.union(cold_start_rows)
        .groupBy("profile_id", "score")
        .agg(F.sum("rival").alias("tied"), F.expr("min(rival) = 0 AS has_newcomer"))
        .selectExpr(
            "*", "sum(tied) OVER (PARTITION BY profile_id ORDER BY score DESC) AS most"
        )
        .filter("has_newcomer")
        .selectExpr("profile_id", "score", "most", "most - tied AS fewest")
    )
    extremes = rank_bounds.groupBy("score").agg(
        F.expr("min((most, profile_id)) AS easiest"),
        F.expr("max((fewest, profile_id)) AS hardest"),
    )
    candidates = rank_bounds.join(extremes, "score").filter(
        "fewest < easiest.most OR most > hardest.fewest"
    )
    extreme_ids = extremes.selectExpr(
        "explode(array(easiest.profile_id, hardest.profile_id))"
    )
    return candidates.select("profile_id").union(extreme_ids)


def find_profiles_with_unseen_values(
    scorebook: Scorebook, profiles: DataFrame
) -> DataFrame:
    """Return profiles with a null or a value not seen in history, with an ``unseen_<dimension>`` flag per dimension."""
    unseen = profiles.select(*PROFILE_COLUMNS, stack_dimensions()).join(
        scorebook.scores.select(*VALUE_KEY).distinct(), list(VALUE_KEY), "left_anti"
    )
    flags = [
        F.expr(f"bool_or(dimension = '{d.name}') AS unseen_{d.name}")
        for d in DIMENSIONS
    ]
    return unseen.groupBy(*PROFILE_COLUMNS).agg(*flags)
