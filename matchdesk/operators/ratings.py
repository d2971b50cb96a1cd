"""Recompute agents' average service ratings from customer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.functions.arithmetic import mean_to_one_decimal
from matchdesk.operators.skew import Skew

_HAS_VALID_STARS = "stars BETWEEN 1 AND 5"


def find_invalid_ratings(ratings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the distinct invalid ratings, each with a ``reason``."""
    invalid_stars = ratings.filter(f"({_HAS_VALID_STARS}) IS NOT TRUE").selectExpr(
        "*", "'bad_stars' AS reason"
    )
    valid_stars = ratings.filter(_HAS_VALID_STARS)
    assignment_ids = assignments.select("assignment_id")
    unmatched = Skew.of(ratings, "assignment_id").join(
        valid_stars, assignment_ids, ["assignment_id"], "left_anti"
    )
    return invalid_stars.unionByName(
        unmatched.selectExpr("*", "'unknown_assignment' AS reason")
    ).distinct()


def aggregate_ratings_by_agent(assignments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and total ``stars`` per agent, using the latest valid rating of each assignment."""
    latest_ratings = (
        ratings.filter(_HAS_VALID_STARS)
        .groupBy("assignment_id")
        .agg(F.expr("max_by(stars, (rated_at, rating_id)) AS stars"))
    )
    return (
        assignments.join(latest_ratings, "assignment_id")
        .groupBy("agent_id")
        .agg(F.count("*").alias("rating_count"), F.sum("stars").alias("stars"))
    )


def with_updated_ratings(agents: DataFrame, rating_totals: DataFrame) -> DataFrame:
    """Return the roster with ``rating`` set to the mean of each agent's ``stars``.

    Adds ``old_rating`` and ``rating_count``. Agents with no ratings keep their existing rating.
    """
    joined = agents.selectExpr("*", "rating AS old_rating").join(
        rating_totals, "agent_id", "left"
    )
    updated_rating = F.coalesce(mean_to_one_decimal("stars", "rating_count"), "rating")
    return (
        joined.withColumn("rating", updated_rating)
        .fillna(0, ["rating_count"])
        .drop("stars")
    )
