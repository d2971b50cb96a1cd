"""Jobs that report the sub-scores and the maxima used to normalize them, before any request is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchdesk.functions.arithmetic import round_score
from matchdesk.operators import audits, insights, scoring, stats
from matchdesk.operators.scorebook import Scorebook
from matchdesk.sources.tables import read_facts, read_history, read_requests


def dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every agent on every dimension value in the historical data."""
    return insights.all_value_scores(
        Scorebook.from_history(read_history(spark, data_dir))
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's baseline quality score from rating, conversion rate, revenue and tenure."""
    return scoring.with_baseline(
        stats.overall_stats(read_history(spark, data_dir))
    ).select(
        "agent_id",
        "rating",
        "years_of_service",
        "conversion_rate",
        "avg_revenue",
        round_score("baseline_quality_score").alias("baseline_quality_score"),
    )


def dimension_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maxima used to normalize each dimension score, for every requested value."""
    dimension_stats = stats.compute_all_dimension_stats(*read_facts(spark, data_dir))
    return scoring.compute_requested_maxima(
        dimension_stats, read_requests(spark, data_dir)
    )


def maxima_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the agent behind each dimension maximum, the supporting data, and the gap to the runner-up.

    A placeholder amount, a single outlier booking or an id missing from the agents table can set a
    maximum, which lowers every other agent's score.
    """
    agents, assignments, bookings = read_history(spark, data_dir)
    return audits.maxima_holders(
        stats.compute_all_dimension_stats(assignments, bookings), agents
    )


def baseline_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four company-wide maxima used to normalize the baseline quality score."""
    return scoring.baseline_maxima(
        stats.overall_stats(read_history(spark, data_dir))
    ).selectExpr(
        "max_rating",
        "max_years_of_service AS max_years",
        "max_conversion_rate",
        "max_avg_revenue",
    )


def top_agents_per_value(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` agents for each destination, communication method, lead source and location."""
    return insights.find_top_specialists(
        Scorebook.from_history(read_history(spark, data_dir)), k
    )
