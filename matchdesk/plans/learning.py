"""Jobs that train models on history to estimate what the hand-tuned score assumes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import HOLDOUT_START, PROFILE_COLUMNS
from matchdesk.functions.outcomes import is_confirmed
from matchdesk.functions.times import timestamp_ntz_literal
from matchdesk.models import roster
from matchdesk.models.conversion import ConversionModel, predict_destination_affinities
from matchdesk.models.expected_revenue import top_agents_by_expected_revenue
from matchdesk.models.revenue import RevenueModel, filter_confirmed_sales
from matchdesk.models.weights import fit_weights
from matchdesk.operators.backtest import score_holdout_bookings
from matchdesk.operators.facts import join_assignments_to_bookings
from matchdesk.operators.requests import distinct_profiles, deduplicate_requests
from matchdesk.operators.skew import Skew, join_lookup
from matchdesk.operators.stats import overall_stats
from matchdesk.operators.tallies import (
    compute_assignment_metrics,
    compute_profile_metrics,
)
from matchdesk.sources.scratch import run_in_parallel, output_dir
from matchdesk.sources.tables import read_facts, read_history, read_requests


def learn_score_weights(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit the five weights of the final score to the outcomes on or after ``cutoff``."""
    return fit_weights(score_holdout_bookings(read_history(spark, data_dir), cutoff))


def conversion_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of conversion probability by agent and profile, then score the holdout bookings."""
    agents, assignments, bookings = read_history(spark, data_dir)
    train, holdout = _split_at_cutoff(assignments, cutoff)
    path = f"{output_dir(spark, target)}/conversion_model"
    ConversionModel.fit(compute_profile_metrics(train, bookings), agents).save(path)
    predictions = ConversionModel.load(spark, path).predict(
        join_assignments_to_bookings(holdout, bookings), Skew.of(holdout, "agent_id")
    )
    return predictions.select(
        "assignment_id",
        "booking_id",
        "agent_id",
        is_confirmed().alias("is_confirmed"),
        "probability",
    )


def revenue_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of an agent's revenue per confirmed sale, then score the holdout sales."""
    assignments, bookings = read_facts(spark, data_dir)
    train, holdout = _split_at_cutoff(assignments, cutoff)
    path = f"{output_dir(spark, target)}/revenue_model"
    RevenueModel.fit(join_assignments_to_bookings(train, bookings)).save(path)
    predictions = RevenueModel.load(spark, path).predict(
        filter_confirmed_sales(join_assignments_to_bookings(holdout, bookings)),
        Skew.of(holdout, "agent_id"),
    )
    return predictions.select(
        "assignment_id", "booking_id", "agent_id", "total_revenue", "predicted_revenue"
    )


def expected_revenue_ranking(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` agents per request by predicted conversion probability times predicted revenue."""
    agents, assignments, bookings = read_history(spark, data_dir)
    requests = read_requests(spark, data_dir)
    conversion, revenue = run_in_parallel(
        spark,
        lambda: ConversionModel.fit(
            compute_profile_metrics(assignments, bookings), agents
        ),
        lambda: RevenueModel.fit(join_assignments_to_bookings(assignments, bookings)),
    )
    top_agents = top_agents_by_expected_revenue(
        conversion, revenue, agents, distinct_profiles(requests), k
    )
    return join_lookup(
        deduplicate_requests(requests), top_agents, PROFILE_COLUMNS
    ).drop(*PROFILE_COLUMNS)


def destination_affinity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict conversion rates for all agent-destination pairs, including unseen ones, from history before ``cutoff``."""
    agents, assignments, bookings = read_history(spark, data_dir)
    train, _ = _split_at_cutoff(assignments, cutoff)
    return predict_destination_affinities(
        compute_assignment_metrics(train, bookings, ["destination"]), agents
    )


def cold_start_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion rate of agents without history from their rating and tenure."""
    return roster.predict_cold_start_rates(overall_stats(read_history(spark, data_dir)))


def agent_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster agents into segments by rating, tenure, conversion rate and revenue."""
    return roster.segments(overall_stats(read_history(spark, data_dir)), segment_count)


def _split_at_cutoff(
    assignments: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split assignments into those before ``cutoff`` and those on or after it, dropping null ``assigned_at``."""
    is_before_cutoff = F.col("assigned_at") < timestamp_ntz_literal(cutoff)
    return assignments.filter(is_before_cutoff), assignments.filter(~is_before_cutoff)
