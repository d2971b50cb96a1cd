"""Jobs that explain rankings and evaluate the scoring model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import (
    DIMENSIONS,
    EXAMPLE_REQUEST,
    HOLDOUT_START,
    SCORE_COLUMNS,
    Request,
)
from matchdesk.operators import backtest, defaults, insights, shortlist, what_if
from matchdesk.operators.requests import (
    distinct_profiles,
    deduplicate_requests,
    count_requests_by_profile,
)
from matchdesk.operators.scorebook import Scorebook, read_scorebook_and_requests
from matchdesk.operators.single_request import rank_leave_one_quarter_out
from matchdesk.operators.stats import snapshot
from matchdesk.schemas import WEIGHT_SETS
from matchdesk.sources.scratch import materialize
from matchdesk.sources.tables import read_history, read_requests, read_table


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of agents with no history, and their best and worst ranks across requests."""
    history = read_history(spark, data_dir)
    stats = materialize(snapshot(history))
    profiles = distinct_profiles(read_requests(spark, data_dir))
    return defaults.rank_cold_start_agents(
        Scorebook.from_snapshot(stats, history.agents, profiles), stats, profiles
    )


def unseen_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a dimension value unseen in history, and the agent selected using default scores."""
    book, requests = read_scorebook_and_requests(spark, data_dir)
    winners = shortlist.get_top_agents(
        book, defaults.find_profiles_with_unseen_values(book, book.profiles), 1
    )
    flag_columns = [f"unseen_{dimension.name}" for dimension in DIMENSIONS]
    return shortlist.join_rankings_to_requests(
        deduplicate_requests(requests), winners
    ).select("request_id", *flag_columns, "agent_id", *SCORE_COLUMNS)


def explain_best_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five weighted component scores of each profile's winner and runner-up."""
    book, _ = read_scorebook_and_requests(spark, data_dir)
    return insights.winning_margins(book, book.profiles)


def weight_set_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alternative weights and default scores, and report which profiles get a different top agent."""
    book, _ = read_scorebook_and_requests(spark, data_dir)
    return what_if.find_winners_by_weight_set(
        book, book.profiles, read_table(spark, data_dir, WEIGHT_SETS)
    )


def agent_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests for which each agent ranks first, alongside their historical workload."""
    history = read_history(spark, data_dir)
    request_counts = materialize(
        count_requests_by_profile(read_requests(spark, data_dir))
    )
    return insights.compute_request_load(
        Scorebook.from_history(history, request_counts),
        request_counts,
        history.assignments,
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of agents' final scores for each profile, to show where good matches are scarce."""
    book, _ = read_scorebook_and_requests(spark, data_dir)
    return insights.score_quantiles(book, book.profiles)


def rank_stability(
    spark: SparkSession, data_dir: str, request: Request = EXAMPLE_REQUEST
) -> DataFrame:
    """Measure the stability of one request's ranking by reranking with each quarter of history left out."""
    return rank_leave_one_quarter_out(read_history(spark, data_dir), request)


def backtest_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Score assignments on or after ``cutoff`` using only earlier history, alongside their actual outcomes."""
    return backtest.score_holdout_bookings(read_history(spark, data_dir), cutoff)


def backtest_auc(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute the holdout ROC AUC of the final score and each sub-score for predicting confirmed bookings."""
    return backtest.compute_roc_auc(backtest_scores(spark, data_dir, cutoff))


def backtest_calibration(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    band_width: int = 5,
) -> DataFrame:
    """Compute the observed holdout conversion rate for each band of the final score."""
    return backtest.compute_calibration(
        backtest_scores(spark, data_dir, cutoff), band_width
    )


def routing_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assigned agents with those the model would select, by month."""
    return backtest.regret_by_month(read_history(spark, data_dir))
