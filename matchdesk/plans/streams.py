"""Structured Streaming jobs. When rerun on the same target, they process only new files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchdesk.operators.serving import get_or_create_release
from matchdesk.operators.shortlist import RANKING_COLUMNS
from matchdesk.schemas import ASSIGNMENTS, BASE_TABLES, BOOKINGS, REQUESTS
from matchdesk.sources.scratch import output_dir
from matchdesk.sources.tables import History, read_history, read_table
from matchdesk.streaming.answers import answer_requests
from matchdesk.streaming.demand import track_demand
from matchdesk.streaming.live import answer_live, track_booking_changes
from matchdesk.streaming.outcomes import track_outcomes
from matchdesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_stream
from matchdesk.streaming.running_stats import track_dimension_stats
from matchdesk.streaming.sessions import track_sessions
from matchdesk.streaming.switch import SWITCH_TIME, answer_across_switch


def stream_best_agents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    k: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return the top ``k`` agents for each incoming request, using the latest snapshot in ``target``.

    A snapshot is created first if none exists. To switch to newer statistics, stop the job, publish a
    snapshot with ``stats_snapshot`` or ``refresh_stats``, and restart it.
    """
    target = output_dir(spark, target)
    get_or_create_release(spark, data_dir, target)
    rankings = answer_requests(
        read_stream(spark, data_dir, REQUESTS, pace), target, k, pace
    )
    return rankings.select("request_id", *RANKING_COLUMNS)


def stream_snapshot_switch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    switch_time: datetime = SWITCH_TIME,
) -> DataFrame:
    """Process requests received so far, stop, apply booking changes before ``switch_time``, then process later requests."""
    history = read_history(spark, data_dir)
    changes = read_table(spark, data_dir, BOOKINGS.change_log)
    requests = read_stream(spark, data_dir, REQUESTS)
    return answer_across_switch(
        history, changes, requests, f"{output_dir(spark, target)}/switch", switch_time
    )


def stream_live_ranking(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    k: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Rank agents for incoming requests, using statistics updated from the CDC streams of all three base tables."""
    changes = History(
        *(read_stream(spark, data_dir, table.change_log, pace) for table in BASE_TABLES)
    )
    requests = read_stream(spark, data_dir, REQUESTS, pace)
    rankings = answer_live(
        read_history(spark, data_dir),
        changes,
        requests,
        output_dir(spark, target),
        k,
        pace,
    )
    return rankings.select("request_id", "snapshot_version", *RANKING_COLUMNS)


def stream_dimension_stats(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update agent statistics for all four dimensions as bookings arrive."""
    assignments = read_table(spark, data_dir, ASSIGNMENTS)
    bookings = read_stream(spark, data_dir, BOOKINGS, pace)
    return track_dimension_stats(assignments, bookings, output_dir(spark, target), pace)


def stream_booking_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply booking inserts, updates and deletes to the stored bookings and overall statistics."""
    changes = read_stream(spark, data_dir, BOOKINGS.change_log, pace)
    return track_booking_changes(
        read_history(spark, data_dir), changes, output_dir(spark, target), pace
    )


def stream_request_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming requests per hour and destination, to show where agents are needed."""
    return track_demand(
        read_stream(spark, data_dir, REQUESTS, pace), output_dir(spark, target), pace
    )


def stream_assignment_outcomes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    window_days: int = 14,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the assignment and booking streams to find which assignments converted within ``window_days``."""
    assignments, bookings = (
        read_stream(spark, data_dir, table, pace) for table in (ASSIGNMENTS, BOOKINGS)
    )
    return track_outcomes(
        assignments, bookings, output_dir(spark, target), window_days, pace
    )


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    gap_minutes: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each customer's requests with a maximum gap of ``gap_minutes``, so one agent can handle a session."""
    return track_sessions(
        read_stream(spark, data_dir, REQUESTS, pace),
        output_dir(spark, target),
        gap_minutes,
        pace,
    )
