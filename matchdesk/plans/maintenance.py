"""Jobs that apply pending changes to the stored tables and statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import PROFILE_COLUMNS, SCORE_COLUMNS
from matchdesk.operators import changes, ratings, serving, shortlist, what_if
from matchdesk.operators.requests import count_requests_by_profile
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import with_rounded_scores
from matchdesk.operators.upkeep import SHORTLISTS_TABLE, PendingTableVersion
from matchdesk.schemas import (
    AGENTS,
    ASSIGNMENTS,
    BASE_TABLES,
    BOOKINGS,
    SERVICE_RATINGS,
    Table,
)
from matchdesk.sources.scratch import run_in_parallel, materialize, output_dir
from matchdesk.sources.store import StoredTable, publishing_together
from matchdesk.sources.tables import (
    History,
    read_change_logs,
    read_history,
    read_requests,
    read_table,
)


def merge_agent_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge hires, profile updates and departures into the stored agents table."""
    return _merge_and_store(spark, data_dir, target, AGENTS)


def merge_assignment_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new assignments, reassignments, corrections and deletions into the stored assignments table."""
    return _merge_and_store(spark, data_dir, target, ASSIGNMENTS)


def merge_booking_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new bookings, status updates, corrections and deletions into the stored bookings table."""
    return _merge_and_store(spark, data_dir, target, BOOKINGS)


def _merge_and_store(
    spark: SparkSession, data_dir: str, target: str | None, table: Table
) -> DataFrame:
    return _merged(spark, data_dir, output_dir(spark, target), table).publish()


def _merged(
    spark: SparkSession, data_dir: str, target: str, table: Table
) -> PendingTableVersion:
    """Return the stored table with its change log applied. Log batches may arrive out of order or be replayed."""
    return PendingTableVersion.open(spark, data_dir, target, table).merged(
        read_table(spark, data_dir, table.change_log)
    )


def refresh_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a snapshot with the three change logs applied, recomputing only the affected agents.

    Starts from the latest snapshot in ``target``, which must match the input tables except for any
    changes applied by its own refresh. If no snapshot exists, one is created first.
    """
    target, history = output_dir(spark, target), read_history(spark, data_dir)
    previous_release, change_sets = run_in_parallel(
        spark,
        lambda: serving.get_or_create_release(spark, data_dir, target),
        lambda: changes.get_latest_change_sets(read_change_logs(spark, data_dir)),
    )
    if previous_release.is_folded:
        raise ValueError(
            "A folded snapshot is not refreshed: merge the changes and run folded_stats_snapshot again."
        )
    snapshot_rows, pending = changes.refresh_snapshot_rows(
        previous_release.rows,
        previous_release.beside.get(serving.PENDING),
        history,
        change_sets,
    )
    agents = changes.merge(history.agents, change_sets[0])
    return serving.publish_release(
        snapshot_rows, agents, target, **{serving.PENDING: pending}
    ).stats


def nightly_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None, k: int = 3
) -> DataFrame:
    """Merge all change logs, refresh ratings and statistics, and write the top ``k`` agents per requested profile.

    The base tables, snapshot and shortlists are committed atomically at the end, so an interrupted run
    changes none of them. ``matchdesk.read_last_refresh`` reads them all as of the same run.
    """
    target, service_ratings = output_dir(spark, target), read_table(
        spark, data_dir, SERVICE_RATINGS
    )
    pending_agents, *pending_facts = run_in_parallel(
        spark,
        *(partial(_merged, spark, data_dir, target, table) for table in BASE_TABLES),
    )
    with publishing_together(spark, target) as token:
        assignments, bookings, request_counts = run_in_parallel(
            spark,
            *(partial(table.publish, token) for table in pending_facts),
            lambda: materialize(
                count_requests_by_profile(read_requests(spark, data_dir))
            ),
        )
        agents, _ = run_in_parallel(
            spark,
            lambda: pending_agents.rerated(
                ratings.aggregate_ratings_by_agent(assignments, service_ratings)
            ).publish(token),
            lambda: _quarantine_ratings(service_ratings, assignments, target),
        )
        release = serving.publish_history_release(
            History(agents, assignments, bookings), target, token
        )
        book = Scorebook.from_snapshot(
            release.stats, agents, request_counts.select(*PROFILE_COLUMNS)
        )
        top_agents = with_rounded_scores(
            shortlist.get_top_agents(book, request_counts, k)
        )
        columns = [
            *request_counts.columns,
            "agent_rank",
            "agent_id",
            "rating",
            *SCORE_COLUMNS,
        ]
        return StoredTable(
            spark, f"{target}/{SHORTLISTS_TABLE}", joint_token=token
        ).replace(top_agents.select(*columns))


def rerank_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profiles get a different top agent once the pending changes are applied."""
    history = read_history(spark, data_dir)
    change_logs = read_change_logs(spark, data_dir)
    requests = read_requests(spark, data_dir)
    before, after, request_counts = run_in_parallel(
        spark,
        lambda: Scorebook.from_history(history, requests),
        lambda: Scorebook.from_history(
            changes.merge_history(history, changes.get_latest_change_sets(change_logs)),
            requests,
        ),
        lambda: materialize(count_requests_by_profile(requests)),
    )
    return what_if.winner_changes(before, after, request_counts)


def refresh_agent_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the stored agents' ratings from customers' service ratings, and quarantine invalid ratings."""
    target = output_dir(spark, target)
    assignments = read_table(spark, data_dir, ASSIGNMENTS)
    service_ratings = read_table(spark, data_dir, SERVICE_RATINGS)
    agent_ratings, _ = run_in_parallel(
        spark,
        lambda: materialize(
            ratings.aggregate_ratings_by_agent(assignments, service_ratings)
        ),
        lambda: _quarantine_ratings(service_ratings, assignments, target),
    )
    updated_agents = ratings.with_updated_ratings(
        read_table(spark, data_dir, AGENTS), agent_ratings
    )
    PendingTableVersion.open(spark, data_dir, target, AGENTS).rerated(
        agent_ratings
    ).publish()
    return updated_agents.select("agent_id", "old_rating", "rating_count", "rating")


def _quarantine_ratings(
    service_ratings: DataFrame, assignments: DataFrame, target: str
) -> None:
    quarantine = StoredTable(
        service_ratings.sparkSession, f"{target}/quarantine/{SERVICE_RATINGS.name}"
    )
    quarantine.replace(ratings.find_invalid_ratings(service_ratings, assignments))
