"""Switch a request stream to a newer statistics snapshot without answering any request twice."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.functions.times import timestamp_ntz_literal
from matchdesk.operators.changes import (
    ChangeSet,
    last_changes,
    merge,
    empty_change_set,
    refresh_snapshot_rows,
)
from matchdesk.operators.serving import (
    Release,
    publish_release,
    publish_history_release,
    snapshot_table,
)
from matchdesk.schemas import AGENTS, ASSIGNMENTS, BOOKINGS
from matchdesk.sources.tables import History
from matchdesk.streaming.answers import answer_requests

# Default cutoff: the second snapshot includes the booking changes made before this time.
SWITCH_TIME = datetime(2081, 1, 15)


def answer_across_switch(
    history: History,
    booking_changes: DataFrame,
    requests: DataFrame,
    target: str,
    switch_time: datetime = SWITCH_TIME,
    while_stopped: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Answer the available requests using snapshot 1, stop, publish snapshot 2, and use it for newer requests.

    An interrupted call resumes based on which snapshots have already been published.
    ``while_stopped`` is called just before the stream restarts. Returns each request's top agent.
    """
    latest_version = snapshot_table(requests.sparkSession, target).latest()
    first_release = (
        publish_history_release(history, target) if latest_version < 1 else None
    )
    if latest_version < 2:
        answer_requests(requests, target, k=1)
        changes = last_changes(
            booking_changes.filter(
                F.col("changed_at") < timestamp_ntz_literal(switch_time)
            ),
            BOOKINGS,
        )
        _publish_incremental_release(history, changes, first_release, target)
    while_stopped()
    return answer_requests(requests, target, k=1).select(
        "request_id", "snapshot_version", "agent_id", "final_score"
    )


def _publish_incremental_release(
    history: History,
    booking_changes: ChangeSet,
    base_release: Release | None,
    target: str,
) -> Release:
    """Publish a snapshot of ``history`` with ``booking_changes`` applied, by adding their delta to ``base_release``.

    A snapshot left by an earlier call may have been built from different tables, so without a
    ``base_release`` for this history the snapshot is fully recomputed.
    """
    if base_release is None:
        return publish_history_release(
            history._replace(bookings=merge(history.bookings, booking_changes)), target
        )
    changes = (
        empty_change_set(history.agents, AGENTS),
        empty_change_set(history.assignments, ASSIGNMENTS),
        booking_changes,
    )
    snapshot_rows, _ = refresh_snapshot_rows(base_release.rows, None, history, changes)
    return publish_release(snapshot_rows, history.agents, target)
