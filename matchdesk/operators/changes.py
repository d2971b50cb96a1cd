"""Apply change logs (CDC) to the base tables and refresh statistics incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS
from matchdesk.operators.relational import get_latest_per_key, union_all
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.operators.stats import build_snapshot_rows
from matchdesk.operators.tallies import (
    MEASURES,
    unpivot_by_dimension,
    negate_metrics,
    compute_profile_metrics,
)
from matchdesk.schemas import BASE_TABLES, Table
from matchdesk.sources.scratch import (
    run_in_parallel,
    is_broadcastable,
    materialize,
    materialize_with_count,
    materialize_lookup,
)
from matchdesk.sources.tables import History

IS_NOT_DELETE = "NOT change_type <=> 'delete'"

_ID_ROW_BYTES = 16


class ChangeSet(NamedTuple):
    """The latest change to each row of a table, plus the changed ids used to filter that table."""

    rows: DataFrame
    ids: DataFrame
    is_broadcast: bool

    def filter(self, rows: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join ``rows`` to the changed ids. Handles skewed and null join keys."""
        join_keys = self.ids.columns
        return (NO_SKEW if self.is_broadcast else Skew.of(rows, *join_keys)).join(
            rows, self.ids, join_keys, how
        )


def last_changes(
    log: DataFrame, table: Table, applied: DataFrame | None = None
) -> ChangeSet:
    """Return the change with the highest ``change_id`` for each id, ignoring timestamps and row order.

    ``applied`` holds the last applied ``change_id`` per id; changes up to and including it are skipped.
    """
    key = table.id_column
    latest = get_latest_per_key(log.drop("changed_at"), [key], "change_id")
    if applied is not None:
        last_applied = applied.selectExpr(
            f"{key} AS applied_to", "change_id AS applied_id"
        )
        latest = latest.join(
            last_applied,
            F.expr(f"{key} = applied_to AND change_id <= applied_id"),
            "left_anti",
        )
    rows, count = materialize_with_count(latest)
    ids = rows.select(key)
    can_broadcast = is_broadcastable(log.sparkSession, count * _ID_ROW_BYTES)
    return ChangeSet(rows, F.broadcast(ids) if can_broadcast else ids, can_broadcast)


def empty_change_set(rows: DataFrame, table: Table) -> ChangeSet:
    """Return a no-op change set matching the schema of ``rows``."""
    empty_df = rows.limit(0).selectExpr("*", "string(NULL) AS change_type")
    return ChangeSet(empty_df, empty_df.select(table.id_column), is_broadcast=True)


def get_latest_change_sets(logs: History) -> list[ChangeSet]:
    """Run :func:`last_changes` for agents, assignments and bookings in parallel."""
    tasks = (partial(last_changes, log, table) for log, table in zip(logs, BASE_TABLES))
    return run_in_parallel(logs.agents.sparkSession, *tasks)


def merge(rows: DataFrame, changes: ChangeSet) -> DataFrame:
    """Apply upserts and deletes: drop all rows with a changed id, then add its latest change unless it is a delete."""
    unchanged = changes.filter(rows, "left_anti")
    return unchanged.unionByName(
        changes.rows.filter(IS_NOT_DELETE).select(*rows.columns)
    )


def merge_history(history: History, changes: Sequence[ChangeSet]) -> History:
    """Apply :func:`merge` to all three tables."""
    return History(*map(merge, history, changes))


def get_affected_assignment_ids(
    history: History, changes: Sequence[ChangeSet]
) -> DataFrame:
    """Return the ids of assignments that changed or whose bookings changed. Only their agents are affected."""
    _, assignments, bookings = changes
    replaced_bookings = bookings.filter(history.bookings, "left_semi")
    return union_all(
        rows.select("assignment_id")
        for rows in (replaced_bookings, bookings.rows, assignments.rows)
    )


def refresh_snapshot_rows(
    snapshot: DataFrame,
    pending: DataFrame | None,
    history: History,
    changes: Sequence[ChangeSet],
) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` to the stored ``snapshot`` of ``history``; return the refreshed rows and the new ``pending``.

    Only affected assignments are aggregated, before and after the changes, and the delta is added to their
    agents' rows. ``pending`` records the current contribution of those assignments, with null metrics if
    they contribute nothing. The next refresh uses it as their previous state, so the result is correct
    whether or not these changes have been merged into the tables in the meantime.
    """
    ids = get_affected_assignment_ids(history, changes)
    if pending is not None:
        ids = ids.union(pending.select("assignment_id"))
    affected_ids = materialize_lookup(ids.dropna().distinct())
    scans = (
        rows.join(affected_ids, "assignment_id", "left_semi")
        for rows in _select_scoring_columns(history)
    )
    facts = run_in_parallel(
        snapshot.sparkSession, *(partial(materialize, scan) for scan in scans)
    )
    metrics = materialize(_aggregate_before_and_after(facts, changes[1:]))

    before, after = (
        metrics.filter(condition).drop("is_after")
        for condition in ("NOT is_after", "is_after")
    )
    if pending is not None:
        before = before.join(pending, "assignment_id", "left_anti").unionByName(
            pending.filter("attempts IS NOT NULL")
        )
    delta = unpivot_by_dimension(after.unionByName(negate_metrics(before)))
    refreshed = build_snapshot_rows(
        union_all([snapshot, delta]), merge(history.agents, changes[0])
    )
    return refreshed, union_all([after, affected_ids])


def _aggregate_before_and_after(
    facts: Sequence[DataFrame], changes: Sequence[ChangeSet]
) -> DataFrame:
    """Aggregate assignments and bookings in both states with one join, by adding ``is_after`` to the join key."""

    def with_state_key(rows: DataFrame, is_after: bool) -> DataFrame:
        return rows.withColumn(
            "assignment_id",
            F.struct("assignment_id", F.lit(is_after).alias("is_after")),
        )

    states = (
        with_state_key(rows, False).unionByName(with_state_key(merge(rows, log), True))
        for rows, log in zip(facts, changes)
    )
    metrics = compute_profile_metrics(*states, keep_unbooked=True, combine_first=True)
    return metrics.select(
        "assignment_id.*", "agent_id", *PROFILE_COLUMNS, "is_booked", *MEASURES
    )


def _select_scoring_columns(history: History) -> tuple[DataFrame, DataFrame]:
    return history.assignments.drop(
        "customer_name", "assigned_at"
    ), history.bookings.drop("package_name", "booked_at")
