"""Append assigned requests to the stored assignment history with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.functions.text import exceeds_limits
from matchdesk.operators.relational import number_rows, union_all
from matchdesk.operators.requests import deduplicate_requests
from matchdesk.operators.upkeep import base_store, read_recorded_assignments
from matchdesk.schemas import ASSIGNMENTS
from matchdesk.sources.store import StoredTable

_MAX_ID = 2**63 - 1


def open_assignments(assignments: DataFrame, target: str) -> StoredTable:
    """Open the assignments table under ``target``, initializing it from ``assignments`` on first use."""
    store = base_store(assignments.sparkSession, target, ASSIGNMENTS)
    if not store.latest():
        store.replace(assignments)
    return store


def validate_requests(requests: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine requests over the assignments table's text limits; return distinct valid and quarantined requests."""
    too_long = exceeds_limits(ASSIGNMENTS.text_limits)
    quarantine = StoredTable(
        requests.sparkSession, f"{target}/quarantine/overlong_requests"
    )
    valid_requests = deduplicate_requests(
        requests.filter(~too_long), "customer_name", "requested_at"
    )
    return valid_requests, quarantine.replace(requests.filter(too_long).distinct())


def filter_unassigned_requests(store: StoredTable, requests: DataFrame) -> DataFrame:
    """Return the requests that have no recorded assignment."""
    return requests.join(
        read_recorded_assignments(store).select("request_id"), "request_id", "left_anti"
    )


def record_assignments(
    store: StoredTable, assigned_requests: DataFrame, numbered_for: int | None = None
) -> DataFrame:
    """Append the ``assigned_requests`` not yet in the store, allocating unused ids in request id order.

    Each row includes its request id, so one write both adds the assignment and marks the request as processed.
    Returns the appended rows, which keep all columns of ``assigned_requests``.

    If the rows are already filtered to unrecorded requests and have a 1-based ``position``, pass the store's
    next version at the time of filtering as ``numbered_for``. They are committed as that version or not at all.
    """
    version = numbered_for or store.next_number()
    existing = store.read()
    new_requests = (
        assigned_requests
        if numbered_for
        else number_rows(
            filter_unassigned_requests(store, assigned_requests),
            ["request_id"],
            "position",
        )
    )
    count = new_requests.count()
    # Include the ids of deleted assignments so that they are never reused.
    used_ids = union_all(
        df.select("assignment_id") for df in (existing, *store.side_tables().values())
    )
    new_id = (
        F.col("position")
        - 1
        + F.lit(find_free_id_range_start(used_ids, count) if count else None).cast(
            "bigint"
        )
    )
    new_assignments = new_requests.withColumns(
        {"assignment_id": new_id, "assigned_at": F.col("requested_at")}
    ).drop("position")
    if count:
        store.expect_next(version)
        store.append(new_assignments.select(*existing.columns), version)
    return new_assignments


def find_free_id_range_start(assignments: DataFrame, count: int) -> int:
    """Return the first of ``count`` consecutive unused ids: after the maximum id, or in a gap if that would overflow."""
    max_used_id = assignments.selectExpr("coalesce(max(assignment_id), 0)").first()[0]
    if max_used_id + count <= _MAX_ID:
        return max_used_id + 1
    block_bits = count.bit_length()
    used_blocks = assignments.selectExpr(
        f"shiftright(assignment_id, {block_bits}) AS block"
    ).distinct()
    free_blocks = used_blocks.selectExpr("block - 1 AS block").join(
        used_blocks, "block", "left_anti"
    )
    return free_blocks.selectExpr("max(block)").first()[0] << block_bits
