"""Join streaming assignments to streaming bookings.

Without a watermark, a stream-stream join would keep every row of both streams in state indefinitely,
and could not emit assignments that have no booking. Instead, the outcomes table serves as the
assignment state, and a booking is buffered only until its assignment arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchdesk.functions.outcomes import is_confirmed
from matchdesk.operators.relational import union_all
from matchdesk.operators.skew import hot_keys, join_to_parents
from matchdesk.operators.tallies import sum_measures
from matchdesk.schemas import ID, TIME, struct
from matchdesk.sources.scratch import run_in_parallel, materialize, materialize_lookup
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter
from matchdesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    union_streams,
    rows_of,
    run_stream,
)

OUTCOME_SCHEMA = struct(
    assignment_id=ID,
    agent_id=ID,
    assigned_at=TIME,
    timely_bookings=LongType(),
    timely_confirmed=LongType(),
    first_booked_at=TIME,
)
_UNMATCHED_BOOKINGS_SCHEMA = struct(
    assignment_id=ID, booked_at=TIME, bookings=LongType(), confirmed=LongType()
)
_ASSIGNMENT_COLUMNS = ["assignment_id", "agent_id", "assigned_at"]


def track_outcomes(
    assignments: DataFrame,
    bookings: DataFrame,
    target: str,
    window_days: int,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of booking counts within ``window_days`` after each timestamped assignment."""
    spark = assignments.sparkSession
    outcomes = KeyedTable(
        spark, f"{target}/outcomes", OUTCOME_SCHEMA, ["assignment_id"]
    )
    buffer = KeyedTable(
        spark,
        f"{target}/waiting_bookings",
        _UNMATCHED_BOOKINGS_SCHEMA,
        ["assignment_id", "booked_at"],
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        known_assignments, pending_bookings, buffered = (
            rows_of(batch, "assigned"),
            rows_of(batch, "booked"),
            None,
        )
        if outcomes.store.parts(version - 1):
            key_filter = KeyFilter.of(
                union_all([known_assignments, pending_bookings]), "assignment_id"
            )
            buffered = materialize(buffer.read(version - 1, matching=key_filter))
            known_assignments = materialize(
                union_all(
                    [known_assignments, outcomes.read(version - 1, matching=key_filter)]
                )
            )
            pending_bookings = pending_bookings.unionByName(buffered)
        run_in_parallel(
            spark,
            lambda: outcomes.update(
                version,
                _with_timely_bookings(known_assignments, pending_bookings, window_days),
            ),
            lambda: buffer.update(
                version,
                _aggregate_unmatched_bookings(pending_bookings, known_assignments),
                removed=buffered,
            ),
        )

    streams = {
        "assigned": assignments.filter("assigned_at IS NOT NULL").select(
            *_ASSIGNMENT_COLUMNS
        ),
        "booked": bookings.dropna(subset=buffer.keys).select(
            *buffer.keys,
            F.expr("1L AS bookings"),
            is_confirmed().cast("bigint").alias("confirmed"),
        ),
    }
    run_stream(
        union_streams(streams), process_batch, f"{target}/progress/outcomes", trigger
    )
    return outcomes.read()


def _with_timely_bookings(
    assignments: DataFrame, bookings: DataFrame, window_days: int
) -> DataFrame:
    """Add the bookings made within ``window_days`` to each assignment's existing counts, if any."""
    timely_bookings = (
        join_to_parents(
            bookings,
            assignments.select(*_ASSIGNMENT_COLUMNS),
            "assignment_id",
            hot_keys(bookings, "assignment_id"),
        )
        .filter(
            f"booked_at BETWEEN assigned_at AND assigned_at + INTERVAL {window_days} DAYS"
        )
        .selectExpr(
            *_ASSIGNMENT_COLUMNS,
            "bookings AS timely_bookings",
            "confirmed AS timely_confirmed",
            "booked_at AS first_booked_at",
        )
    )
    return (
        union_all([assignments, timely_bookings])
        .groupBy(*_ASSIGNMENT_COLUMNS)
        .agg(
            *sum_measures(["timely_bookings", "timely_confirmed"]),
            F.min("first_booked_at").alias("first_booked_at"),
        )
    )


def _aggregate_unmatched_bookings(
    bookings: DataFrame, assignments: DataFrame
) -> DataFrame:
    missing_ids = (
        bookings.select("assignment_id")
        .distinct()
        .join(assignments.hint("merge"), "assignment_id", "left_anti")
    )
    unmatched = bookings.join(
        materialize_lookup(missing_ids), "assignment_id", "left_semi"
    )
    return unmatched.groupBy("assignment_id", "booked_at").agg(
        *sum_measures(["bookings", "confirmed"])
    )
