"""Sessionize streaming requests by customer, using an inactivity gap.

Spark's session windows emit a session only once a watermark has closed it, and drop later data.
Here a late request must still count and may merge two sessions, so sessions are kept in a
stored table and each batch is merged into the existing sessions of its customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchdesk.operators.relational import union_all
from matchdesk.schemas import ID, TEXT, TIME, struct
from matchdesk.sources.scratch import materialize
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter
from matchdesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_request_stream,
    run_stream,
)

SESSION_SCHEMA = struct(
    customer_name=TEXT,
    first_at=TIME,
    last_at=TIME,
    request_count=LongType(),
    first_request_id=ID,
)


def merge_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's partial sessions that are at most ``gap_minutes`` apart.

    Partial sessions starting in the same ``gap_minutes`` time bucket always belong together, so they are
    pre-aggregated. The window then sees at most one row per bucket, however many requests share a customer name.
    """
    aggregations = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.expr("sum(request_count) AS request_count"),
        F.expr(
            "min((first_at, first_request_id)).first_request_id AS first_request_id"
        ),
    ]
    time_bucket = F.expr(
        f"floor((unix_date(date(first_at)) * 1440L + hour(first_at) * 60 + minute(first_at)) / {gap_minutes})"
    )
    window_spec = "PARTITION BY customer_name ORDER BY first_at"
    max_previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        partial_sessions.groupBy("customer_name", time_bucket.alias("slot"))
        .agg(*aggregations)
        .selectExpr(
            "*",
            f"first_at > {max_previous_end} + INTERVAL {gap_minutes} MINUTES AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS session")
        .groupBy("customer_name", "session")
        .agg(*aggregations)
        .drop("session")
    )


def track_sessions(
    requests: DataFrame,
    target: str,
    gap_minutes: int,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return the sessions table, ignoring requests without a customer name or timestamp."""
    sessions = KeyedTable(
        requests.sparkSession,
        f"{target}/sessions",
        SESSION_SCHEMA,
        ["customer_name", "first_at"],
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        partial_sessions = batch.selectExpr(
            "customer_name",
            "requested_at AS first_at",
            "requested_at AS last_at",
            "1L AS request_count",
            "request_id AS first_request_id",
        )
        if not sessions.store.parts(version - 1):
            sessions.update(version, merge_sessions(partial_sessions, gap_minutes))
            return
        previous = materialize(
            sessions.read(version - 1, KeyFilter.of(batch, "customer_name"))
        )
        merged = materialize(
            merge_sessions(union_all([previous, partial_sessions]), gap_minutes)
        )
        changed = merged.join(previous, SESSION_SCHEMA.names, "left_anti")
        sessions.update(
            version, changed, removed=previous.join(merged, sessions.keys, "left_anti")
        )

    valid_requests = requests.filter("requested_at IS NOT NULL AND customer_name != ''")
    stream = deduplicate_request_stream(
        valid_requests.select("request_id", "customer_name", "requested_at")
    )
    run_stream(stream, process_batch, f"{target}/progress/sessions", trigger)
    return sessions.read()
