"""Case- and accent-insensitive statistics and profiles.

Normalization runs in Python, so it is applied once per distinct value. History is first aggregated by
raw value in the JVM, and the aggregates of values with the same normalized form are then summed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import CANCELLED, CONFIRMED, PROFILE_COLUMNS, Request
from matchdesk.functions.text import normalize_string, normalize_text
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.skew import join_lookup
from matchdesk.operators.stats import build_snapshot_rows
from matchdesk.operators.tallies import STATS_KEY, compute_dimension_metrics, total
from matchdesk.sources.scratch import materialize, materialize_lookup
from matchdesk.sources.tables import History


def build_normalized_snapshot_rows(history: History) -> tuple[DataFrame, DataFrame]:
    """Return snapshot rows built from normalized statuses and values, plus the raw-to-normalized value lookup."""
    status_lookup = _build_normalization_lookup(history.bookings, "booking_status")
    canonical_status = F.coalesce(
        *(
            F.when(F.col("folded") == normalize_string(status), status)
            for status in (CONFIRMED, CANCELLED)
        )
    )
    bookings = history.bookings.join(
        status_lookup, "booking_status", "left"
    ).withColumn("booking_status", canonical_status)
    raw = materialize(
        total(compute_dimension_metrics(history.assignments, bookings), *STATS_KEY)
    )
    value_lookup = _build_normalization_lookup(raw, "dimension_value")
    normalized = raw.join(value_lookup, "dimension_value", "left").withColumn(
        "dimension_value", F.col("folded")
    )
    return build_snapshot_rows(normalized, history.agents), value_lookup


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize the four dimension columns of ``requests``."""
    normalized_names = {name: f"folded_{name}" for name in PROFILE_COLUMNS}
    profiles = distinct_profiles(requests).withColumns(
        {normalized_names[name]: normalize_text(name) for name in PROFILE_COLUMNS}
    )
    joined = join_lookup(requests, profiles, PROFILE_COLUMNS)
    return joined.select(
        *(
            F.col(normalized_names.get(column, column)).alias(column)
            for column in requests.columns
        )
    )


def normalize_request(request: Request) -> Request:
    """Return a copy of ``request`` with its four dimension values normalized."""
    return replace(
        request,
        **{
            name: normalize_string(value)
            for name in PROFILE_COLUMNS
            if (value := getattr(request, name))
        },
    )


def _build_normalization_lookup(df: DataFrame, column: str) -> DataFrame:
    return materialize_lookup(
        df.select(column).distinct().withColumn("folded", normalize_text(column))
    )
