"""Precomputed statistics and rankings, used to serve requests without reading the history tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import (
    PROFILE_COLUMNS,
    SCORE_COLUMNS,
    DEFAULT_WEIGHTS,
    Request,
    Weights,
)
from matchdesk.operators.folding import build_normalized_snapshot_rows
from matchdesk.operators.full_rankings import compute_full_rankings
from matchdesk.operators.requests import deduplicate_requests, count_requests_by_profile
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.skew import Skew
from matchdesk.operators.stats import (
    SNAPSHOT_ROWS_SCHEMA,
    build_snapshot_rows_from_history,
    select_public_stats,
)
from matchdesk.schemas import AGENTS
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import History, read_history

# Snapshot side tables: SPELLINGS marks it as normalized; PENDING holds applied changes not yet in the base tables.
SPELLINGS, PENDING = "spellings", "pending"


class Release(NamedTuple):
    """A snapshot version: its stored rows, the roster it was built for, and its side tables."""

    version: int
    rows: DataFrame
    agents: DataFrame
    beside: Mapping[str, DataFrame]

    @property
    def stats(self) -> DataFrame:
        return select_public_stats(self.rows)

    @property
    def is_folded(self) -> bool:
        """Whether values are normalized for case and accents. If so, request values must be normalized too."""
        return SPELLINGS in self.beside


def snapshot_table(
    spark: SparkSession, target: str, joint_token: str | None = None
) -> StoredTable:
    """Return the snapshot table in ``target``. Each version has its own directory, partitioned by dimension."""
    return StoredTable(
        spark, f"{target}/stats_snapshot", SNAPSHOT_ROWS_SCHEMA, joint_token
    )


def publish_release(
    rows: DataFrame,
    agents: DataFrame,
    target: str,
    joint_token: str | None = None,
    **beside: DataFrame,
) -> Release:
    """Write snapshot rows and their roster as the next version, and return the release read back from storage."""
    snapshots = snapshot_table(rows.sparkSession, target, joint_token)
    version = snapshots.next_number()
    snapshots.replace(
        rows, version, partition_by=["dimension"], beside={"roster": agents, **beside}
    )
    return _read_release(snapshots, version)


def publish_history_release(
    history: History, target: str, joint_token: str | None = None
) -> Release:
    """Build a snapshot of the base tables and publish it."""
    return publish_release(
        build_snapshot_rows_from_history(history), history.agents, target, joint_token
    )


def publish_normalized_release(history: History, target: str) -> Release:
    """Build a case- and accent-insensitive snapshot and publish it marked as normalized."""
    rows, spellings = build_normalized_snapshot_rows(history)
    return publish_release(rows, history.agents, target, **{SPELLINGS: spellings})


def get_latest_release(spark: SparkSession, target: str) -> Release | None:
    """Return the latest release in ``target``, or None if there is none."""
    snapshots = snapshot_table(spark, target)
    return (
        _read_release(snapshots, version) if (version := snapshots.latest()) else None
    )


def _read_release(snapshots: StoredTable, version: int) -> Release:
    side_tables = snapshots.side_tables(version, roster=AGENTS.schema)
    return Release(
        version, snapshots.read(version), side_tables.pop("roster"), side_tables
    )


def get_or_create_release(spark: SparkSession, data_dir: str, target: str) -> Release:
    """Return the latest release in ``target``, reading ``data_dir`` to publish one only if none exists."""
    return get_latest_release(spark, target) or publish_history_release(
        read_history(spark, data_dir), target
    )


def build_profile_rankings(
    scorebook: Scorebook, requests: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build the full ranking for each distinct profile in ``requests``, with the profile's request count."""
    return compute_full_rankings(
        scorebook, count_requests_by_profile(requests), weights
    )


def rank_requests(rankings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join deduplicated requests to the output of :func:`build_profile_rankings`: one row per request and agent."""
    distinct_requests = deduplicate_requests(requests, "customer_name")
    joined = Skew.of(requests, *PROFILE_COLUMNS).join(
        distinct_requests, rankings, PROFILE_COLUMNS, null_safe=True
    )
    return joined.select(
        "request_id", "agent_rank", "customer_name", "agent_id", *SCORE_COLUMNS
    )


def rankings_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that stores one full ranking per profile."""
    return StoredTable(
        spark, f"{target}/profile_rankings", layout={"compression": "zstd"}
    )


def read_stored_ranking(
    spark: SparkSession, target: str, request: Request
) -> DataFrame:
    """Read a request's stored ranking in rank order. The result is empty if its profile was not ranked."""
    rankings = rankings_table(spark, target).read()
    for column in PROFILE_COLUMNS:
        rankings = rankings.filter(F.col(column).eqNullSafe(getattr(request, column)))
    return rankings.orderBy("agent_rank")
