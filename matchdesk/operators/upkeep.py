"""Maintain a target's copy of a base table, along with the state that makes updates idempotent.

The state lives in side tables that are committed atomically with the rows and reset by a full load:

* ``applied``: the last change that upserted or deleted each ID, so older changes are ignored.
* ``recorded``: the original assignments made for requests, so no request is assigned twice.
* ``listed_ratings``: agent ratings as loaded or updated, before customer ratings overrode them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchdesk.operators.changes import last_changes, merge
from matchdesk.operators.ratings import with_updated_ratings
from matchdesk.operators.relational import union_all
from matchdesk.operators.serving import snapshot_table
from matchdesk.operators.stats import select_public_stats
from matchdesk.schemas import ASSIGNMENTS, BASE_TABLES, REQUESTS, Table
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import read_table

# The table of top agents per profile, which a full refresh writes last.
SHORTLISTS_TABLE = "profile_shortlists"


def read_last_refresh(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Return the last full refresh's base tables, snapshot and shortlists by name, ignoring later writes."""
    completed_versions = StoredTable(spark, f"{target}/{SHORTLISTS_TABLE}").versions()
    if not completed_versions:
        raise FileNotFoundError(f"No full refresh has finished in {target}")

    def read_as_of_refresh(store: StoredTable) -> DataFrame:
        return store.read_parts(
            [
                version
                for version in store.versions()
                if version.token == completed_versions[-1].token
            ]
        )

    tables = {
        table.name: read_as_of_refresh(base_store(spark, target, table)).select(
            *table.columns
        )
        for table in BASE_TABLES
    }
    stats = select_public_stats(read_as_of_refresh(snapshot_table(spark, target)))
    return {
        **tables,
        "stats_snapshot": stats,
        SHORTLISTS_TABLE: spark.read.parquet(completed_versions[-1].path),
    }


def base_store(
    spark: SparkSession, target: str, table: Table, joint_token: str | None = None
) -> StoredTable:
    """Return the store for a base table. Assignments also have a ``request_id``, which is null for older history."""
    extra_fields = [REQUESTS.schema["request_id"]] if table is ASSIGNMENTS else []
    return StoredTable(
        spark,
        f"{target}/{table.name}",
        StructType([*table.schema, *extra_fields]),
        joint_token,
    )


def read_recorded_assignments(store: StoredTable) -> DataFrame:
    """Read the assignments made for requests since the last full load, as originally recorded."""
    appended = store.read_parts(
        [part for part in store.parts() if part.kind == "added"]
    )
    existing = store.side_tables().get("recorded")
    return appended if existing is None else appended.unionByName(existing)


@dataclass(frozen=True)
class PendingTableVersion:
    """A base table's rows and side tables, pending commit to ``target`` as version ``number``."""

    table: Table
    target: str
    number: int
    rows: DataFrame
    records: Mapping[str, DataFrame]

    @staticmethod
    def open(
        spark: SparkSession, data_dir: str, target: str, table: Table
    ) -> PendingTableVersion:
        """Open the stored table, falling back to the input table in ``data_dir`` if no version exists."""
        store = base_store(spark, target, table)
        next_version = store.next_number()
        if not store.latest():
            return PendingTableVersion(
                table, target, next_version, read_table(spark, data_dir, table), {}
            )
        recorded = (
            {"recorded": read_recorded_assignments(store)}
            if table is ASSIGNMENTS
            else {}
        )
        return PendingTableVersion(
            table, target, next_version, store.read(), store.side_tables() | recorded
        )

    def merged(self, change_log: DataFrame) -> PendingTableVersion:
        """Return a copy with ``change_log`` merged in, skipping stale and already applied changes."""
        key = self.table.id_column
        side_tables = dict(self.records)
        changes = last_changes(change_log, self.table, side_tables.get("applied"))
        for name in side_tables.keys() & {"applied", "listed_ratings"}:
            side_tables[name] = side_tables[name].join(changes.ids, key, "left_anti")
        previously_applied = (
            [side_tables["applied"]] if "applied" in side_tables else []
        )
        side_tables["applied"] = union_all(
            [*previously_applied, changes.rows.select(key, "change_id")]
        )
        if "recorded" in side_tables:
            request_ids = side_tables["recorded"].select(key, "request_id")
            changes = changes._replace(rows=changes.rows.join(request_ids, key, "left"))
        return replace(self, rows=merge(self.rows, changes), records=side_tables)

    def rerated(self, agent_ratings: DataFrame) -> PendingTableVersion:
        """Return a copy with each agent's mean customer rating, restoring the listed rating for agents with none."""
        agents = self.rows
        if "listed_ratings" in self.records:
            listed_ratings = self.records["listed_ratings"].selectExpr(
                "agent_id", "struct(rating) AS listed"
            )
            restored_rating = F.expr("if(listed IS NULL, rating, listed.rating)")
            agents = agents.join(listed_ratings, "agent_id", "left").withColumn(
                "rating", restored_rating
            )
        side_tables = {
            **self.records,
            "listed_ratings": agents.select("agent_id", "rating"),
        }
        return replace(
            self,
            rows=with_updated_ratings(agents, agent_ratings).select(*self.rows.columns),
            records=side_tables,
        )

    def publish(self, joint_token: str | None = None) -> DataFrame:
        """Commit the rows and side tables, and return the stored table. Fails on concurrent modification."""
        store = base_store(self.rows.sparkSession, self.target, self.table, joint_token)
        store.expect_next(self.number)
        return store.replace(self.rows, self.number, beside=self.records).select(
            *self.table.columns
        )
