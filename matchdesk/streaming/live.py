"""Incrementally maintain the base tables and their statistics from change data capture (CDC) streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchdesk.config import DIMENSIONS, OVERALL, Dimension
from matchdesk.operators.changes import IS_NOT_DELETE, ChangeSet, last_changes, merge
from matchdesk.operators.relational import union_all
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.shortlist import best_agents
from matchdesk.operators.skew import repartition_by_skewed_key, hot_keys
from matchdesk.operators.stats import (
    OVERALL_STATS_COLUMNS,
    SNAPSHOT_ROWS_SCHEMA,
    build_snapshot_from_metrics,
)
from matchdesk.operators.tallies import (
    MEASURES,
    booking_columns,
    compute_booking_metrics,
    unpivot_by_dimension,
    negate_metrics,
    total,
    join_booking_outcomes,
)
from matchdesk.schemas import AGENTS, ASSIGNMENTS, BASE_TABLES, BOOKINGS, Table
from matchdesk.sources.scratch import run_in_parallel, materialize
from matchdesk.sources.tables import History
from matchdesk.streaming.answers import answers_table
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter
from matchdesk.streaming.runner import (
    AVAILABLE_NOW,
    START_VERSION,
    TriggerConfig,
    deduplicate_request_stream,
    union_streams,
    rows_of,
    run_stream,
)
from matchdesk.streaming.running_stats import RunningStats


class LiveHistory:
    """Stored copies of the base tables and their statistics, updated one batch of changes at a time.

    Each row records the ID of the change that wrote it, and deleted rows remain as tombstones. Duplicate
    changes are therefore no-ops, and an older change that arrives late cannot overwrite or restore a row.
    Bookings are also aggregated by assignment into ``outcomes``, so that every lookup uses a table's key.
    Statistics are maintained overall and for each of ``dimensions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ):
        self.spark = spark
        self.dimensions = dimensions
        self.stats = RunningStats(spark, f"{path}/stats")
        self.tables = {
            table.name: KeyedTable(
                spark,
                f"{path}/{table.name}",
                StructType(
                    [
                        column
                        for column in table.change_log.schema
                        if column.name != "changed_at"
                    ]
                ),
                [table.id_column],
            )
            for table in BASE_TABLES
        }
        keys = ["assignment_id", *booking_columns(dimensions)]
        schema = StructType(
            [
                *(BOOKINGS.schema[key] for key in keys),
                *(SNAPSHOT_ROWS_SCHEMA[m] for m in MEASURES),
            ]
        )
        self.outcomes = KeyedTable(spark, f"{path}/outcomes", schema, keys)

    def start_with(self, history: History) -> None:
        """Write the initial tables and their statistics, unless an earlier run already did."""
        if self.stats.store.latest():
            return
        initial_exprs = (
            "*",
            "bigint(NULL) AS change_id",
            "string(NULL) AS change_type",
        )
        initial_loads = zip(self.tables.values(), history)
        *_, hot_agent_keys = run_in_parallel(
            self.spark,
            *(
                partial(table.start_with, df.selectExpr(*initial_exprs))
                for table, df in initial_loads
            ),
            partial(self._start_outcomes, history.bookings),
            partial(hot_keys, history.assignments, "agent_id"),
        )
        joined = self._joined(self.rows(ASSIGNMENTS), self.outcomes.read())
        if self.dimensions:
            # With many agents, a task sees too few rows per agent for partial aggregation to reduce the dimension rows.
            joined = repartition_by_skewed_key(
                joined, "agent_id", hot_agent_keys, spread_by="assignment_id"
            )
        self.stats.add(
            START_VERSION, unpivot_by_dimension(joined, dimensions=self.dimensions)
        )

    def _start_outcomes(self, bookings: DataFrame) -> None:
        """Aggregate and sort the bookings in one shuffle, unless skewed assignment IDs require aggregating first."""
        metrics = (
            compute_booking_metrics(bookings)
            .select(*self.outcomes.columns)
            .dropna(subset="assignment_id")
        )
        if not hot_keys(bookings, "assignment_id"):
            metrics = metrics.repartitionByRange("assignment_id")
        self.outcomes.start_with(total(metrics, *self.outcomes.keys))

    def rows(
        self, table: Table, as_of: int | None = None, matching: KeyFilter | None = None
    ) -> DataFrame:
        """Read a base table with all changes up to version ``as_of`` applied."""
        return (
            self.tables[table.name]
            .read(as_of, matching)
            .filter(IS_NOT_DELETE)
            .select(*table.columns)
        )

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        """Return the statistics at version ``as_of``, equivalent to a full recompute from :meth:`rows`."""
        return build_snapshot_from_metrics(
            self.stats.read(as_of), self.rows(AGENTS, as_of)
        )

    def apply(self, version: int, change_logs: Mapping[str, DataFrame]) -> None:
        """Merge a batch of change logs, keyed by table name, and incrementally update the statistics.

        The affected assignments and their outcomes are read once to derive their new state. The delta between
        their old and new metrics is added to the statistics. No other history is read or written.
        """
        changed_tables = [table for table in BASE_TABLES if table.name in change_logs]
        results = run_in_parallel(
            self.spark,
            *(
                partial(self._merge, version, table, change_logs[table.name])
                for table in changed_tables
            ),
        )
        fact_changes = {
            table.name: result
            for table, result in zip(changed_tables, results)
            if table is not AGENTS
        }
        if not fact_changes:
            return
        affected_ids = (
            df.select("assignment_id")
            for old_rows, changes in fact_changes.values()
            for df in (old_rows, changes.rows)
        )
        key_filter = KeyFilter.of(union_all(affected_ids).dropna(), "assignment_id")
        stored_dfs = self.rows(
            ASSIGNMENTS, version - 1, key_filter
        ), self.outcomes.read(version - 1, key_filter)
        previous = assignments, outcomes = run_in_parallel(
            self.spark, *(partial(materialize, df) for df in stored_dfs)
        )

        if ASSIGNMENTS.name in fact_changes:
            assignments = merge(assignments, fact_changes[ASSIGNMENTS.name][1])
        if BOOKINGS.name in fact_changes:
            old_rows, changes = fact_changes[BOOKINGS.name]
            added, retracted = (
                compute_booking_metrics(df.filter(IS_NOT_DELETE))
                for df in (changes.rows, old_rows)
            )
            metric_dfs = [outcomes, added, negate_metrics(retracted)]
            outcomes = materialize(
                total(
                    union_all(metric_dfs).dropna(subset="assignment_id"),
                    *self.outcomes.keys,
                )
            )
            self.outcomes.update(version, outcomes)
        self.stats.add(
            version,
            self._tallies(assignments, outcomes).unionByName(
                negate_metrics(self._tallies(*previous))
            ),
        )

    def _merge(
        self, version: int, table: Table, change_log: DataFrame
    ) -> tuple[DataFrame, ChangeSet]:
        """Upsert the changes that are newer than the stored rows. Return the replaced rows and the applied changes."""
        keyed_table = self.tables[table.name]
        key = table.id_column
        old_rows = materialize(
            keyed_table.read(version - 1, KeyFilter.of(change_log, key))
        )
        changes = last_changes(
            change_log, table, applied=old_rows.filter("change_id IS NOT NULL")
        )
        keyed_table.update(version, changes.rows)
        return old_rows.join(changes.ids, key, "left_semi"), changes

    def _tallies(self, assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
        return unpivot_by_dimension(
            self._joined(assignments, outcomes), dimensions=self.dimensions
        )

    @staticmethod
    def _joined(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
        return join_booking_outcomes(
            assignments, outcomes.filter("attempts > 0"), keep_unbooked=True
        )


def track_booking_changes(
    history: History,
    changes: DataFrame,
    target: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge a stream of booking changes into stored history, and return each agent's updated overall statistics."""
    live = LiveHistory(changes.sparkSession, f"{target}/tracked", dimensions=())
    live.start_with(history)
    run_stream(
        changes,
        lambda batch, version: live.apply(version, {BOOKINGS.name: batch}),
        f"{target}/progress/tracked",
        trigger,
    )
    overall = (
        live.snapshot()
        .filter(f"dimension = '{OVERALL}'")
        .withColumnRenamed("attempts", "total_assignments")
    )
    return overall.select("agent_id", *OVERALL_STATS_COLUMNS)


def answer_live(
    history: History,
    changes: History,
    requests: DataFrame,
    target: str,
    k: int,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Answer streamed requests using statistics maintained from three change streams, and return all answers.

    As with live views, ordering is by processing time, at micro-batch granularity: a request sees changes
    from its own and earlier batches, but not later ones. ``changed_at`` and ``requested_at`` are ignored,
    so ``trigger`` determines the granularity. Answers are never revised. A single change can shift a
    maximum and therefore every score, so scores are rebuilt whenever requests follow changes.
    """
    spark = requests.sparkSession
    live, answers = LiveHistory(spark, f"{target}/live"), answers_table(
        spark, f"{target}/live"
    )
    live.start_with(history)
    scorebook = None

    def process_batch(batch: DataFrame, version: int) -> None:
        nonlocal scorebook
        row_counts = batch.select(
            *(F.count(name).alias(name) for name in batch.columns)
        ).first()
        change_logs = {
            name: rows_of(batch, name) for name in History._fields if row_counts[name]
        }
        if change_logs:
            live.apply(version, change_logs)
            scorebook = None
        if row_counts["requests"]:
            scorebook = scorebook or Scorebook.from_snapshot(
                materialize(live.snapshot(version)), live.rows(AGENTS, version)
            )
            rankings = best_agents(scorebook, rows_of(batch, "requests"), k)
            answers.append(
                rankings.withColumn("snapshot_version", F.lit(version)), version
            )

    combined_stream = union_streams(
        {**changes._asdict(), "requests": deduplicate_request_stream(requests)}
    )
    run_stream(combined_stream, process_batch, f"{target}/progress/live", trigger)
    return answers.read()
