"""Incrementally maintain stored statistics by applying deltas from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchdesk.operators.stats import SNAPSHOT_ROWS_SCHEMA, SNAPSHOT_SCHEMA
from matchdesk.operators.tallies import (
    MEASURES,
    VALUE_KEY,
    unpivot_by_dimension,
    compute_profile_metrics,
    total,
    with_rates,
)
from matchdesk.schemas import ASSIGNMENTS
from matchdesk.sources.scratch import materialize
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter
from matchdesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_ASSIGNMENT_COLUMNS = (
    "assignment_id",
    "agent_id",
    "communication_method",
    "lead_source",
)


class RunningStats(KeyedTable):
    """Snapshot rows, keyed for lookup by agent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SNAPSHOT_ROWS_SCHEMA, ["agent_id", *VALUE_KEY])

    def add(self, version: int, deltas: DataFrame) -> None:
        """Add per-dimension metric deltas, which may be negative. Only the affected agents' rows are read and written."""
        deltas = total(deltas, *self.keys)
        if self.store.parts(version - 1):
            deltas = materialize(deltas)
            previous = self.read(version - 1, KeyFilter.of(deltas, "agent_id")).select(
                *self.keys, *MEASURES
            )
            deltas = total(previous.unionByName(deltas), *self.keys)
        self.update(version, with_rates(deltas))


def track_dimension_stats(
    assignments: DataFrame,
    bookings: DataFrame,
    target: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return the statistics for all four dimensions from the ``bookings`` stream.

    Each run first writes ``assignments`` sorted by ID, so that a batch reads only the assignments it references.
    """
    spark = bookings.sparkSession
    schema = StructType([ASSIGNMENTS.schema[name] for name in _ASSIGNMENT_COLUMNS])
    stats = RunningStats(spark, f"{target}/dimension_stats")
    assignment_lookup = KeyedTable(
        spark, f"{target}/assignment_owners", schema, ["assignment_id"]
    )
    assignment_lookup.start_with(assignments, assignment_lookup.store.next_number())

    def process_batch(batch: DataFrame, version: int) -> None:
        matched_assignments = assignment_lookup.read(
            matching=KeyFilter.of(batch, "assignment_id")
        )
        stats.add(
            version,
            unpivot_by_dimension(
                compute_profile_metrics(matched_assignments, batch, combine_first=True),
                with_overall=False,
            ),
        )

    run_stream(bookings, process_batch, f"{target}/progress/dimension_stats", trigger)
    return stats.read().select(*SNAPSHOT_SCHEMA.names)
