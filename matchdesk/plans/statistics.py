"""Jobs that aggregate historical agent performance."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import COMMUNICATION, DESTINATION, LAUNCH_LOCATION, LEAD_SOURCE
from matchdesk.operators import catalog, facts, rates, serving, stats
from matchdesk.operators.relational import union_all
from matchdesk.operators.upkeep import PendingTableVersion, base_store
from matchdesk.schemas import BASE_TABLES, BOOKINGS, Table
from matchdesk.sources.scratch import run_in_parallel, output_dir
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import read_facts, read_history, read_table


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assignments, confirmed and cancelled bookings, conversion rate and average revenue per agent."""
    return stats.overall_stats(read_history(spark, data_dir))


def destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, conversions and average revenue per agent and destination."""
    return stats.dimension_stats(*read_facts(spark, data_dir), DESTINATION)


def communication_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts and conversions per agent and communication method."""
    return stats.dimension_stats(*read_facts(spark, data_dir), COMMUNICATION)


def lead_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, conversions and average revenue per agent and lead source."""
    return stats.dimension_stats(*read_facts(spark, data_dir), LEAD_SOURCE)


def launch_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts and conversions per agent and launch location."""
    return stats.dimension_stats(*read_facts(spark, data_dir), LAUNCH_LOCATION)


def register_stats_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the five statistics views for SQL users, and return a summary of each."""
    view_names = stats.register_views(read_history(spark, data_dir))
    return union_all(
        stats.describe_view(spark.table(name), name) for name in view_names
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "matchdesk",
) -> DataFrame:
    """Publish the base tables and five live statistics views in ``database``, then apply the booking changes.

    Returns a summary of each table and view, read from a new SQL session, at the stages ``published``
    and ``changed``. A session that has already read a table needs ``REFRESH TABLE`` to see later changes.
    """
    target = output_dir(spark, target)

    def publish_base_table(table: Table) -> None:
        base_store(spark, target, table).replace(read_table(spark, data_dir, table))
        catalog.publish_table(spark, database, target, table)

    def summarize_catalog(stage: str) -> DataFrame:
        summary = catalog.describe_catalog(
            spark.newSession(), database
        ).toArrow()  # Collects only eight rows.
        return spark.createDataFrame(summary).selectExpr(f"'{stage}' AS stage", "*")

    catalog.create_database(spark, database, target)
    run_in_parallel(
        spark, *(partial(publish_base_table, table) for table in BASE_TABLES)
    )
    catalog.publish_views(spark, database)
    published_summary = summarize_catalog("published")
    PendingTableVersion.open(spark, data_dir, target, BOOKINGS).merged(
        read_table(spark, data_dir, BOOKINGS.change_log)
    ).publish()
    catalog.publish_table(spark, database, target, BOOKINGS)
    return published_summary.union(summarize_catalog("changed"))


def stats_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute all five sets of statistics in one pass and publish them as a new snapshot."""
    return serving.publish_history_release(
        read_history(spark, data_dir), output_dir(spark, target)
    ).stats


def folded_stats_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a case- and accent-insensitive snapshot. Jobs that read it also normalize their requests."""
    return serving.publish_normalized_release(
        read_history(spark, data_dir), output_dir(spark, target)
    ).stats


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agent's assignments with outcome flags, including unassigned agents and unbooked assignments."""
    return facts.agent_history(*read_history(spark, data_dir))


def booked_assignments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a fact table of assignments joined to their bookings, with all four dimensions and the outcome."""
    fact_rows = facts.join_assignments_to_bookings(*read_facts(spark, data_dir)).select(
        *facts.FACT_COLUMNS
    )
    return StoredTable(
        spark, f"{output_dir(spark, target)}/booked_assignments"
    ).replace(fact_rows)


def point_in_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment with its agent's overall statistics as of the assignment time."""
    return rates.stats_at_assignment(*read_facts(spark, data_dir))


def recency_weighted_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2081, 1, 1),
    half_life_days: float = 90.0,
) -> DataFrame:
    """Compute time-decayed conversion rates per agent and destination from assignments before ``as_of``."""
    return rates.recency_weighted_rates(
        *read_facts(spark, data_dir), as_of, half_life_days
    )


def smoothed_conversion_rates(
    spark: SparkSession, data_dir: str, prior_attempts: float = 20.0
) -> DataFrame:
    """Shrink conversion rates towards the dimension value's pooled rate to reduce small-sample noise."""
    return rates.smoothed_rates(*read_facts(spark, data_dir), prior_attempts)


def mix_adjusted_conversion(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each agent's conversion rate, adjusted for the difficulty of their destination mix."""
    return rates.mix_adjusted_rates(read_history(spark, data_dir), iterations)
