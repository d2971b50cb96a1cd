"""Data ingestion and validation jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import EXAMPLE_REQUEST, Request
from matchdesk.operators import audits, loading
from matchdesk.operators.relational import union_all
from matchdesk.operators.requests import REQUEST_CHECKS, check_requests
from matchdesk.operators.single_request import rank_for_request
from matchdesk.operators.stats import register_views
from matchdesk.schemas import (
    AGENTS,
    ASSIGNMENTS,
    BASE_TABLES,
    BOOKINGS,
    REQUESTS,
    SCRIPT_LINES,
)
from matchdesk.sources.scratch import run_in_parallel, materialize, output_dir
from matchdesk.sources.scripts import read_script_files, tuple_fields
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import (
    History,
    read_checked,
    read_history,
    read_table,
    table_path,
)


def import_scripts(
    spark: SparkSession,
    data_dir: str,
    agents: str | None = None,
    assignments: str | None = None,
    bookings: str | None = None,
) -> DataFrame:
    """Create the ``script_lines`` input table from SQL scripts, given per table as a file, directory or glob."""
    paths = {
        table.name: path
        for table, path in zip(BASE_TABLES, (agents, assignments, bookings))
        if path
    }
    if not paths:
        raise ValueError("Name the scripts of at least one table.")
    read_script_files(spark, paths).write.parquet(table_path(data_dir, SCRIPT_LINES))
    return read_table(spark, data_dir, SCRIPT_LINES)


def scripts_to_ranking(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    request: Request = EXAMPLE_REQUEST,
) -> DataFrame:
    """Load the three scripts, register the statistics views, and write the ranking of all agents for one request.

    Every step publishes a complete table, so an interrupted run can safely be restarted.
    """
    target, lines = output_dir(spark, target), read_table(spark, data_dir, SCRIPT_LINES)
    *tables, _ = run_in_parallel(
        spark,
        *(partial(loading.load_table, lines, table, target) for table in BASE_TABLES),
        lambda: StoredTable(spark, f"{target}/quarantine/unknown_table").replace(
            loading.reject_unknown_table_tuples(lines)
        ),
    )
    history = History(*tables)
    register_views(history)
    return (
        StoredTable(spark, f"{target}/ranking")
        .replace(rank_for_request(history, request))
        .orderBy("agent_rank")
    )


def load_agents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the agents table with the scripts' valid tuples, and quarantine invalid ones."""
    return loading.load_table(
        read_table(spark, data_dir, SCRIPT_LINES), AGENTS, output_dir(spark, target)
    )


def load_assignments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the assignments table with the scripts' valid tuples, and quarantine invalid ones."""
    return loading.load_table(
        read_table(spark, data_dir, SCRIPT_LINES),
        ASSIGNMENTS,
        output_dir(spark, target),
    )


def load_bookings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the bookings table with the scripts' valid tuples, keeping duplicates, and quarantine invalid ones."""
    return loading.load_table(
        read_table(spark, data_dir, SCRIPT_LINES), BOOKINGS, output_dir(spark, target)
    )


def load_tuple_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tuples of any script into fields without a table schema, and flag malformed tuples."""
    return tuple_fields(read_table(spark, data_dir, SCRIPT_LINES))


def script_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every script tuple that would fail to load, with the first applicable rejection reason."""
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    validation_results = run_in_parallel(
        spark, *(partial(loading.screen, lines, table) for table in BASE_TABLES)
    )
    rejects = union_all(
        [
            *(result.rejected for result in validation_results),
            loading.reject_unknown_table_tuples(lines),
        ]
    )
    return StoredTable(
        spark, f"{output_dir(spark, target)}/quarantine/script_lines"
    ).replace(rejects)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and string length violations in the scripts before loading."""
    lines = read_table(spark, data_dir, SCRIPT_LINES)
    return union_all(
        loading.count_violations(lines, table)
        for table in BASE_TABLES
        if table.has_primary_key
    )


def replace_base_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the base tables if all three pass schema validation, and return their row and null counts."""
    target = output_dir(spark, target)
    inputs = run_in_parallel(
        spark, *(partial(read_checked, spark, data_dir, table) for table in BASE_TABLES)
    )
    writes = (
        partial(StoredTable(spark, f"{target}/{t.name}").replace, df)
        for t, df in zip(BASE_TABLES, inputs)
    )
    outputs = run_in_parallel(spark, *writes)
    return union_all(
        loading.profile_columns(df, table.name)
        for table, df in zip(BASE_TABLES, outputs)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated valid requests, quarantine invalid ones, and return the validation results for both."""
    target = output_dir(spark, target)
    validated = materialize(check_requests(read_table(spark, data_dir, REQUESTS)))
    valid = validated.filter("is_valid").select(*REQUESTS.columns)
    invalid = validated.filter("NOT is_valid")
    run_in_parallel(
        spark,
        lambda: StoredTable(spark, f"{target}/valid_requests").replace(valid),
        lambda: StoredTable(spark, f"{target}/quarantine/requests").replace(invalid),
    )
    return validated.select("request_id", "copies", *REQUEST_CHECKS, "is_valid")


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, duplicates and unmatched rows across agents, assignments and bookings."""
    return audits.audit_referential_integrity(read_history(spark, data_dir))


def value_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a dimension value's history, and report the most common one."""
    return audits.spellings(read_history(spark, data_dir))
