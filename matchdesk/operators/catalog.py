"""Register the base tables and five live statistics views in the Spark catalog for any SQL session to query.

Each catalog table points to one stored version and switches to the next atomically. The views are
plain SQL over those tables. All objects live as long as the catalog, so they persist with a metastore.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import CANCELLED, CONFIRMED, Dimension
from matchdesk.functions.arithmetic import mean_or_zero_sql, percentage_sql
from matchdesk.operators.relational import union_all
from matchdesk.operators.stats import DIMENSION_VIEWS, OVERALL_VIEW, describe_view
from matchdesk.operators.tallies import booking_columns
from matchdesk.operators.upkeep import base_store
from matchdesk.schemas import BASE_TABLES, Table
from matchdesk.sources.scratch import qualify_path
from matchdesk.sources.tables import SchemaMismatchError


def create_database(spark: SparkSession, database: str, target: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_location_literal(spark, f'{target}/catalog')}"
    )


def publish_table(
    spark: SparkSession, database: str, target: str, table: Table
) -> None:
    """Point the catalog table, created if needed, at the full snapshot in ``target``. No data is dropped."""
    (snapshot,) = base_store(spark, target, table).parts()
    name = f"{_quote_identifier(database)}.{table.name}"
    location = _location_literal(spark, snapshot.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet LOCATION {location}"
    )
    expected_schema = [
        (column.name, column.dataType.simpleString()) for column in table.schema
    ]
    if [
        tuple(row[:2]) for row in spark.sql(f"DESCRIBE {name}").collect()
    ] != expected_schema:
        raise SchemaMismatchError(
            f"The catalog already has a table {name} with other columns"
        )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def publish_views(spark: SparkSession, database: str) -> None:
    """Create or replace the five statistics views over the catalog tables."""
    database = _quote_identifier(database)
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{OVERALL_VIEW} AS {_overall_sql(database)}"
    )
    for name, dimension in DIMENSION_VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {_dimension_sql(database, dimension)}"
        )


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return one summary row per table and view, as read through the given session."""

    def read_table(name: str) -> DataFrame:
        return spark.table(f"{_quote_identifier(database)}.{name}")

    tables = (
        read_table(t.name).selectExpr(
            f"'{t.name}' AS view_name", "count(*) AS row_count"
        )
        for t in BASE_TABLES
    )
    views = (
        describe_view(read_table(name), name)
        for name in (OVERALL_VIEW, *DIMENSION_VIEWS)
    )
    return union_all([*tables, *views]).withColumnRenamed("view_name", "object_name")


def _outcomes_sql(database: str, group_columns: Sequence[str]) -> str:
    """Build SQL that pre-aggregates bookings per assignment, to avoid skew in subsequent joins."""
    keys = ", ".join(["assignment_id", *group_columns])
    is_sale = f"booking_status = '{CONFIRMED}'"
    return f"""
        SELECT {keys}, count(*) AS attempts, count_if({is_sale}) AS confirmed,
            count_if(booking_status = '{CANCELLED}') AS cancelled,
            count(total_revenue) FILTER (WHERE {is_sale}) AS sales,
            sum(total_revenue) FILTER (WHERE {is_sale}) AS revenue
        FROM {database}.bookings GROUP BY {keys}"""


def _overall_sql(database: str) -> str:
    return f"""
        SELECT agent_id, first_name, last_name, rating, years_of_service, coalesce(t.attempts, 0) AS total_assignments,
            coalesce(t.confirmed, 0) AS confirmed, coalesce(t.cancelled, 0) AS cancelled,
            coalesce({percentage_sql("t.confirmed", "t.attempts")}, 0D) AS conversion_rate,
            {mean_or_zero_sql("t.revenue", "t.sales")} AS avg_revenue
        FROM {database}.agents LEFT JOIN (
            SELECT agent_id, sum(coalesce(o.attempts, 1)) AS attempts, sum(o.confirmed) AS confirmed,
                sum(o.cancelled) AS cancelled, sum(o.sales) AS sales, sum(o.revenue) AS revenue
            FROM {database}.assignments LEFT JOIN ({_outcomes_sql(database, [])}) o USING (assignment_id)
            GROUP BY agent_id
        ) t USING (agent_id)"""


def _dimension_sql(database: str, dimension: Dimension) -> str:
    metric_exprs = [
        f"{percentage_sql('sum(o.confirmed)', 'sum(o.attempts)')} AS conversion_rate"
    ]
    if "avg_revenue" in dimension.points:
        metric_exprs.append(
            f"{mean_or_zero_sql('sum(o.revenue)', 'sum(o.sales)')} AS avg_revenue"
        )
    return f"""
        SELECT agent_id, {dimension.name}, sum(o.attempts) AS attempts, sum(o.confirmed) AS confirmed,
            {", ".join(metric_exprs)}
        FROM {database}.assignments
        JOIN ({_outcomes_sql(database, booking_columns([dimension]))}) o USING (assignment_id)
        GROUP BY agent_id, {dimension.name}"""


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative one against the warehouse."""
    return (
        "'"
        + qualify_path(spark, path).toString().replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
