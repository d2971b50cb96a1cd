"""Read the input tables with their declared schemas.

Table ``t`` is read from ``<data_dir>/t.parquet``, a file or a directory, unless a job has stored it at
``<data_dir>/t``. This lets one job's output directory serve as the next job's input.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from matchdesk.schemas import ASSIGNMENTS, BASE_TABLES, BOOKINGS, REQUESTS, Table
from matchdesk.sources.files import open_parquet
from matchdesk.sources.store import StoredTable


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has a different type."""


class History(NamedTuple):
    """The three base tables, or their three change logs."""

    agents: DataFrame
    assignments: DataFrame
    bookings: DataFrame


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(
        *_resolve_table_paths(spark, data_dir, table)
    )


def _resolve_table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    stored_parts = StoredTable(spark, f"{data_dir}/{table.name}").parts()
    return [part.path for part in stored_parts] or [table_path(data_dir, table)]


def read_checked(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table after validating every file's schema on the executors.

    Without this check, Spark would silently read a missing column as nulls.
    """
    df = read_table(spark, data_dir, table)
    expected_schema = table.schema

    def find_schema_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_types = {
                field.name: field.type for field in open_parquet(uri).schema_arrow
            }
            for column in expected_schema:
                if column.name not in file_types:
                    yield pa.record_batch(
                        {"fault": [f" has no column {column.name} in {uri}"]}
                    )
                    break
                if (
                    actual := from_arrow_type(
                        file_types[column.name], prefer_timestamp_ntz=True
                    )
                ) != column.dataType:
                    mismatch = (
                        f"{actual.simpleString()}, not {column.dataType.simpleString()}"
                    )
                    yield pa.record_batch(
                        {"fault": [f".{column.name} is {mismatch}, in {uri}"]}
                    )
                    break

    files = spark.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )
    error = (
        files.mapInArrow(find_schema_errors, "fault string")
        .selectExpr("min(fault)")
        .first()[0]
    )
    if error:
        raise SchemaMismatchError(table.name + error)
    return df


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read agents, assignments and bookings."""
    return History(*(read_table(spark, data_dir, table) for table in BASE_TABLES))


def read_change_logs(spark: SparkSession, data_dir: str) -> History:
    """Read the pending changes to agents, assignments and bookings."""
    return History(
        *(read_table(spark, data_dir, table.change_log) for table in BASE_TABLES)
    )


def read_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read assignments and bookings, for jobs that do not need the agents table."""
    return read_table(spark, data_dir, ASSIGNMENTS), read_table(
        spark, data_dir, BOOKINGS
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming requests, including redelivered duplicates."""
    return read_table(spark, data_dir, REQUESTS)
