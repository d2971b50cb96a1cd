"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from matchdesk import StoredTable, schemas

TABLES = {
    table.name: table
    for table in (
        *schemas.BASE_TABLES,
        *(table.change_log for table in schemas.BASE_TABLES),
        schemas.REQUESTS,
        schemas.SCRIPT_LINES,
        schemas.SERVICE_RATINGS,
        schemas.AGENT_ABSENCES,
        schemas.WEIGHT_SETS,
    )
}


def add_file(data_dir: str | Path, table_name: str, rows: Iterable[Mapping]) -> Path:
    """Add one Parquet file to a table's directory. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name].schema))
    # Write to a hidden file, then rename. Spark skips hidden files, so a running stream never reads a partial write.
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(table, temp_path)
    return temp_path.rename(table_dir / temp_path.name[1:])


def write_tables(data_dir: str | Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return the data directory. Tables not provided are written empty."""
    for name in TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def stopping_at(path: Path, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the enclosed job publishes a version of the table at ``path``."""
    original_publish = StoredTable._publish

    def publish_or_fail(table: StoredTable, *args):
        if table.path != str(path):
            return original_publish(table, *args)
        if after_publishing:
            original_publish(table, *args)
        raise OSError("stopped by the test")

    with patch.object(StoredTable, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with every input table registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def records(rows: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of mappings to a list of dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, counting duplicates and ignoring row order. Floats use a 1e-9 tolerance."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row}, expected {expected_row}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Mapping) -> list:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row.values()
    ]
