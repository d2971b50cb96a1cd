"""Dictionary-encode low-cardinality string columns as integers for joins and shuffles."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dictionaries are embedded in the query plan and scanned for every row, so they must stay small.
MAX_CODED_VALUES = 256


class DictionaryEncoding(NamedTuple):
    """An array of distinct values per string column. A value's code is its 1-based position; nulls stay null."""

    lists: Mapping[str, Column]

    @staticmethod
    def of(rows: DataFrame, *columns: str) -> DictionaryEncoding:
        """Build an encoding for ``columns``, or return ``NO_ENCODING`` if they have too many distinct values."""
        distinct_values = (
            rows.select(*columns)
            .unpivot([], list(columns), "column", "value")
            .dropna()
            .distinct()
        )
        # Collect as binary so that strings with invalid UTF-8 round-trip unchanged.
        collected = distinct_values.selectExpr("column", "binary(value)").take(
            MAX_CODED_VALUES + 1
        )
        if len(collected) > MAX_CODED_VALUES:
            return NO_ENCODING
        values_by_column = {}
        for column, value in sorted(collected):
            values_by_column.setdefault(column, []).append(F.lit(value).cast("string"))
        return DictionaryEncoding(
            {column: F.array(*values) for column, values in values_by_column.items()}
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace strings with their codes in each column of ``rows`` that has a dictionary."""
        columns = (name for name in rows.columns if name in self.lists)
        return rows.withColumns(
            {
                name: F.array_position(self.lists[name], F.col(name)).cast("int")
                for name in columns
            }
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace codes with their original strings."""
        columns = (name for name in rows.columns if name in self.lists)
        return rows.withColumns(
            {name: F.get(self.lists[name], F.col(name) - 1) for name in columns}
        )


NO_ENCODING = DictionaryEncoding({})
