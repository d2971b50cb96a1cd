"""Parser for bulk-insert scripts with one ``(value, 'text', NULL, ...)`` tuple per line.

Only the tuples are parsed. Comments, DDL and ``INSERT`` headers are skipped and never executed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from matchdesk.operators.relational import number_rows, union_all
from matchdesk.schemas import SCRIPT_LINES

# The tuple grammar. Every quantifier is possessive, so matching is linear and long lines cannot overflow the stack.
_WHITESPACE = r"[ \t\r]*+"
_INTEGER = r"-?+[0-9]++"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?+"
_VALUE = rf"(?:(?i:NULL)|{_NUMBER}|(?:'[^']*+')++)"
_TUPLE = rf"{_WHITESPACE}\({_WHITESPACE}{_VALUE}{_WHITESPACE}(?:,{_WHITESPACE}{_VALUE}{_WHITESPACE})*+\){_WHITESPACE}[,;]?+{_WHITESPACE}"
_TIMESTAMP = (
    r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_TYPE_PATTERNS = [
    (IntegralType, _INTEGER),
    (NumericType, _NUMBER),
    (TimestampNTZType, _TIMESTAMP),
]


def read_script_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read script files into numbered lines. ``paths`` maps each target table to a file, directory or glob."""
    lines = union_all(
        spark.read.text(str(path), lineSep="\n").select(
            F.lit(table).alias("target_table"),
            F.col("_metadata.file_path"),
            F.expr(
                "url_decode(replace(_metadata.file_name, '+', '%2B')) AS script_name"
            ),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id().alias("order_in_block"),
            F.col("value").alias("line_text"),
        )
        for table, path in paths.items()
    )
    sort_columns = ["target_table", "file_path", "file_block_start", "order_in_block"]
    return number_rows(lines, sort_columns, "line_id").select(*SCRIPT_LINES.columns)


def split_tuples(lines: DataFrame) -> DataFrame:
    """Filter to tuple lines and add ``fields``: an array of string values, or null if the line is malformed."""
    text = F.col("line_text")
    tokens = F.when(
        _is_full_match(text, _TUPLE), F.regexp_extract_all(text, F.lit(_VALUE), 0)
    )
    tokenized = lines.filter(text.rlike(rf"\A{_WHITESPACE}\(")).withColumn(
        "fields", tokens
    )
    return tokenized.withColumn("fields", F.transform("fields", _unquote))


def tuple_fields(lines: DataFrame) -> DataFrame:
    """Explode each tuple into one row per value. A malformed tuple yields a single row with ``field_no`` 0."""
    values = split_tuples(lines).selectExpr(
        "line_id", "target_table", "posexplode_outer(fields) AS (at, field_value)"
    )
    return values.selectExpr(
        "line_id",
        "coalesce(at + 1, 0) AS field_no",
        "target_table",
        "field_value",
        "at IS NOT NULL AS well_formed",
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, or return null if invalid. Unlike a cast, this rejects padding and exponents."""
    if isinstance(data_type, StringType):
        return text
    pattern = next(
        pattern
        for type_class, pattern in _TYPE_PATTERNS
        if isinstance(data_type, type_class)
    )
    value = F.when(_is_full_match(text, pattern), text.try_cast(data_type))
    return (
        F.when(F.abs(value) < float("inf"), value)
        if isinstance(data_type, DoubleType)
        else value
    )


def _unquote(token: Column) -> Column:
    text = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(token.startswith("'"), text).when(F.upper(token) != "NULL", token)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
