"""Parse script tuples into typed tables. Every tuple is either loaded or quarantined with a reject reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.functions.text import exceeds_limits
from matchdesk.schemas import BASE_TABLES, Table
from matchdesk.sources.scratch import run_in_parallel, materialize, materialize_lookup
from matchdesk.sources.scripts import parse_field, split_tuples
from matchdesk.sources.store import StoredTable

REJECT_COLUMNS = ("line_id", "script_name", "target_table", "reason", "line_text")


class ValidationResult(NamedTuple):
    """A script's tuples, split into accepted typed rows (with ``line_id``) and rejected lines."""

    accepted: DataFrame
    rejected: DataFrame


def parse_tuples(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the table's tuple lines into typed columns, setting ``reason`` on structure or type errors."""
    field_exprs = {
        column.name: f"get(fields, {i})" for i, column in enumerate(table.schema)
    }
    typed = split_tuples(lines.filter(F.col("target_table") == table.name)).withColumns(
        {
            column.name: parse_field(F.expr(field_exprs[column.name]), column.dataType)
            for column in table.schema
        }
    )
    parse_failed = " OR ".join(
        f"({name} IS NULL AND {field} IS NOT NULL)"
        for name, field in field_exprs.items()
    )
    reason = f"""CASE WHEN fields IS NULL THEN 'malformed'
                      WHEN size(fields) != {len(field_exprs)} THEN 'field_count'
                      WHEN {parse_failed} THEN 'bad_type' END"""
    return typed.withColumn("reason", F.expr(reason)).drop("fields")


def screen(lines: DataFrame, table: Table) -> ValidationResult:
    """Validate structure, types, primary key and text lengths. Keep the first valid line for each key."""
    is_null_key = F.isnull(table.id_column) if table.has_primary_key else F.lit(False)
    violation = F.when(is_null_key, "null_key").when(
        exceeds_limits(table.text_limits), "too_long"
    )
    validated = parse_tuples(lines, table).withColumn(
        "reason", F.coalesce("reason", violation)
    )
    if not table.has_primary_key:
        # Accepted lines cannot be rejected as duplicates later, so their raw text is not needed.
        validated = validated.withColumn(
            "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
        )
    # Parsing is expensive; materialize so that the filters below do not each recompute it.
    validated = materialize(validated)
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    if table.has_primary_key:
        # Join on line_id rather than the primary key to avoid skew from heavily duplicated keys.
        first_line_ids = (
            accepted.groupBy(table.id_column)
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        duplicate_line_ids = materialize_lookup(
            accepted.select("line_id").join(first_line_ids, "line_id", "left_anti")
        )
        duplicates = accepted.join(
            duplicate_line_ids, "line_id", "left_semi"
        ).withColumn("reason", F.lit("duplicate_key"))
        accepted = accepted.join(duplicate_line_ids, "line_id", "left_anti")
        rejected = rejected.unionByName(duplicates)
    return ValidationResult(
        accepted.select("line_id", *table.columns), rejected.select(*REJECT_COLUMNS)
    )


def reject_unknown_table_tuples(lines: DataFrame) -> DataFrame:
    """Return reject records for tuple lines that target an unknown table."""
    unmatched = split_tuples(
        lines.filter(~F.col("target_table").isin([table.name for table in BASE_TABLES]))
    )
    return unmatched.withColumn("reason", F.lit("unknown_table")).select(
        *REJECT_COLUMNS
    )


def load_table(lines: DataFrame, table: Table, target: str) -> DataFrame:
    """Overwrite the stored table and its quarantine table from script lines, and return the stored rows.

    Tables without a primary key keep ``line_id`` as a surrogate key.
    """
    spark = lines.sparkSession
    accepted, rejected = screen(lines, table)
    output_df = accepted.drop("line_id") if table.has_primary_key else accepted
    stored, _ = run_in_parallel(
        spark,
        lambda: StoredTable(spark, f"{target}/{table.name}").replace(output_df),
        lambda: StoredTable(spark, f"{target}/quarantine/{table.name}").replace(
            rejected
        ),
    )
    return stored


def count_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Count null keys, duplicate keys and text length violations by column, among successfully parsed tuples."""
    key, limits = table.id_column, table.text_limits
    # Group by validity instead of filtering on it, so predicate pushdown does not duplicate the parsing.
    counts_by_key = (
        parse_tuples(lines, table)
        .groupBy(key, F.isnull("reason").alias("is_sound"))
        .agg(
            F.count("*").alias("tuples"),
            *(F.count_if(exceeds_limits({c: n})).alias(c) for c, n in limits.items()),
        )
    )
    count_exprs = {
        ("null_key", key): f"if({key} IS NULL, tuples, 0)",
        ("duplicate_key", key): f"if({key} IS NULL, 0, tuples - 1)",
        **{("too_long", column): column for column in limits},
    }
    stack_args = ", ".join(
        f"'{table.name}', '{rule}', '{column}', coalesce(sum(if(is_sound, {count_expr}, 0)), 0)"
        for (rule, column), count_expr in count_exprs.items()
    )
    return counts_by_key.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (target_table, rule, column_name, violations)"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with the table's row count and the column's null count."""
    stack_args = ", ".join(
        f"'{table_name}', '{column}', count(*), count(*) - count({column})"
        for column in df.columns
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (table_name, column_name, row_count, null_count)"
    )
