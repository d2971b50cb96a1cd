"""Data quality audits for issues that silently distort scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.config import CONFIRMED, DIMENSIONS
from matchdesk.functions.text import normalize_text, collapse_spaces
from matchdesk.operators.relational import union_all
from matchdesk.operators.tallies import VALUE_KEY, stack_dimensions
from matchdesk.sources.scratch import materialize
from matchdesk.sources.tables import History


def audit_referential_integrity(history: History) -> DataFrame:
    """Count broken references, duplicates and missing data, rolling up from bookings to agents in one pass."""
    agents, assignments, bookings = history
    per_assignment = (
        bookings.groupBy(*bookings.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("assignment_id")
        .agg(
            F.expr("sum(copies) AS bookings"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr(
                f"sum(copies) FILTER (WHERE booking_status = '{CONFIRMED}' AND total_revenue IS NULL) AS unpriced"
            ),
        )
    )
    per_agent = (
        assignments.selectExpr("assignment_id", "agent_id", "true AS is_assigned")
        .join(per_assignment, "assignment_id", "full")
        .groupBy("agent_id")
        .agg(
            F.expr("count(is_assigned) AS assignments"),
            F.expr("count_if(bookings IS NULL) AS unbooked"),
            F.expr("count_if(is_assigned AND bookings > 1) AS multi_booked"),
            F.expr("sum(bookings) FILTER (WHERE is_assigned IS NULL) AS orphans"),
            F.expr("sum(repeats) AS repeats"),
            F.expr("sum(unpriced) AS unpriced"),
        )
    )
    findings = {
        "idle_agent": "int(assignments IS NULL)",
        "null_agent": "if(agent_id IS NULL, assignments, 0)",
        "unknown_agent": "if(agent_id IS NOT NULL AND on_roster IS NULL, assignments, 0)",
        "unbooked_assignment": "unbooked",
        "multi_booked_assignment": "multi_booked",
        "orphan_booking": "orphans",
        "repeated_booking": "repeats",
        "confirmed_without_revenue": "unpriced",
    }
    stack_args = ", ".join(
        f"'{finding}', coalesce(sum({count_expr}), 0)"
        for finding, count_expr in findings.items()
    )
    joined = per_agent.join(
        agents.selectExpr("agent_id", "true AS on_roster"), "agent_id", "full"
    )
    return joined.selectExpr(
        f"stack({len(findings)}, {stack_args}) AS (finding, row_count)"
    )


def spellings(history: History) -> DataFrame:
    """Return each dimension value with its row count, normalised form and that form's most frequent spelling."""
    values = union_all(
        getattr(history, table).select(
            stack_dimensions([d for d in DIMENSIONS if d.table == table])
        )
        for table in ("assignments", "bookings")
    )
    value_counts = (
        values.filter("dimension_value IS NOT NULL")
        .groupBy(*VALUE_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    normalized = materialize(
        value_counts.withColumn(
            "folded_value", collapse_spaces(normalize_text("dimension_value"))
        )
    )
    most_frequent = normalized.groupBy("dimension", "folded_value").agg(
        F.expr("min_by(dimension_value, (-row_count, dimension_value)) AS usual_value")
    )
    return normalized.join(most_frequent, ["dimension", "folded_value"]).select(
        *normalized.columns, "usual_value"
    )


def maxima_holders(stats: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the agent, attempt count and runner-up value for each maximum used to scale a dimension score.

    Ties are broken by most attempts, then by lowest agent id.
    """
    stack_args = [
        f"'{dimension.name}', '{metric}', double({metric})"
        for dimension in DIMENSIONS
        for metric in dimension.points
    ]
    rank_window = Window.partitionBy(*VALUE_KEY, "measure").orderBy(
        F.desc("figure"), F.desc("attempts"), "agent_id"
    )
    top_two = (
        stats.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (used_by, measure, figure)",
        )
        .filter("used_by = dimension AND dimension_value IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
    )
    maxima = top_two.withColumn("next_best", F.lead("figure").over(rank_window)).filter(
        "place = 1"
    )
    return maxima.join(
        agents.selectExpr("agent_id", "true AS on_roster"), "agent_id", "left"
    ).selectExpr(
        *VALUE_KEY,
        "measure",
        "agent_id",
        "on_roster IS TRUE AS on_roster",
        "attempts",
        "figure AS maximum",
        "next_best",
    )
