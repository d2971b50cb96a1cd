"""Conversion rates adjusted for time, sample size and destination mix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import DESTINATION
from matchdesk.functions.arithmetic import mean_or_zero, percentage
from matchdesk.operators.relational import running_totals, union_all, with_summary
from matchdesk.operators.skew import hot_keys, join_to_parents
from matchdesk.operators.skew import join_lookup
from matchdesk.operators.stats import compute_all_dimension_stats, dimension_stats
from matchdesk.operators.tallies import (
    STATS_KEY,
    VALUE_KEY,
    compute_assignment_metrics,
    compute_booking_metrics,
    sum_measures,
)
from matchdesk.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_lookup,
)
from matchdesk.sources.tables import History

_CELLS_PER_TASK = 1_000_000


def stats_at_assignment(assignments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the agent's overall point-in-time statistics for each assignment, using strictly earlier data.

    Builds an event timeline per agent. An assignment adds one attempt. A booking adds its metrics at
    the later of ``assigned_at`` and ``booked_at``, and the first booking offsets the assignment's
    initial attempt. The statistics are running totals over the timeline, which avoids a self-join.
    """
    measures = ["attempts", "confirmed", "sales", "revenue"]
    assignments = assignments.filter("agent_id IS NOT NULL AND assigned_at IS NOT NULL")
    dated_bookings = bookings.filter("booked_at IS NOT NULL")
    first_bookings = dated_bookings.groupBy("assignment_id").agg(
        F.min("booked_at").alias("booked_at"), F.lit(-1).alias("attempts")
    )
    booking_deltas = union_all(
        [
            compute_booking_metrics(dated_bookings).select(
                "assignment_id", "booked_at", *measures
            ),
            first_bookings,
        ]
    )
    joined = join_to_parents(
        booking_deltas,
        assignments,
        "assignment_id",
        hot_keys(bookings, "assignment_id"),
    )
    events = union_all(
        [
            joined.selectExpr(
                "agent_id", "greatest(assigned_at, booked_at) AS at", *measures
            ),
            assignments.selectExpr("agent_id", "assigned_at AS at", "1 AS attempts"),
        ]
    )
    # Assignments sort before events with the same timestamp, so their totals exclude those events.
    timeline = union_all(
        [
            assignments.selectExpr(
                "agent_id", "assigned_at AS at", "false AS is_event", "assignment_id"
            ),
            events.groupBy("agent_id", "at").agg(
                *sum_measures(measures), F.lit(True).alias("is_event")
            ),
        ]
    ).fillna(0, measures)
    cumulative = running_totals(
        timeline, ["agent_id"], ["at", "is_event", "assignment_id"], measures
    )
    return cumulative.filter("NOT is_event").select(
        "assignment_id",
        "agent_id",
        F.col("at").alias("assigned_at"),
        F.col("running_attempts").alias("prior_assignments"),
        F.col("running_confirmed").alias("prior_confirmed"),
        percentage("running_confirmed", "running_attempts").alias(
            "prior_conversion_rate"
        ),
        mean_or_zero("running_revenue", "running_sales").alias("prior_avg_revenue"),
    )


def recency_weighted_rates(
    assignments: DataFrame, bookings: DataFrame, as_of: date, half_life_days: float
) -> DataFrame:
    """Compute conversion rates by agent id and destination, halving assignment weights every ``half_life_days``."""
    age_days = F.datediff(
        F.lit(as_of.isoformat()).cast("date"), F.col("assigned_at").cast("date")
    )
    weighted = assignments.filter(age_days > 0).withColumn(
        "weight", F.pow(0.5, age_days / half_life_days)
    )
    totals = (
        compute_assignment_metrics(weighted, bookings, ["destination"])
        .groupBy("agent_id", "destination")
        .agg(
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(attempts * weight) AS weighted_attempts"),
            F.expr("sum(confirmed * weight) AS weighted_confirmed"),
        )
    )
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(100 * weighted_confirmed, weighted_attempts), 0) AS weighted_rate",
    )


def smoothed_rates(
    assignments: DataFrame, bookings: DataFrame, prior_attempts: float
) -> DataFrame:
    """Smooth each agent's rate by adding ``prior_attempts`` pseudo-attempts at the dimension value's pooled rate."""
    counts = materialize(
        compute_all_dimension_stats(assignments, bookings).select(
            *STATS_KEY, "attempts", "confirmed"
        )
    )
    pooled_rates = counts.groupBy(*VALUE_KEY).agg(
        F.expr("100 * sum(confirmed) / sum(attempts) AS pooled_rate")
    )
    return join_lookup(counts, pooled_rates, VALUE_KEY).selectExpr(
        "*",
        f"(100 * confirmed + {prior_attempts}D * pooled_rate) / (attempts + {prior_attempts}D) AS smoothed_rate",
    )


def mix_adjusted_rates(history: History, iterations: int) -> DataFrame:
    """Compute each agent's conversion rate, standardized to the company-wide destination mix.

    Models conversions as attempts times an agent factor (``skill``) times a destination factor (``ease``),
    using iterative proportional fitting on the per-agent, per-destination counts.
    """
    stats = dimension_stats(history.assignments, history.bookings, DESTINATION).filter(
        "destination IS NOT NULL"
    )
    roster_stats = stats.drop("conversion_rate", "avg_revenue").join(
        history.agents, "agent_id", "left_semi"
    )
    materialized, row_count = materialize_with_count(roster_stats)
    num_partitions = max(
        materialized.sparkSession.sparkContext.defaultParallelism,
        row_count // _CELLS_PER_TASK,
    )
    # Caching preserves partitioning, so iterations do not reshuffle the counts. Lost blocks are re-read from the checkpoint.
    counts = materialized.repartition(num_partitions, "agent_id").persist()
    agent_window = "OVER (PARTITION BY agent_id)"
    skill_expr = f"coalesce(try_divide(sum(confirmed) {agent_window}, sum(attempts * ease) {agent_window}), 0) AS skill"
    ease_expr = "coalesce(try_divide(sum(confirmed), sum(attempts * skill)), 0) AS ease"
    try:
        fitted = counts.selectExpr("*", "1D AS ease").selectExpr("*", skill_expr)
        for _ in range(iterations - 1):
            destination_factors = materialize_lookup(
                fitted.groupBy("destination").agg(F.expr(ease_expr))
            )
            fitted = counts.join(destination_factors, "destination").selectExpr(
                "*", skill_expr
            )
        fitted = materialize(fitted)
    finally:
        counts.unpersist()
    destination_factors = fitted.groupBy("destination").agg(
        F.expr(ease_expr), *sum_measures(["attempts"])
    )
    agent_factors = fitted.groupBy("agent_id", "skill").agg(
        *sum_measures(["attempts", "confirmed"])
    )
    avg_ease = destination_factors.selectExpr(
        "sum(attempts * ease) / sum(attempts) AS usual_ease"
    )
    return with_summary(agent_factors, avg_ease).selectExpr(
        "agent_id", "attempts", "confirmed", "100 * skill * usual_ease AS adjusted_rate"
    )
