"""Full agent ranking for a single request.

A request has only four dimension values, so each agent's metrics fit in one wide row and the history
is joined once.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchdesk.config import (
    BASELINE_POINTS,
    DIMENSIONS,
    OVERALL,
    DEFAULT_WEIGHTS,
    Request,
    Weights,
)
from matchdesk.functions.arithmetic import (
    mean_or_zero,
    percentage,
    max_normalized_score,
)
from matchdesk.functions.text import agent_name
from matchdesk.functions.times import quarter_start
from matchdesk.operators.relational import join_null_safe, number_rows, union_all
from matchdesk.operators.scoring import (
    ranking_order,
    with_baseline_from_maxima,
    with_final_score,
    with_rounded_scores,
)
from matchdesk.operators.shortlist import RANKING_COLUMNS
from matchdesk.operators.skew import repartition_by_skewed_key, hot_keys
from matchdesk.operators.tallies import (
    MEASURES,
    compute_booking_metrics,
    sum_measures,
    total,
    join_booking_outcomes,
)
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_with_aggregates,
)
from matchdesk.sources.tables import History

FACTS_PER_TASK = 1_000_000

_BASE_MEASURES = ("attempts", "confirmed", "sales", "revenue")
_PREFIXES = ("", *(f"{dimension.component}_" for dimension in DIMENSIONS))
_WIDE_MEASURES = [
    prefix + measure for prefix in _PREFIXES for measure in _BASE_MEASURES
]

# Baseline maxima cover roster agents only; dimension maxima cover all ids with attempts for the requested value.
_MAXIMA_EXPRS = {
    f"max_{measure}": f"max(if(on_roster, {measure}, NULL))"
    for measure in BASELINE_POINTS
} | {
    f"max_{d.component}_{measure}": f"max(if({d.component}_attempts > 0, {d.component}_{measure}, NULL))"
    for d in DIMENSIONS
    for measure in d.points
}


def rank_for_request(
    history: History, request: Request, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return every agent with the five sub-scores, the final score and a rank, best first."""
    return _rank_wide_metrics(
        _join_roster(_aggregate_request_metrics(history, request), history.agents),
        request,
        weights,
    )


def rank_from_snapshot_rows(
    rows: DataFrame,
    agents: DataFrame,
    request: Request,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank like :func:`rank_for_request`, reading only the overall and requested-value rows of a snapshot."""
    is_needed = F.col("dimension") == OVERALL
    for name in (dimension.name for dimension in DIMENSIONS):
        is_needed |= (F.col("dimension") == name) & (
            F.col("dimension_value") == getattr(request, name)
        )
    pivot_exprs = (
        F.expr(
            f"coalesce(max({measure}) FILTER (WHERE dimension = '{name}'), 0) AS {prefix}{measure}"
        )
        for name, prefix in zip(
            (OVERALL, *(dimension.name for dimension in DIMENSIONS)), _PREFIXES
        )
        for measure in _BASE_MEASURES
    )
    roster = _select_roster_columns(agents)
    roster_exprs = (F.max(column).alias(column) for column in roster.columns[1:])
    metrics = (
        union_all([rows.filter(is_needed), roster])
        .groupBy("agent_id")
        .agg(*pivot_exprs, *roster_exprs)
    )
    return _rank_wide_metrics(metrics, request, weights)


def _rank_wide_metrics(
    metrics: DataFrame, request: Request, weights: Weights
) -> DataFrame:
    """Rank agents from wide-format metrics, computing the maxima during materialization."""
    metrics, maxima = materialize_with_aggregates(_with_rates(metrics), **_MAXIMA_EXPRS)
    max_literals = {name: F.lit(value).cast("double") for name, value in maxima.items()}
    return _rank_scored_agents(
        _score(metrics.withColumns(max_literals), weights), request
    )


def _rank_scored_agents(scored: DataFrame, request: Request) -> DataFrame:
    with_customer = with_rounded_scores(scored).withColumn(
        "customer_name", F.lit(request.customer_name).cast("string")
    )
    return number_rows(
        with_customer.select(*RANKING_COLUMNS[1:]), ranking_order(), "agent_rank"
    ).select(*RANKING_COLUMNS)


def rank_leave_one_quarter_out(
    history: History, request: Request, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return each agent's rank on the full history, and its range when each calendar quarter is held out in turn.

    History is read once: each trial's metrics are the totals minus those of the held-out quarter.
    """
    history_with_quarter = history._replace(
        assignments=history.assignments.withColumn(
            "quarter", quarter_start("assigned_at")
        )
    )
    quarterly_metrics, aggregates = materialize_with_aggregates(
        _aggregate_request_metrics(history_with_quarter, request, "quarter"),
        quarters="collect_set(unix_date(quarter))",
    )
    # The null trial uses the full history.
    trials_sql = ", ".join(["int(NULL)", *map(str, aggregates["quarters"])])
    totals = _join_roster(
        quarterly_metrics.groupBy("agent_id").agg(*sum_measures(_WIDE_MEASURES)),
        history.agents,
    )
    held_out = quarterly_metrics.filter("quarter IS NOT NULL").selectExpr(
        "agent_id",
        "unix_date(quarter) AS trial",
        f"struct({', '.join(_WIDE_MEASURES)}) AS left_out",
    )
    metrics = join_null_safe(
        totals.selectExpr("*", f"explode(array({trials_sql})) AS trial"),
        held_out,
        ["agent_id", "trial"],
        "left",
    ).withColumns(
        {
            measure: F.expr(f"{measure} - coalesce(left_out.{measure}, 0)")
            for measure in _WIDE_MEASURES
        }
    )
    metrics = materialize(_with_rates(metrics.drop("left_out")))
    maxima = metrics.groupBy("trial").agg(
        *(F.expr(f"{max_sql} AS {name}") for name, max_sql in _MAXIMA_EXPRS.items())
    )
    scored = _score(join_null_safe(metrics, maxima, ["trial"]), weights)

    candidates = scored.select(
        "trial", "agent_id", "final_score", "rating", "years_of_service"
    )
    ranked = number_rows(
        candidates, ["trial", *ranking_order()], "position"
    ).selectExpr(
        "trial",
        "agent_id",
        f"(position - 1) % {max(1, history.agents.count())} + 1 AS place",
    )
    return ranked.groupBy("agent_id").agg(
        F.expr("max(place) FILTER (WHERE trial IS NULL) AS agent_rank"),
        F.expr("min(place) FILTER (WHERE trial IS NOT NULL) AS best_rank"),
        F.expr("max(place) FILTER (WHERE trial IS NOT NULL) AS worst_rank"),
        F.expr("count(trial) FILTER (WHERE place <= 3) AS top_three_trials"),
        F.expr("count(trial) AS trials"),
    )


def _aggregate_request_metrics(
    history: History, request: Request, *group_by: str
) -> DataFrame:
    """Aggregate metrics per agent id: overall, and for each requested value under its component's prefix.

    Fact rows stay narrow until they are shuffled by agent, and the partition count scales with the row count,
    so partition size does not grow with the history. Only the bookings of hot assignments are pre-aggregated.
    """
    _, assignments, bookings = history
    *row_counts, hot_agent_ids, hot_assignment_ids = run_in_parallel(
        assignments.sparkSession,
        assignments.count,
        bookings.count,
        partial(hot_keys, assignments, "agent_id"),
        partial(hot_keys, bookings, "assignment_id"),
    )
    num_partitions = max(
        math.ceil(sum(row_counts) / FACTS_PER_TASK),
        assignments.sparkSession.sparkContext.defaultParallelism,
    )
    flagged_assignments = assignments.select(
        "assignment_id",
        "agent_id",
        *group_by,
        *_request_match_flags(request, "assignments"),
    )
    outcomes = compute_booking_metrics(bookings).select(
        "assignment_id", *_request_match_flags(request, "bookings"), *MEASURES
    )
    if hot_assignment_ids:
        is_hot = F.col("assignment_id").isin(hot_assignment_ids)
        keys = outcomes.drop(*MEASURES).columns
        outcomes = outcomes.filter(~is_hot).unionByName(
            total(outcomes.filter(is_hot), *keys)
        )
    flagged_assignments, outcomes = (
        df.repartition(num_partitions, "assignment_id")
        for df in (flagged_assignments, outcomes)
    )
    joined = join_booking_outcomes(flagged_assignments, outcomes, keep_unbooked=True)
    dimension_exprs = (
        f"if(is_booked AND has_{d.name}, {measure}, NULL) AS {d.component}_{measure}"
        for d in DIMENSIONS
        for measure in _BASE_MEASURES
    )
    wide_metrics = repartition_by_skewed_key(
        joined, "agent_id", hot_agent_ids, "assignment_id", num_partitions
    ).selectExpr("*", *dimension_exprs)
    return wide_metrics.groupBy("agent_id", *group_by).agg(
        *sum_measures(_WIDE_MEASURES)
    )


def _request_match_flags(request: Request, table: str) -> list[Column]:
    """Build a ``has_<dimension>`` flag for each dimension in ``table``, true if a row has the requested value."""
    names = (dimension.name for dimension in DIMENSIONS if dimension.table == table)
    return [
        (F.col(name) == F.lit(getattr(request, name))).alias(f"has_{name}")
        for name in names
    ]


def _select_roster_columns(agents: DataFrame) -> DataFrame:
    columns = (
        agent_name().alias("agent_name"),
        "rating",
        "years_of_service",
        F.lit(True).alias("on_roster"),
    )
    return agents.select("agent_id", *columns)


def _join_roster(metrics: DataFrame, agents: DataFrame) -> DataFrame:
    """Full outer join the roster: agents with no history are ranked, and unknown ids can set a dimension's maxima."""
    return metrics.join(_select_roster_columns(agents), "agent_id", "full").fillna(
        0, _WIDE_MEASURES
    )


def _with_rates(metrics: DataFrame) -> DataFrame:
    rates = {
        f"{p}conversion_rate": percentage(f"{p}confirmed", f"{p}attempts")
        for p in _PREFIXES
    }
    revenues = {
        f"{p}avg_revenue": mean_or_zero(f"{p}revenue", f"{p}sales") for p in _PREFIXES
    }
    return metrics.withColumns({**rates, **revenues})


def _score(metrics: DataFrame, weights: Weights) -> DataFrame:
    """Score the agents on the roster, from rows that contain their metrics and the maxima."""
    scores = {}
    for dimension in DIMENSIONS:
        points = {
            f"{dimension.component}_{measure}": max_points
            for measure, max_points in dimension.points.items()
        }
        scores[dimension.score_column] = F.when(
            F.expr(f"{dimension.component}_attempts > 0"), max_normalized_score(points)
        )
    return with_final_score(
        with_baseline_from_maxima(metrics.filter("on_roster")).withColumns(scores),
        weights,
    )
