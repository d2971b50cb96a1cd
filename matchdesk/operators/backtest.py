"""Backtest the scoring model against historical outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.config import PROFILE_COLUMNS, SCORE_COLUMNS
from matchdesk.functions.arithmetic import percentage
from matchdesk.functions.outcomes import is_confirmed
from matchdesk.functions.times import timestamp_ntz_literal, month_start
from matchdesk.operators.facts import join_assignments_to_bookings
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.scoring import with_rounded_scores
from matchdesk.operators.shortlist import get_top_agents
from matchdesk.operators.skew import Skew, join_lookup
from matchdesk.operators.stats import build_snapshot_from_metrics
from matchdesk.operators.tallies import (
    unpivot_by_dimension,
    dimension_codes,
    compute_profile_metrics,
    total,
)
from matchdesk.sources.scratch import materialize
from matchdesk.sources.tables import History


def score_holdout_bookings(history: History, cutoff: datetime) -> DataFrame:
    """Return outcomes and agent scores for bookings assigned on or after ``cutoff``, scored on earlier history only."""
    agents, assignments, bookings = history
    cutoff_ts = timestamp_ntz_literal(cutoff)
    training_history = History(
        agents,
        assignments.filter(F.col("assigned_at") < cutoff_ts),
        bookings.filter(F.col("booked_at") < cutoff_ts),
    )
    holdout_assignments = assignments.filter(F.col("assigned_at") >= cutoff_ts)
    holdout_bookings = join_assignments_to_bookings(holdout_assignments, bookings)
    skew = Skew.of(holdout_assignments, "agent_id")
    scored = with_rounded_scores(
        Scorebook.from_history(training_history).score_agents(
            holdout_bookings, busy=skew
        )
    )
    return scored.select(
        "assignment_id",
        "booking_id",
        "agent_id",
        *SCORE_COLUMNS,
        is_confirmed().alias("is_confirmed"),
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute each score's exact ROC AUC and its mean for confirmed and for failed bookings.

    Scores have two decimal places, so rows aggregate into a small histogram. Each confirmed row outranks
    the failed rows in lower bins and ties with those in the same bin.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in SCORE_COLUMNS)
    histogram = (
        scored.selectExpr(
            "is_confirmed",
            f"stack({len(SCORE_COLUMNS)}, {stack_args}) AS (score_name, score)",
        )
        .filter("score IS NOT NULL")
        .groupBy("score_name", "score")
        .agg(
            F.expr("sum(is_confirmed) AS won"), F.expr("sum(1 - is_confirmed) AS lost")
        )
        .selectExpr(
            "*",
            "sum(lost) OVER (PARTITION BY score_name ORDER BY score) - lost / 2 AS beaten",
        )
    )
    metrics = histogram.groupBy("score_name").agg(
        F.expr("sum(won) AS confirmed"),
        F.expr("sum(lost) AS failed"),
        F.expr("try_divide(sum(won * beaten), double(sum(won)) * sum(lost)) AS auc"),
        F.expr("try_divide(sum(won * score), sum(won)) AS mean_confirmed_score"),
        F.expr("try_divide(sum(lost * score), sum(lost)) AS mean_failed_score"),
    )
    score_names = scored.sparkSession.range(1).select(
        F.explode(F.lit(list(SCORE_COLUMNS))).alias("score_name")
    )
    return score_names.join(metrics, "score_name", "left").fillna(
        0, ["confirmed", "failed"]
    )


def compute_calibration(scored: DataFrame, bin_width: int) -> DataFrame:
    """Compute the observed conversion rate and its 95% Wilson interval for each final score bin."""
    bins = (
        scored.filter("final_score IS NOT NULL")
        .groupBy(
            F.expr(f"floor(final_score / {bin_width}) * {bin_width} AS score_from")
        )
        .agg(F.count("*").alias("attempts"), F.sum("is_confirmed").alias("confirmed"))
    )
    z = 1.96
    n = F.col("attempts")
    confirmed = F.col("confirmed")
    centre = (confirmed + z**2 / 2) / (n + z**2)
    half_width = z * F.sqrt(confirmed * (1 - confirmed / n) + z**2 / 4) / (n + z**2)
    return bins.withColumns(
        {
            "conversion_rate": percentage("confirmed", "attempts"),
            "rate_low": 100 * (centre - half_width),
            "rate_high": 100 * (centre + half_width),
        }
    )


def regret_by_month(history: History) -> DataFrame:
    """Compare the scores of assigned agents with those of the top-ranked agents for each month.

    Fact rows are shuffled with their month and dictionary-encoded dimension values. They are aggregated after
    partitioning by agent, so a task can also partially aggregate each agent's statistics before the next shuffle.
    """
    codes = dimension_codes(history.assignments, history.bookings)
    assignments = history.assignments.withColumn(
        "month_start", month_start("assigned_at")
    )
    profile_metrics = compute_profile_metrics(
        codes.encode(assignments), codes.encode(history.bookings), keep_unbooked=True
    )
    partitioned = Skew.of(history.assignments, "agent_id").gather(
        profile_metrics, "agent_id"
    )
    monthly_metrics = materialize(
        total(
            partitioned,
            "agent_id",
            "lane",
            "month_start",
            *PROFILE_COLUMNS,
            "is_booked",
        ).drop("lane")
    )
    stats = materialize(
        build_snapshot_from_metrics(
            unpivot_by_dimension(codes.decode(monthly_metrics)), history.agents
        )
    )
    scorebook = Scorebook.from_snapshot(stats, history.agents)
    booked = monthly_metrics.filter("is_booked")
    best_agents = get_top_agents(
        scorebook, codes.decode(distinct_profiles(booked)), 1
    ).selectExpr(
        *PROFILE_COLUMNS, "agent_id AS best_agent_id", "final_score AS best_score"
    )
    assigned_scores = scorebook.score_agents(
        booked, busy=Skew.of(booked, "agent_id"), codes=codes
    ).filter("final_score IS NOT NULL")

    def build_exact_mean_expr(score_column: str) -> str:
        return f"double(sum(attempts * cast({score_column} AS decimal(22, 2)))) / sum(attempts)"

    return (
        join_lookup(assigned_scores, best_agents, PROFILE_COLUMNS)
        .groupBy("month_start")
        .agg(
            F.expr("sum(attempts) AS pair_count"),
            F.expr(
                "sum(if(agent_id = best_agent_id, attempts, 0)) AS best_agent_count"
            ),
            F.expr(f"{build_exact_mean_expr('final_score')} AS avg_assigned_score"),
            F.expr(f"{build_exact_mean_expr('best_score')} AS avg_best_score"),
        )
    )
