"""Scoring formulas: max-normalized sub-scores, the weighted final score and the ranking order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchdesk.config import BASELINE_POINTS, COMPONENT_SCORES, DIMENSIONS, Weights
from matchdesk.functions.arithmetic import round_score, max_normalized_score
from matchdesk.operators.relational import with_summary
from matchdesk.operators.tallies import STATS_KEY, VALUE_KEY, stack_dimensions
from matchdesk.sources.scratch import materialize

SCORED_MEASURES = ("conversion_rate", "avg_revenue", "confirmed")


def compute_dimension_maxima(stats: DataFrame) -> DataFrame:
    """Compute measure maxima per non-null dimension value in a snapshot, including agent ids not on the roster."""
    max_exprs = [F.max(measure).alias(f"max_{measure}") for measure in SCORED_MEASURES]
    return (
        stats.filter("dimension_value IS NOT NULL").groupBy(*VALUE_KEY).agg(*max_exprs)
    )


def get_requested_values(requests: DataFrame) -> DataFrame:
    """Return the distinct (dimension, value) pairs in the requests, including null values."""
    return requests.select(stack_dimensions()).distinct()


def compute_requested_maxima(stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the maxima for each requested value: 1 if it has no history, null for measures its score does not use."""

    def build_max_expr(measure: str) -> str:
        dimension_names = ", ".join(
            f"'{dimension.name}'"
            for dimension in DIMENSIONS
            if measure in dimension.points
        )
        return f"if(dimension IN ({dimension_names}), coalesce(max_{measure}, 1), NULL) AS max_{measure}"

    return (
        get_requested_values(requests)
        .join(compute_dimension_maxima(stats), list(VALUE_KEY), "left")
        .selectExpr(
            *VALUE_KEY,
            "max_confirmed IS NOT NULL AS has_history",
            *map(build_max_expr, SCORED_MEASURES),
        )
    )


def compute_dimension_scores(stats: DataFrame, maxima: DataFrame) -> DataFrame:
    """Compute the unrounded ``score`` per snapshot row with a value. A zero maximum gives null, so the default applies."""
    score = F.coalesce(
        *(
            F.when(F.expr(f"dimension = '{d.name}'"), max_normalized_score(d.points))
            for d in DIMENSIONS
        )
    )
    return stats.join(maxima, list(VALUE_KEY)).select(
        *STATS_KEY, "attempts", "confirmed", score.alias("score")
    )


def baseline_maxima(overall_stats: DataFrame) -> DataFrame:
    """Compute the maximum rating, years of service, conversion rate and average revenue across the roster."""
    return overall_stats.agg(
        *(F.max(measure).alias(f"max_{measure}") for measure in BASELINE_POINTS)
    )


def with_baseline_from_maxima(df: DataFrame) -> DataFrame:
    """Add the unrounded baseline score to rows containing an agent's overall statistics and their maxima.

    The baseline has no default: it is null if rating or years of service is null or has a maximum of 0.
    """
    clamped = df.withColumns(
        {
            f"max_{m}": F.expr(f"greatest(max_{m}, 1)")
            for m in ("conversion_rate", "avg_revenue")
        }
    )
    return clamped.withColumn(
        "baseline_quality_score", max_normalized_score(BASELINE_POINTS)
    )


def with_baseline(overall_stats: DataFrame) -> DataFrame:
    """Add the unrounded ``baseline_quality_score`` to the overall statistics of the whole roster."""
    overall_stats = materialize(overall_stats)
    return with_baseline_from_maxima(
        with_summary(overall_stats, baseline_maxima(overall_stats))
    )


def explode_variants(df: DataFrame, num_variants: int) -> DataFrame:
    """Replicate each row for ``num_variants`` weight sets, adding the weight set's index as ``variant``."""
    return df.selectExpr(
        "*",
        (
            "0 AS variant"
            if num_variants == 1
            else f"explode(sequence(0, {num_variants - 1})) AS variant"
        ),
    )


def with_weights(df: DataFrame, *weight_sets: Weights) -> DataFrame:
    """Add the weights and default score as columns. With multiple weight sets, each row's ``variant`` selects one."""

    def build_setting_expr(name: str) -> str:
        literals = [f"{float(getattr(weights, name))!r}D" for weights in weight_sets]
        return (
            literals[0]
            if len(literals) == 1
            else f"array({', '.join(literals)})[variant]"
        )

    weight_exprs = (
        f"{build_setting_expr(component)} AS {component}_weight"
        for component in COMPONENT_SCORES
    )
    return df.selectExpr(
        "*", *weight_exprs, f"{build_setting_expr('default_score')} AS default_score"
    )


def final_score(**scores: str) -> Column:
    """Return the rounded weighted sum of the unrounded sub-scores; ``scores`` overrides individual components."""
    score_exprs = {**COMPONENT_SCORES, **scores}
    return round_score(
        " + ".join(
            f"{component}_weight * ({score})"
            for component, score in score_exprs.items()
        )
    )


def with_final_score(df: DataFrame, *weight_sets: Weights) -> DataFrame:
    """Fill null dimension scores with the default score and add ``final_score``."""
    filled_scores = {
        d.score_column: F.expr(f"coalesce({d.score_column}, default_score)")
        for d in DIMENSIONS
    }
    scored = (
        with_weights(df, *weight_sets)
        .withColumns(filled_scores)
        .withColumn("final_score", final_score())
    )
    return scored.drop(
        "default_score", *(f"{component}_weight" for component in COMPONENT_SCORES)
    )


def with_rounded_scores(scored: DataFrame) -> DataFrame:
    """Round the five sub-scores for display."""
    return scored.withColumns(
        {column: round_score(column) for column in COMPONENT_SCORES.values()}
    )


def ranking_order(score_column: str = "final_score") -> list[Column]:
    """Return the sort order: score, rating and years of service descending (nulls last), then agent id ascending."""
    return [
        F.desc(score_column),
        F.desc("rating"),
        F.desc("years_of_service"),
        F.asc("agent_id"),
    ]


def ranks_before(other: str) -> Column:
    """Return whether this row's agent ranks ahead of the one in struct column ``other``. Both must have a score."""
    return F.expr(
        f"(final_score, rating, years_of_service, {other}.agent_id)"
        f" > ({other}.final_score, {other}.rating, {other}.years_of_service, agent_id)"
    )
