"""Additive models with one coefficient per agent, per dimension value, or per agent and value.

There are as many coefficients as statistics, so they are stored in a DataFrame and fitted and applied
with joins, never collected into a single vector. Each is shrunk towards 0, so predictions for an agent
or value with little history stay near the average, and unseen ones contribute nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.operators.relational import union_all
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.sources.scratch import materialize_lookup, materialize_with_size_check

_EFFECT_KEY_COLUMNS = ("term", "agent_id", "dimension_value")
_NEWTON_STEP = "sum(gradient) / (sum(curvature) + max(prior))"
# Clip the Newton step, which overshoots far from the optimum (e.g. for a very rare outcome).
_MAX_STEP = 3


class Term(NamedTuple):
    """A group of coefficients. ``prior`` is the evidence needed to move one halfway from 0 to its raw estimate."""

    dimension: str | None
    per_agent: bool
    prior: float

    @property
    def name(self) -> str:
        return "_".join(
            [
                "effect_of",
                *(["agent"] if self.per_agent else []),
                *filter(None, [self.dimension]),
            ]
        )


def get_coefficients(effects: DataFrame, term: Term) -> DataFrame:
    """Return a term's join keys, followed by its coefficients in a column named after the term."""
    dimension_cols = [f"dimension_value AS {term.dimension}"] if term.dimension else []
    agent_cols = ["agent_id"] if term.per_agent else []
    return effects.filter(f"term = '{term.name}'").selectExpr(
        *agent_cols, *dimension_cols, f"effect AS {term.name}"
    )


def add_effects(
    df: DataFrame,
    effects: DataFrame,
    terms: Sequence[Term],
    prediction_col: str,
    agent_skew: Skew = NO_SKEW,
) -> DataFrame:
    """Add each row's coefficients to ``prediction_col``, spreading the hot keys in ``agent_skew`` across tasks."""
    joined = df
    for term in terms:
        coefficients = get_coefficients(effects, term)
        joined = (agent_skew if term.per_agent else NO_SKEW).join(
            joined, coefficients, coefficients.columns[:-1], "left"
        )
    sum_expr = " + ".join(
        [prediction_col, *(f"coalesce({term.name}, 0)" for term in terms)]
    )
    return joined.withColumn(prediction_col, F.expr(sum_expr)).select(*df.columns)


def fit_stages(
    train_df: DataFrame,
    stages: Sequence[Sequence[Term]],
    prediction_col: str,
    gradient: str,
    curvature: str,
) -> DataFrame:
    """Fit terms stagewise, each stage on the residuals of the previous ones.

    ``prediction_col`` holds the initial prediction; ``gradient`` and ``curvature`` are the
    log-likelihood's first and negated second derivatives at that prediction. Each stage is one regularized
    Newton step for all its coefficients, computed in a single aggregation. A term may appear in several stages.
    """
    steps, agent_ids = [], train_df.select("agent_id")
    for terms in stages:
        stack_args = ", ".join(
            f"'{t.name}', {'agent_id' if t.per_agent else 'bigint(NULL)'}, {t.dimension or 'string(NULL)'}, {t.prior}D"
            for t in terms
        )
        step, can_broadcast = materialize_with_size_check(
            train_df.selectExpr(
                f"{gradient} AS gradient",
                f"{curvature} AS curvature",
                f"stack({len(terms)}, {stack_args}) AS (term, agent_id, dimension_value, prior)",
            )
            .groupBy(*_EFFECT_KEY_COLUMNS)
            .agg(
                F.expr(
                    f"least(greatest({_NEWTON_STEP}, -{_MAX_STEP}), {_MAX_STEP}) AS effect"
                )
            )
        )
        steps.append(step)
        if can_broadcast:
            train_df = add_effects(train_df, F.broadcast(step), terms, prediction_col)
        else:
            train_df = add_effects(
                train_df, step, terms, prediction_col, Skew.of(agent_ids, "agent_id")
            )
    return sum_effects(steps)


def sum_effects(effect_dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum coefficient tables by key, rounding to remove floating-point noise that depends on summation order."""
    return (
        union_all(effect_dfs)
        .groupBy(*_EFFECT_KEY_COLUMNS)
        .agg(F.expr("round(sum(effect), 8) AS effect"))
    )


def build_effects_lookup(effects: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Build a lookup for ``terms`` only, so a few shared coefficients can be broadcast even if the table is large."""
    return materialize_lookup(
        effects.filter(F.col("term").isin([term.name for term in terms]))
    )
