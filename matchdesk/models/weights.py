"""Fit the final score's component weights to subsequent booking outcomes."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from matchdesk.config import COMPONENT_SCORES, DEFAULT_WEIGHTS, Weights
from matchdesk.sources.scratch import materialize


def fit_weights(
    scored: DataFrame, current_weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimise the variance of ``100 * is_confirmed`` minus the score.

    The residual variance depends only on the covariances of the five component scores and the
    outcome, so a single aggregation is enough.
    """
    columns = [*COMPONENT_SCORES.values(), "100 * is_confirmed"]
    covariances = ", ".join(
        f"covar_pop({left}, {right})"
        for left, right in combinations_with_replacement(columns, 2)
    )
    moments = materialize(
        scored.filter("final_score IS NOT NULL").selectExpr(
            "count(*) AS training_rows", f"array({covariances}) AS triangle"
        )
    )
    row_count, covariance_values = moments.first()
    learned = initial = [
        getattr(current_weights, component) for component in COMPONENT_SCORES
    ]
    if row_count:
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = covariance_values
        covariance_matrix = upper + np.triu(upper, 1).T
        learned = minimise_on_simplex(
            covariance_matrix[:-1, :-1], covariance_matrix[:-1, -1]
        ).tolist()
    stack_args = ", ".join(
        f"'{name}', {old!r}D, {new!r}D"
        for name, old, new in zip(COMPONENT_SCORES, initial, learned)
    )
    return moments.selectExpr(
        f"stack({len(initial)}, {stack_args}) AS (component, current_weight, learned_weight)",
        "training_rows",
    )


def minimise_on_simplex(quadratic: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """Minimise ``w'Qw - 2c'w`` subject to ``w >= 0`` and ``sum(w) = 1`` by enumerating all sets of non-zero weights."""
    size, candidates = len(linear), []
    for support_size in range(1, size + 1):
        for support in map(list, combinations(range(size), support_size)):
            kkt_matrix = np.block(
                [
                    [quadratic[np.ix_(support, support)], np.ones((support_size, 1))],
                    [np.ones(support_size), 0],
                ]
            )
            weights = np.zeros(size)
            weights[support] = np.linalg.lstsq(
                kkt_matrix, np.append(linear[support], 1)
            )[0][:-1].clip(min=0)
            if weights.sum() > 0:
                candidates.append(weights / weights.sum())
    return min(
        [*candidates, *np.eye(size)],
        key=lambda weights: weights @ quadratic @ weights - 2 * linear @ weights,
    )
