"""Rates, means and rounding that are unaffected by row order or floating-point representation error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator`` rounded half-up to two decimals, or 0 if the denominator is 0.

    Rounding uses integer arithmetic: with doubles, 23 out of 160 would give 14.37 instead of 14.38.
    """
    return f"if({denominator} = 0, 0D, ((20000L * {numerator} + {denominator}) div (2L * {denominator})) / 100)"


def percentage(numerator: str, denominator: str) -> Column:
    return F.expr(percentage_sql(numerator, denominator))


def mean_or_zero_sql(total: str, count: str) -> str:
    """Return SQL for the mean of ``count`` values from their exact decimal ``total``, or 0 if there are none."""
    return f"coalesce(try_divide(double({total}), {count}), 0D)"


def mean_or_zero(total: str, count: str) -> Column:
    return F.expr(mean_or_zero_sql(total, count))


def mean_to_one_decimal(total: str, count: str) -> Column:
    """Return the mean of integer values rounded half-up to one decimal, or null if ``count`` is 0."""
    return F.expr(f"((20L * {total} + {count}) div nullif(2L * {count}, 0)) / 10")


def round_score(score: str) -> Column:
    """Round a score half-up to two decimals.

    An epsilon of 1e-9 is added after scaling so that ties still round up when floating-point error
    leaves them just below the midpoint.
    """
    return F.expr(f"floor(({score}) * 100 + 0.5D + 1e-9) / 100")


def max_normalized_score(weights: Mapping[str, int]) -> Column:
    """Sum ``weights[m] * m / max_m`` over the metrics ``m``; null if a maximum is 0 or a metric is null."""
    return F.expr(
        " + ".join(
            f"try_divide({metric}, max_{metric}) * {weight}"
            for metric, weight in weights.items()
        )
    )
