"""Additive booking outcome metrics, from which every statistic is derived.

The metrics can be summed and subtracted in any order, so they can be pre-aggregated before a
shuffle and updated incrementally with deltas.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from matchdesk.config import DIMENSIONS, OVERALL, PROFILE_COLUMNS, Dimension
from matchdesk.functions.arithmetic import mean_or_zero, percentage
from matchdesk.functions.outcomes import confirmed_revenue, is_cancelled, is_confirmed
from matchdesk.operators.codes import DictionaryEncoding
from matchdesk.operators.skew import repartition_by_skewed_key, hot_keys
from matchdesk.sources.scratch import run_in_parallel

# ``sales`` counts confirmed bookings with non-null revenue, and ``revenue`` sums that revenue.
MEASURES = ("attempts", "confirmed", "cancelled", "sales", "revenue")
REVENUE_TOTAL_TYPE = DecimalType(28, 2)
VALUE_KEY = ("dimension", "dimension_value")
STATS_KEY = (*VALUE_KEY, "agent_id")


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each measure, defaulting to 0 for groups with no values."""
    types = {
        measure: (
            REVENUE_TOTAL_TYPE.simpleString()
            if measure.endswith("revenue")
            else "bigint"
        )
        for measure in measures
    }
    return [
        F.expr(f"cast(coalesce(sum({measure}), 0) AS {types[measure]}) AS {measure}")
        for measure in measures
    ]


def total(metrics: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return metrics.groupBy(*keys).agg(*sum_measures())


def negate_metrics(metrics: DataFrame) -> DataFrame:
    """Negate each measure so that the rows are subtracted when summed."""
    return metrics.withColumns({measure: F.negative(measure) for measure in MEASURES})


def with_rates(metrics: DataFrame) -> DataFrame:
    """Add ``conversion_rate`` and ``avg_revenue``."""
    return metrics.withColumns(
        {
            "conversion_rate": percentage("confirmed", "attempts"),
            "avg_revenue": mean_or_zero("revenue", "sales"),
        }
    )


def compute_booking_metrics(bookings: DataFrame) -> DataFrame:
    """Add row-level measure columns to each booking."""
    return bookings.withColumns(
        {
            "attempts": F.lit(1),
            "confirmed": is_confirmed(),
            "cancelled": is_cancelled(),
            "sales": F.isnotnull(confirmed_revenue()).cast("int"),
            "revenue": confirmed_revenue(),
        }
    )


def join_booking_outcomes(
    assignments: DataFrame, outcomes: DataFrame, keep_unbooked: bool
) -> DataFrame:
    """Join assignments to their booking metrics.

    With ``keep_unbooked``, an assignment without bookings is kept as one failed attempt, and its
    ``is_booked`` is false.
    """
    # Both sides are fact tables. The hint prevents a broadcast if Spark underestimates either one's size.
    joined = assignments.hint("merge").join(
        outcomes, "assignment_id", "left" if keep_unbooked else "inner"
    )
    return joined.withColumns(
        {
            "is_booked": F.isnotnull("attempts"),
            "attempts": F.expr("coalesce(attempts, 1)"),
        }
    )


def compute_assignment_metrics(
    assignments: DataFrame,
    bookings: DataFrame,
    split_by: Sequence[str] = (),
    keep_unbooked: bool = False,
    combine_first: bool | None = None,
) -> DataFrame:
    """Return assignments with their booking metrics, retaining the booking columns in ``split_by``.

    ``combine_first`` pre-aggregates bookings, reducing a skewed assignment to a few rows before the
    join. This is free without ``split_by``. With ``split_by`` it costs an extra shuffle, so by
    default it is done only if ``assignment_id`` has hot keys.
    """
    if combine_first is None:
        combine_first = not split_by or bool(hot_keys(bookings, "assignment_id"))
    keys = ["assignment_id", *split_by]
    metrics = compute_booking_metrics(bookings)
    outcomes = (
        total(metrics, *keys) if combine_first else metrics.select(*keys, *MEASURES)
    )
    return join_booking_outcomes(assignments, outcomes, keep_unbooked)


def booking_columns(dimensions: Sequence[Dimension] = DIMENSIONS) -> list[str]:
    """Return the names of the dimensions that come from the bookings table."""
    return [dimension.name for dimension in dimensions if dimension.table == "bookings"]


def stack_dimensions(
    dimensions: Sequence[Dimension] = DIMENSIONS, with_overall: bool = False
) -> Column:
    """Build a ``stack`` expression that unpivots dimensions into ``dimension`` and ``dimension_value``."""
    entries = [f"'{dimension.name}', {dimension.name}" for dimension in dimensions]
    if with_overall:
        entries.append(f"'{OVERALL}', string(NULL)")
    return F.expr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (dimension, dimension_value)"
    )


def compute_profile_metrics(
    assignments: DataFrame,
    bookings: DataFrame,
    keep_unbooked: bool = False,
    combine_first: bool | None = None,
) -> DataFrame:
    """Return assignment metrics with all four dimension columns."""
    return compute_assignment_metrics(
        assignments, bookings, booking_columns(), keep_unbooked, combine_first
    )


def unpivot_by_dimension(
    metrics: DataFrame,
    with_overall: bool = True,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Unpivot each row of profile metrics into one row per dimension, to be summed by ``STATS_KEY``.

    Unbooked assignments count only toward the overall metrics.
    """
    stacked = metrics.select(
        stack_dimensions(dimensions, with_overall), "agent_id", "is_booked", *MEASURES
    )
    return stacked.filter(f"is_booked OR dimension = '{OVERALL}'").drop("is_booked")


def dimension_codes(assignments: DataFrame, bookings: DataFrame) -> DictionaryEncoding:
    """Build a dictionary encoding for the four dimensions, whose strings would otherwise dominate shuffle size."""
    assignment_encoding, booking_encoding = run_in_parallel(
        assignments.sparkSession,
        partial(
            DictionaryEncoding.of,
            assignments,
            *(name for name in PROFILE_COLUMNS if name not in booking_columns()),
        ),
        partial(DictionaryEncoding.of, bookings, *booking_columns()),
    )
    return DictionaryEncoding({**assignment_encoding.lists, **booking_encoding.lists})


def compute_dimension_metrics(
    assignments: DataFrame, bookings: DataFrame, with_overall: bool = True
) -> DataFrame:
    """Compute :func:`unpivot_by_dimension` over the full history with a single join.

    Rows are repartitioned by agent before unpivoting. Otherwise, with many agents, each task has too
    few rows per agent for partial aggregation to help, and five times the fact rows are shuffled.
    Dimension values are dictionary-encoded for the shuffle. Hot agent keys are salted with the
    join's partition ID, so the assignment ID does not need to be shuffled.
    """
    hot_agent_ids, hot_assignment_ids, encoding = run_in_parallel(
        assignments.sparkSession,
        partial(hot_keys, assignments, "agent_id"),
        partial(hot_keys, bookings, "assignment_id"),
        partial(dimension_codes, assignments, bookings),
    )
    encoded_facts = encoding.encode(assignments), encoding.encode(bookings)
    metrics = compute_profile_metrics(
        *encoded_facts,
        keep_unbooked=with_overall,
        combine_first=bool(hot_assignment_ids),
    )
    repartitioned = repartition_by_skewed_key(
        metrics.withColumn("task", F.spark_partition_id()),
        "agent_id",
        hot_agent_ids,
        spread_by="task",
    )
    return unpivot_by_dimension(encoding.decode(repartitioned), with_overall)
