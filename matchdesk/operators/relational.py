"""General-purpose DataFrame operations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from matchdesk.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null join keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup on integer keys, distributed evenly over ``num_partitions``; Spark would size partitions by bytes."""
    partition_expr = f"int(pmod({' + '.join(keys)}, {num_partitions})) AS _task"
    # Spark rejects columns that both sides inherit from the same DataFrame as ambiguous, so re-alias them.
    partitioned_dfs = (
        df.toDF(*df.columns)
        .selectExpr("*", partition_expr)
        .repartitionById(num_partitions, "_task")
        for df in (left, right)
    )
    left_groups, right_groups = (df.groupBy("_task", *keys) for df in partitioned_dfs)
    return left_groups.cogroup(right_groups)


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row using one scalar subquery."""
    summary_struct = summary.selectExpr("struct(*)").scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_expr: str
) -> DataFrame:
    """Return the row with the highest SQL ``version_expr`` per key, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), F.expr(version_expr)).alias("_row"))
        .select(*keys, "_row.*")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Sort ``df`` and add global 1-based row numbers without moving all rows to a single partition.

    The sort is range-partitioned; only the partition sizes are collected. ``order_by`` must
    have no ties, so that a recomputed partition gets the same row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row_id", F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(_row_id, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{offset_expr} + _row_id % {1 << _ROW_BITS} AS {output_column}"
    )


def number_within_partitions(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Sort within each existing partition and add per-partition 1-based row numbers."""
    sorted_df = df.sortWithinPartitions(*order_by)
    return sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() % {1 << _ROW_BITS} + 1 AS {output_column}"
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``running_<measure>``: the cumulative sum per key through the current row, including ties.

    A plain window would put all rows of a key in one task. Instead, rows are range-partitioned into
    similar sizes, summed within each partition, and offset by the key's total from earlier partitions.
    Measures must not be null.
    """
    partitioned = materialize(
        df.orderBy(*keys, *order_by).withColumn("_slice", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            *keys,
            "_slice",
            *(F.sum(m).over(preceding_window).alias(f"_carried_{m}") for m in measures),
        )
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    local_totals = partitioned.withColumns(
        {f"_local_{measure}": F.sum(measure).over(local_window) for measure in measures}
    )
    return local_totals.join(offsets, [*keys, "_slice"]).selectExpr(
        *df.columns,
        *(f"_local_{m} + coalesce(_carried_{m}, 0) AS running_{m}" for m in measures),
    )
