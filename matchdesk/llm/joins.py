"""Many-to-one joins that tolerate arbitrarily skewed join keys.

A salt distributes each key's rows across all shuffle partitions. Lookup rows are replicated only to
the salts that occur for their key, so rare keys are not multiplied. The number of salts per key is
bounded by the number of partitions.

Salting takes several shuffles, each with a task per partition, and Spark keeps metadata for every stage
and task in memory. A side whose row count shows it to be ``small`` is therefore broadcast instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.blocks import materialize_compact_with_metrics
from matchdesk.sources.scratch import is_broadcastable

# Only narrow rows (a few numbers and hashes) are broadcast, up to about 2 MB in total.
MAX_SMALL_ROWS, _NARROW_ROW_BYTES = 1 << 15, 64


def is_small(spark: SparkSession, rows: int) -> bool:
    """Return whether a narrow table with this many rows can be broadcast."""
    return rows <= MAX_SMALL_ROWS and is_broadcastable(spark, rows * _NARROW_ROW_BYTES)


def materialize_for_joins(
    rows: DataFrame, records: str = "1"
) -> tuple[DataFrame, bool]:
    """Like ``materialize_compact``, but also return whether a narrow table of up to this many rows can be broadcast."""
    materialized, metrics = materialize_compact_with_metrics(
        rows, records, row_count="count(*)"
    )
    return materialized, is_small(rows.sparkSession, metrics["row_count"])


def broadcast_if(small: bool, rows: DataFrame) -> DataFrame:
    """Return ``rows``, with a broadcast hint if ``small`` is true."""
    return F.broadcast(rows) if small else rows


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup``, which must have one row per join key.

    Hashing the ``salt_by`` column distributes each key's rows across tasks. ``rows`` is read twice,
    unless ``lookup`` is ``small`` and is broadcast instead.
    """
    if small:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_joins(rows, [(lookup, keys)], salt_by, how)


def salted_joins(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Apply a salted join to each lookup on its own keys. Salts come from ``rows``, so no join is recomputed."""
    joined = salted = _with_salt(rows, salt_by)
    for lookup, keys in lookups:
        joined = _join_replicated(
            joined,
            _collect_salts_per_key(salted, keys).join(lookup, list(keys)),
            keys,
            how,
        )
    return joined.drop("_salt")


def with_key_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregate: str,
    having: str = "true",
    small: bool = False,
) -> DataFrame:
    """Add a per-key SQL ``aggregate`` to each row, like a window function but without one partition per key.

    Rows are dropped if their key is null or their aggregate fails ``having``. ``rows`` is read twice.
    Set ``small`` if the table of aggregates is small enough to broadcast.
    """
    if small:
        return rows.join(
            F.broadcast(rows.groupBy(*keys).agg(F.expr(aggregate)).filter(having)),
            list(keys),
        )
    salted = _with_salt(rows, salt_by)
    per_key = _collect_salts_per_key(salted, keys, F.expr(aggregate)).filter(having)
    return _join_replicated(salted, per_key, keys, "inner").drop("_salt")


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )


def _collect_salts_per_key(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"), *aggregates)


def _join_replicated(
    salted: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = per_key.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how)
