"""Hot key detection and skew handling. Only hot keys incur the overhead of being split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.operators.relational import join_null_safe
from matchdesk.sources.scratch import materialize_with_size_check

HOT_KEY_ROWS = 5000

_MIN_SAMPLE_HITS = 10
_MAX_HOT_KEYS = 2000


def hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the most frequent non-null ids among those with about ``HOT_KEY_ROWS`` rows or more.

    Frequencies are estimated from a sample of the key column, and are only used to choose between
    equivalent plans. An id cut off by ``_MAX_HOT_KEYS`` accounts for at most 0.05% of the rows.
    """
    sample = (
        rows.select(key)
        .dropna()
        .sample(min(1.0, _MIN_SAMPLE_HITS / HOT_KEY_ROWS), seed=0)
    )
    frequent_keys = sample.groupBy(key).count().filter(f"count >= {_MIN_SAMPLE_HITS}")
    return [
        row[key] for row in frequent_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def repartition_by_skewed_key(
    rows: DataFrame,
    key: str,
    hot: Sequence[int],
    spread_by: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition by ``key``, salting ``hot`` and null ids with ``spread_by`` to spread them over all partitions."""
    partition_exprs = key, F.expr(
        f"if({key} IS NULL OR {_in_list_sql(key, hot)}, {spread_by}, NULL)"
    )
    return (
        rows.repartition(num_partitions, *partition_exprs)
        if num_partitions
        else rows.repartition(*partition_exprs)
    )


def join_to_parents(
    children: DataFrame, parents: DataFrame, key: str, hot: Sequence[int]
) -> DataFrame:
    """Inner-join two large tables, where ``parents`` has at most one row per join key.

    The parent rows of ``hot`` ids are broadcast, so their children are not shuffled.
    """
    if not hot:
        return children.join(parents.hint("merge"), key)
    is_hot = F.expr(_in_list_sql(key, hot))
    hot_joined = children.filter(is_hot).join(F.broadcast(parents.filter(is_hot)), key)
    return (
        children.filter(~is_hot)
        .join(parents.hint("merge"), key)
        .unionByName(hot_joined)
    )


class Skew(NamedTuple):
    """A SQL expression that hashes the key columns, and the hashes of their hot values, including nulls."""

    hashing: str = ""
    hashes: Sequence[int] = ()

    @staticmethod
    def of(rows: DataFrame, *columns: str) -> Skew:
        # Equal numbers of different types hash differently, so cast both sides of a join to the same types.
        cast_exprs = (
            f"try_cast({name} AS {data_type})"
            for name, data_type in rows.select(*columns).dtypes
        )
        hash_sql = f"xxhash64({', '.join(cast_exprs)})"
        return Skew(hash_sql, hot_keys(rows.selectExpr(f"{hash_sql} AS hash"), "hash"))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Perform an inner or left-sided join on ``keys``, which must include the skewed columns.

        Rows with a hot key are salted with their partition id, which preserves their input distribution even if
        they are identical. Only the matching lookup rows are replicated, once per salt. Each side is read once.
        """
        join_fn = join_null_safe if null_safe else type(rows).join
        if not self.hashes:
            return join_fn(rows, lookup, list(keys), how)
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = _in_list_sql(self.hashing, self.hashes)
        salted = rows.withColumn(
            "_salt", F.expr(f"if({is_hot}, spark_partition_id() % {num_salts}, 0)")
        )
        replicated = lookup.withColumn(
            "_salt", F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
        )
        return join_fn(salted, replicated, [*keys, "_salt"], how).drop("_salt")

    def gather(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` and a new salt column, ``lane``, so grouping by a superset of them needs no shuffle.

        Rows with a hot key are salted with their current partition id, so they stay distributed.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.expr(
            f"if({_in_list_sql(self.hashing, self.hashes)}, spark_partition_id(), 0)"
        )
        return rows.withColumn("lane", salt).repartition(num_partitions, *keys, "lane")


NO_SKEW = Skew()


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a flat ``lookup`` table, broadcasting it if its measured size is small and salting otherwise."""
    materialized, is_small = materialize_with_size_check(lookup)
    if is_small:
        return join_null_safe(rows, F.broadcast(materialized), keys, how)
    return Skew.of(rows, *keys).join(rows, materialized, keys, how, null_safe=True)


def _in_list_sql(key: str, ids: Sequence[int]) -> str:
    return f"{key} IN ({', '.join(f'{value}L' for value in ids)})" if ids else "false"
