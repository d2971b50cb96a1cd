"""A stored table for streaming lookups and upserts by key, whose cost scales with batch size, not table size.

Rows are sorted by their first key column and written in small Parquet pages. A batch's keys are pushed
down as range predicates, so Spark's Parquet reader skips all other row groups and pages.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from matchdesk.operators.relational import join_null_safe, get_latest_per_key, union_all
from matchdesk.operators.skew import NO_SKEW, Skew
from matchdesk.schemas import struct
from matchdesk.sources.scratch import materialize_lookup
from matchdesk.sources.store import StoredTable, Version
from matchdesk.streaming.runner import START_VERSION

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "65536",
    "parquet.page.row.count.limit": "1024",
}
_MAX_FILTER_RANGES = 32


class KeyFilter(NamedTuple):
    """A set of values of one key column, and a predicate that covers them with a few ranges."""

    values: DataFrame
    ranges: Column

    @staticmethod
    def of(df: DataFrame, column: str) -> KeyFilter:
        values = materialize_lookup(df.select(column).distinct())
        key = F.col(column)
        partitions = values.repartitionByRange(_MAX_FILTER_RANGES, key).groupBy(
            F.spark_partition_id()
        )
        bounds = partitions.agg(
            F.min(key), F.max(key), F.bool_or(key.isNull())
        ).collect()
        ranges = _joined([(low, high) for _, low, high, _ in bounds if low is not None])
        null_filter = (
            key.isNull() if any(has_null for *_, has_null in bounds) else F.lit(False)
        )
        return KeyFilter(
            values,
            reduce(
                operator.or_,
                (key.between(*key_range) for key_range in ranges),
                null_filter,
            ),
        )

    def among(self, df: DataFrame) -> DataFrame:
        return join_null_safe(
            df.filter(self.ranges), self.values, self.values.columns, "left_semi"
        )


def _joined(ranges: Sequence[tuple]) -> list[tuple]:
    """Merge ID ranges across gaps no wider than either adjacent range, which at most doubles their coverage.

    Such gaps prune very little data, and evaluating a long predicate on a row costs several times as much as reading it.
    """
    ranges = sorted(ranges)
    merged = ranges[:1]
    for (prev_low, prev_high), (low, high) in pairwise(ranges):
        should_merge = (
            isinstance(low, int)
            and low - prev_high <= min(prev_high - prev_low, high - low) + 1
        )
        merged.append((merged.pop()[0] if should_merge else low, high))
    return merged


class KeyedTable:
    """A merge-on-read table consisting of a base version and the updates written since.

    Once ``max_parts`` versions accumulate, the updates are compacted into one to keep reads cheap.
    The base is rewritten only when the updates reach ``rewrite_share`` of its size.
    """

    max_parts = 16
    rewrite_share = 0.25

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        stored_schema = StructType(
            [*schema, *struct(_version=LongType(), _removed=BooleanType())]
        )
        self.store = StoredTable(
            spark, path, stored_schema, layout=_PARQUET_WRITE_OPTIONS
        )

    def start_with(self, df: DataFrame, version: int = START_VERSION) -> None:
        """Write ``df`` as the table's base version, unless that version has already been written."""
        self.store.replace(df.select(*self.columns).orderBy(self.keys[0]), version)

    def read(
        self, as_of: int | None = None, matching: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering its first key column with ``matching``."""
        parts = self.store.parts(as_of)
        base, updates = (
            self.store.read_parts(subset) for subset in (parts[:1], parts[1:])
        )
        if matching is not None:
            base = matching.among(base)
            updates = matching.among(updates)
        return self._merged(base, updates) if parts[1:] else base.select(*self.columns)

    def update(
        self, version: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``removed``. A key present in both is upserted."""
        updates = df.selectExpr(
            *self.columns, f"{version}L AS _version", "false AS _removed"
        )
        if removed is not None:
            tombstones = removed.selectExpr(
                *self.keys, f"{version}L AS _version", "true AS _removed"
            )
            updates = union_all([updates, tombstones])
        parts = self.store.parts(version - 1)
        if not parts:
            self.start_with(df, version)
        elif len(parts) < self.max_parts:
            self.store.append(updates.sortWithinPartitions(self.keys[0]), version)
        else:
            self._condense(
                version, parts, self.store.read_parts(parts[1:]).unionByName(updates)
            )

    def _condense(
        self, version: int, parts: Sequence[Version], updates: DataFrame
    ) -> None:
        base_size, *update_sizes = map(self.store.size_of, parts)
        if sum(update_sizes) < self.rewrite_share * base_size:
            self.store.recap(self._newest(updates).orderBy(self.keys[0]), version)
        else:
            base = self.store.read_parts(parts[:1])
            self.start_with(
                self._merged(base, updates, Skew.of(base, *self.keys)), version
            )

    def _newest(self, updates: DataFrame) -> DataFrame:
        return get_latest_per_key(updates, self.keys, "(_version, NOT _removed)")

    def _merged(
        self, base: DataFrame, updates: DataFrame, skew: Skew = NO_SKEW
    ) -> DataFrame:
        unchanged = skew.join(
            base, updates.select(*self.keys), self.keys, "left_anti", null_safe=True
        )
        return unchanged.unionByName(
            self._newest(updates).filter("NOT _removed")
        ).select(*self.columns)
