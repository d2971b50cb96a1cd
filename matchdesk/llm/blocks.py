"""Block-based shuffle for billions of small integer records.

One Spark row per n-gram would use several times the corpus size on disk. Instead, each task packs all
records for a shard into a single row: a columnar block with each byte plane compressed separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from matchdesk.llm.arrays import find_run_offsets
from matchdesk.llm.texts import Batches, Columns
from matchdesk.sources.scratch import materialize_with_aggregates

BLOCK_SCHEMA = "shard int, payload binary"

# Target number of records a task holds in memory. Larger inputs get more shards of the same size.
RECORDS_PER_SHARD = 1_500_000

# Each batch has three off-heap copies: two in the executor and one in its Python worker.
BATCH_BYTES = 6 << 20


def compute_shard_count(spark: SparkSession, num_records: int) -> int:
    """Return the number of shards needed to stay within ``RECORDS_PER_SHARD`` and use every core."""
    return max(
        -(-num_records // RECORDS_PER_SHARD), spark.sparkContext.defaultParallelism
    )


def materialize_compact(df: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Materialise ``df`` and coalesce it to suit its size. ``weight_sql`` is SQL for each row's weight in records."""
    return materialize_compact_with_metrics(df, weight_sql)[0]


def materialize_compact_with_metrics(
    df: DataFrame, weight_sql: str = "1", **aggregates: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like ``materialize_compact``, but also evaluate the SQL ``aggregates`` in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(
        df, records=f"coalesce(sum({weight_sql}), 0)", **aggregates
    )
    return (
        materialized_df.coalesce(
            compute_shard_count(df.sparkSession, metrics["records"])
        ),
        metrics,
    )


def partition_into_blocks(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray], as_steps: bool = False
) -> Columns:
    """Partition records into one block per shard, preserving their order within each block.

    With ``as_steps``, the first column is delta-encoded, which gives small values if it is sorted.
    """
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    offsets = find_run_offsets(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, stop in pairwise(offsets):
        block = [column[order[start:stop]] for column in columns]
        if as_steps:
            block[0][1:] = np.diff(block[0])
        payloads.append(b"".join(_compress(block, compressor)))
    return {"shard": shard_ids[offsets[:-1]].astype(np.int32), "payload": payloads}


def _compress(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> Iterator[bytes]:
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            yield stream.compress(plane.copy())
            yield stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    yield stream.flush()


def shuffle_blocks(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition blocks to exactly one shard per task. Placeholder rows ensure empty shards are processed too."""
    placeholders_df = blocks_df.sparkSession.range(num_shards).selectExpr(
        "int(id) AS shard", "binary(NULL) AS payload"
    )
    return blocks_df.union(placeholders_df).repartitionById(num_shards, "shard")


def gather(
    batches: Batches, dtypes: Sequence[type], as_steps: bool = False
) -> tuple[int, list[np.ndarray]]:
    """Decode a partition from ``shuffle_blocks`` into its shard id and record columns. Record order is unspecified.

    ``as_steps`` must match the value passed to ``partition_into_blocks``.
    """
    shard_id = 0
    column_chunks = [[np.empty(0, dtype)] for dtype in dtypes]
    plane_ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        shard_id = batch["shard"][0].as_py()
        for payload in batch["payload"].drop_null():
            planes = np.frombuffer(
                decompressor.decompress(payload.as_buffer()), np.uint8
            ).reshape(plane_ends[-1], -1)
            for chunks, dtype, column_planes in zip(
                column_chunks, dtypes, np.split(planes, plane_ends[:-1])
            ):
                chunks.append(np.stack(column_planes, axis=1).view(dtype).ravel())
            if as_steps:
                column_chunks[0][-1] = np.cumsum(column_chunks[0][-1], dtype=dtypes[0])
    return shard_id, [np.concatenate(column_chunks.pop(0)) for _ in dtypes]


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable deletion of shuffle files as soon as an action ends. Intended for actions that persist their result."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES`` plus one row, regardless of row width."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
