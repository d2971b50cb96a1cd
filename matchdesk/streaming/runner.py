"""Read tables as streams and process micro-batches with exactly-once semantics.

Spark replays an uncommitted batch with the same rows and batch ID. Jobs publish a batch's output under
a table version derived from that ID and read their tables as of the previous version. Replays are
therefore idempotent: they compute the same rows and publish only what is still missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from matchdesk.operators.relational import union_all
from matchdesk.schemas import Table
from matchdesk.sources.scratch import materialize
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import table_path

# Table version of the initial load; micro-batch versions follow it.
START_VERSION = 1

# Late data must never be dropped, so there is no watermark. RocksDB lets the state grow beyond memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available data and stops. With an ``interval`` such as ``"10 seconds"``
    it keeps running until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    The file or directory must exist. A stored table is rejected, since each new version would redeliver its rows.
    """
    if StoredTable(spark, f"{data_dir}/{table.name}").latest():
        raise ValueError(
            f"{data_dir}/{table.name} is a stored table; stream the files that it was loaded from"
        )
    source = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).exists(source):
        raise FileNotFoundError(
            f"There is nothing to stream at {table_path(data_dir, table)}"
        )
    # Spark streams a single file only if its path is a glob; a directory works either way.
    path = f"{data_dir}/{{{table.name}.parquet}}"
    # By default Spark would skip a file that arrives with a modification time over a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(path)


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine, so each task first deduplicates its Arrow batches
    statelessly. This avoids skew: a burst of duplicates of one request is shuffled as only a few rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["request_id"].unique(), batch["request_id"])
            )

    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams with different schemas, one struct column each, so they advance together under one checkpoint."""
    return union_all(
        stream.selectExpr(f"struct(*) AS {name}") for name, stream in streams.items()
    )


def rows_of(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch of :func:`union_streams`."""
    return batch.filter(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``handler(batch, version)`` for each micro-batch, resuming from ``checkpoint_dir``."""
    spark = stream.sparkSession
    view_name = f"batch_{uuid.uuid4().hex}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A stateful stream runs in a cloned session with adaptive query execution (AQE) disabled.
        # The global temp view exposes the batch to the caller's session, where AQE splits skewed joins.
        materialize(batch).createOrReplaceGlobalTempView(view_name)
        try:
            handler(
                spark.table(f"global_temp.{view_name}"), START_VERSION + 1 + batch_id
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_store_settings(spark):
        query = writer.trigger(**trigger_options).start()
    query.awaitTermination()


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults, which a query copies at startup. Existing settings take precedence."""
    settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
