"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="matchdesk-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def output_dir(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target`` if set, otherwise a new path under the checkpoint directory."""
    return (
        str(target)
        if target
        else f"{get_checkpoint_dir(spark)}/matchdesk-{uuid.uuid4().hex}"
    )


def qualify_path(spark: SparkSession, folder: str) -> Any:
    """Return ``folder`` as a fully qualified Hadoop path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return checkpointed, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    checkpointed, metrics = materialize_with_aggregates(rows, row_count="count(*)")
    return checkpointed, metrics["row_count"]


def is_broadcastable(spark: SparkSession, measured_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``measured_bytes`` is within the broadcast limit."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and measured_bytes <= MAX_BROADCAST_BYTES


def materialize_with_size_check(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a DataFrame with a flat schema, and also return whether it can be broadcast."""
    string_size_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, data_type in rows.dtypes
        if data_type == "string"
    ]
    row_size_expr = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *string_size_exprs])
    checkpointed, metrics = materialize_with_aggregates(
        rows, size=f"coalesce(sum({row_size_expr}), 0)"
    )
    return checkpointed, is_broadcastable(rows.sparkSession, metrics["size"])


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame for the right side of a join, with a broadcast hint if it is small enough.

    Spark has no reliable size estimate for a checkpoint, so it would shuffle the large side before
    learning the actual size. Above the broadcast limit, the join falls back to a shuffle join.
    """
    checkpointed, can_broadcast = materialize_with_size_check(rows)
    return F.broadcast(checkpointed) if can_broadcast else checkpointed


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
