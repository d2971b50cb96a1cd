"""File access from executor tasks."""

from __future__ import annotations

import sys

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_parquet(uri: str) -> pq.ParquetFile:
    """Open a Parquet file listed by Spark, reading only its footer."""
    filesystem, path = resolve_uri(uri)
    return pq.ParquetFile(path, filesystem=filesystem)
