"""Versioned Parquet tables with atomic writes.

Every write goes to a new directory and is then published by renaming a marker into place::

    <path>/0000000001-whole-<token>/          full snapshot of the table
    <path>/0000000001-whole-<token>.<name>/   side table that belongs to that version
    <path>/0000000002-added-<token>/          appended rows
    <path>/0000000003-recap-<token>/          compacted rows that replace all earlier appends
    <path>/_published/<number>/<dir name>     version marker; only one writer can claim a number

An interrupted job leaves only a directory without a marker, which readers ignore. Nothing is ever
overwritten or deleted, so earlier versions stay readable. A write with an explicit version ``number``
is idempotent: it is a no-op if that version already exists.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchdesk.sources.scratch import run_in_parallel

# Token prefix for multi-table transactions. Their versions become visible only once
# ``_commits/<token>`` exists in the table's parent directory.
_JOINT = "joint"


class ConcurrentWriteError(RuntimeError):
    """Another writer published the next version first. Nothing was changed, and the job is safe to retry."""


class Version(NamedTuple):
    """A published table version and its directory."""

    number: int
    kind: str
    token: str
    path: str


class StoredTable:
    """A versioned table on any file system that Spark can write to.

    Given a ``joint_token`` from :func:`publishing_together`, its writes stay hidden until that transaction
    commits. ``layout`` holds options for the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        joint_token: str | None = None,
        layout: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._joint_token = joint_token
        self._layout = layout or {}
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Markers are immutable, so each is read once and cached.
        self._markers: dict[str, Version] = {}

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [
            version for version in self._marked() if self._is_committed(version.token)
        ]

    def latest(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        return max((version.number for version in self.versions()), default=0)

    def next_number(self) -> int:
        """Return the next version number, skipping any claimed by uncommitted transactions."""
        return max((version.number for version in self._marked()), default=0) + 1

    def expect_next(self, number: int) -> None:
        """Raise :class:`ConcurrentWriteError` if ``number`` is no longer the next version number."""
        if self.next_number() != number:
            raise ConcurrentWriteError(
                f"Another writer published version {number} of {self.path} meanwhile"
            )

    def parts(self, as_of: int | None = None) -> list[Version]:
        """Return the versions that make up the table. All others are needed only for time travel."""
        parts = []
        for version in self.versions():
            if as_of is not None and version.number > as_of:
                break
            if version.kind != "added":
                parts = parts[:1] if version.kind == "recap" else []
            parts.append(version)
        return parts

    def size_of(self, version: Version) -> int:
        """Return the size of a version's directory in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(version.path)
        ).getLength()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of``."""
        return self.read_parts(self.parts(as_of))

    def read_parts(self, parts: Sequence[Version]) -> DataFrame:
        """Read the given versions. If there are none and the schema is known, return an empty DataFrame."""
        if not parts and self.schema is None:
            raise FileNotFoundError(f"Nothing is published at {self.path}")
        if not parts:
            null_exprs = [
                f"cast(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(part.path for part in parts))

    def side_tables(
        self, as_of: int | None = None, **schemas: StructType
    ) -> dict[str, DataFrame]:
        """Return the latest full snapshot's side tables by name. Pass ``schemas`` to skip schema inference."""
        patterns = [
            self._hadoop_path(f"{snapshot.path}.*")
            for snapshot in self.parts(as_of)[:1]
        ]
        paths = [
            status.getPath().toString()
            for pattern in patterns
            for status in self._files.globStatus(pattern)
        ]
        paths_by_name = {path.rpartition(".")[2]: path for path in paths}
        return {
            name: self.spark.read.load(path, "parquet", schemas.get(name))
            for name, path in paths_by_name.items()
        }

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
        beside: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Atomically publish ``rows`` as a full snapshot with the side tables in ``beside``, and read it back."""
        return self.read(
            self._publish(rows, "whole", number, partition_by, beside or {})
        ).select(*rows.columns)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append ``rows`` as a new version."""
        self._publish(rows, "added", number, (), {})

    def recap(self, rows: DataFrame, number: int) -> None:
        """Publish ``rows`` as a compaction that replaces all appends since the latest full snapshot."""
        self._publish(rows, "recap", number, (), {})

    def _publish(
        self,
        rows: DataFrame,
        kind: str,
        requested_number: int | None,
        partition_by: Sequence[str],
        beside: Mapping[str, DataFrame],
    ) -> int:
        if self.schema is None:
            self.schema = rows.schema
        if any(version.number == requested_number for version in self.versions()):
            return requested_number
        next_number = self.next_number()
        number = next_number if requested_number is None else requested_number
        if number < next_number:
            raise ValueError(
                f"{self.path} is at version {next_number - 1}, so version {number} comes too late"
            )
        version_dir = (
            f"{number:010d}-{kind}-{self._joint_token or uuid.uuid4().hex[:12]}"
        )
        run_in_parallel(
            self.spark,
            partial(
                rows.write.options(**self._layout).partitionBy(*partition_by).parquet,
                f"{self.path}/{version_dir}",
            ),
            *(
                partial(side_table.write.parquet, f"{self.path}/{version_dir}.{name}")
                for name, side_table in beside.items()
            ),
        )
        if not self._mark(version_dir):
            raise ConcurrentWriteError(
                f"Another writer published version {number} of {self.path} meanwhile"
            )
        return number

    def _mark(self, version_dir: str) -> bool:
        """Try to claim the version number. Relies on a rename never overwriting a non-empty directory."""
        staging_path = self._hadoop_path(
            f"{self.path}/_published/_draft-{uuid.uuid4().hex}"
        )
        marker_path = self._hadoop_path(
            f"{self.path}/_published/{version_dir.partition('-')[0]}"
        )
        self._files.create(staging_path.suffix(f"/{version_dir}"), False).close()
        return self._files.rename(staging_path, marker_path) and self._files.exists(
            marker_path.suffix(f"/{version_dir}")
        )

    def _marked(self) -> list[Version]:
        for number in self._names_in("_published", r"\d{10}") - self._markers.keys():
            for version_dir in self._names_in(
                f"_published/{number}", r"\d{10}-\w+-\w+"
            ):
                self._markers[number] = Version(
                    int(number),
                    *version_dir.split("-")[1:],
                    f"{self.path}/{version_dir}",
                )
        return sorted(self._markers.values())

    def _names_in(self, subdir: str, pattern: str) -> set[str]:
        path = self._hadoop_path(f"{self.path}/{subdir}")
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return {name for name in names if re.fullmatch(pattern, name)}

    def _is_committed(self, token: str) -> bool:
        if not token.startswith(_JOINT) or token == self._joint_token:
            return True
        return self._files.exists(
            self._hadoop_path(self.path).getParent().suffix(f"/_commits/{token}")
        )


@contextmanager
def publishing_together(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a transaction token for tables directly under ``target``, and commit their writes atomically on success."""
    token = f"{_JOINT}{uuid.uuid4().hex[:12]}"
    yield token
    commit_path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/_commits/{token}")
    commit_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        commit_path, False
    ).close()
