from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchdesk import StoredTable
from matchdesk.sources import scratch
from matchdesk.sources.store import ConcurrentWriteError, publishing_together
from matchdesk.streaming.keyed_table import KeyedTable, KeyFilter


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_keeps_older_versions_readable(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    v1_df = table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(spark.range(7, 8))
    assert (
        ids(v1_df),
        ids(table.read(as_of=2)),
        ids(StoredTable(spark, tmp_path).read()),
    ) == ([0, 1], [0, 1, 2], [7])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100, numPartitions=4).filter(
                F.assert_true(F.col("id") < 90, "stopped").isNull()
            )
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(5, 6))) == [5]


def test_versioned_append_is_idempotent_and_rejects_stale_versions(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1), number=4)
    table.append(spark.range(1), number=4)
    assert ids(table.read()) == [0]
    with pytest.raises(ValueError, match="too late"):
        table.append(spark.range(1), number=3)


def test_concurrent_writers_cannot_commit_same_version_twice(
    spark, tmp_path, monkeypatch
):
    writer_a = StoredTable(spark, tmp_path)
    writer_b = StoredTable(spark, tmp_path)
    writer_a.replace(spark.range(1))
    writer_b.append(spark.range(1, 2), number=2)
    writer_a.append(spark.range(1, 2), number=2)
    # Simulate a race: writer B commits between writer A's data write and its commit marker.
    original_mark = writer_a._mark
    monkeypatch.setattr(
        writer_a,
        "_mark",
        lambda path: writer_b.append(spark.range(2, 3)) or original_mark(path),
    )
    with pytest.raises(ConcurrentWriteError):
        writer_a.append(spark.range(9, 10))
    assert [version.number for version in writer_a.versions()] == [1, 2, 3]
    assert ids(StoredTable(spark, tmp_path).read()) == [0, 1, 2]


def test_multi_table_publish_is_atomic(spark, tmp_path):
    def read_visible_ids() -> list[list[int]]:
        return [
            ids(StoredTable(spark, tmp_path / name, spark.range(0).schema).read())
            for name in "ab"
        ]

    with pytest.raises(OSError), publishing_together(spark, tmp_path) as token:
        StoredTable(spark, tmp_path / "a", joint_token=token).replace(spark.range(9))
        raise OSError("stopped")
    with publishing_together(spark, tmp_path) as token:
        for name in "ab":
            StoredTable(spark, tmp_path / name, joint_token=token).replace(
                spark.range(1)
            )
        assert read_visible_ids() == [[], []]
    assert read_visible_ids() == [[0], [0]]


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert ids(StoredTable(spark, tmp_path, spark.range(0).schema).read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


@pytest.mark.parametrize(
    ("rewrite_share", "parts"),
    [(0, [4, 5]), (100, [1, 4, 5])],
    ids=["rewritten", "condensed"],
)
def test_upserts_and_deletes_survive_compaction(spark, tmp_path, rewrite_share, parts):
    def make_df(values: str):
        return spark.sql(f"SELECT int(key), int(id) FROM VALUES {values} AS t(key, id)")

    table = KeyedTable(spark, tmp_path, make_df("(0, 0)").schema, ["key"])
    table.max_parts, table.rewrite_share = 3, rewrite_share
    table.start_with(make_df("(1, 10), (2, 20), (2, 21), (3, 30), (3, 30), (NULL, 0)"))
    table.update(2, make_df("(1, 11), (NULL, 1)"))
    table.update(3, make_df("(2, 22)"), removed=make_df("(1, 0), (2, 0)"))
    table.update(4, make_df("(4, 40)"))
    table.update(5, make_df("(1, 12)"))
    assert [part.number for part in table.store.parts()] == parts
    assert ids(table.read(as_of=2)) == [1, 11, 20, 21, 30, 30]
    assert ids(table.read(as_of=3)) == [1, 22, 30, 30]
    assert ids(table.read()) == [1, 12, 22, 30, 30, 40]
    assert ids(
        table.read(
            as_of=3, matching=KeyFilter.of(make_df("(1, 0), (2, 0), (NULL, 0)"), "key")
        )
    ) == [1, 22]


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, with_settings
):
    def has_broadcast_hint(text_length: int) -> bool:
        lookup = scratch.materialize_lookup(
            spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
        )
        return "broadcast" in lookup._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    assert has_broadcast_hint(10) and not has_broadcast_hint(100)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not has_broadcast_hint(10)


def test_cluster_requires_explicit_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert scratch.output_dir(session, None).startswith("hdfs:///scratch/")
    assert checkpoint_dirs == ["hdfs:///scratch"]
