import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchdesk.llm.arrays import hash_rows, factorize_rows
from matchdesk.llm.components import connected_components, local_connected_components
from matchdesk.llm.hash_arrays import ShardedHashMap
from matchdesk.llm.joins import salted_join, with_key_aggregate
from tests.llm.support import reference_connected_components


def test_connected_components_of_path_star_and_disjoint_pairs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    path = nodes[:24]
    star = nodes[24:300]
    paired = nodes[300:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(paired[::2], paired[1::2]),
    ] * 2
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    components_df = connected_components(
        spark.range(8).selectExpr("id AS a", "id + 1 AS b")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 9), 0)
    assert (
        int(
            components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        <= 64
    )


def test_local_connected_components_matches_union_find():
    src, dst = np.random.default_rng(0).integers(300, size=(2, 220))
    assert dict(
        enumerate(local_connected_components(300, src, dst))
    ) == reference_connected_components(range(300), zip(src, dst))


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], "id", "left")
    assert (
        sorted(joined_df.collect(), key=lambda row: row.id)
        == df.join(lookup_df, "key", "left").orderBy("id").collect()
    )
    hot_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") == 7))
    )
    assert max(count for _, count in hot_counts_df.collect()) < 5000


def test_key_aggregate_matches_window_and_distributes_hot_key(spark, many_partitions):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 5 END AS key", "id"
    )
    actual_df = with_key_aggregate(df, ["key"], "id", "count(*) AS n", having="n > 1")
    expected_df = (
        df.dropna()
        .selectExpr("*", "count(*) OVER (PARTITION BY key) AS n")
        .filter("n > 1")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    hot_counts_df = (
        actual_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") == -1))
    )
    assert max(count for _, count in hot_counts_df.collect()) <= 5000


def test_factorize_rows_does_not_overflow():
    large_values = np.array([0, 2**40, 0, 2**40, 2**40])
    assert factorize_rows(
        large_values, large_values, np.array([1, 2**40, 1, 0, 2**40])
    ).tolist() == [0, 1, 0, 2, 1]


@pytest.mark.parametrize("entries", [0, 1, 1_000_000])
def test_hash_map_returns_stored_counts_and_zero_for_missing_keys(tmp_path, entries):
    hash_map = ShardedHashMap(str(tmp_path), 2, 2)
    hashes = hash_rows([np.arange(entries + 1000, dtype=np.uint64)])
    counts = np.arange(2 * entries).reshape(-1, 2) % 1001 + 1
    keys = hash_map.keys(hashes[:entries])
    sort_order = np.argsort(keys)
    for shard in range(hash_map.shards):
        shard_indices = sort_order[hash_map.shards_of(keys[sort_order]) == shard]
        hash_map.write(shard, keys[shard_indices], list(counts[shard_indices].T))
    actual = hash_map.reader()(hashes)
    assert (actual[:entries] == counts).all() and not actual[entries:].any()
    assert not hash_map.read(0).fingerprints.flags.owndata
