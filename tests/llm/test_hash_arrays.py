"""Tests that the compact encodings used to shuffle and store n-gram counts are lossless."""

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from matchdesk.llm.blocks import gather, partition_into_blocks
from matchdesk.llm.hash_arrays import ShardedHashMap


@pytest.mark.parametrize("is_mounted", [True, False])
@pytest.mark.parametrize(
    ("entries", "distinct"), [(0, 1), (1, 1), (5000, 255), (5000, 256), (5000, 1 << 40)]
)
def test_lookup_returns_counts_for_all_stored_keys(
    tmp_path, monkeypatch, entries, distinct, is_mounted
):
    if not is_mounted:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            ShardedHashMap,
            "_locate",
            lambda _, shard: (remote_fs, f"map/{shard}.arrow"),
        )
    rng = np.random.default_rng(0)
    hash_map = ShardedHashMap(tmp_path.as_uri(), shards=2, width=2)
    stored_hashes, missing_hashes = rng.integers(0, 1 << 64, (2, entries), np.uint64)
    counts = rng.integers(1, distinct + 1, entries)[:, np.newaxis] * [1, 3]
    keys = hash_map.keys(stored_hashes)
    for shard in range(hash_map.shards):
        shard_indices = [
            i for i in np.argsort(keys) if hash_map.shards_of(keys[i]) == shard
        ]
        hash_map.write(shard, keys[shard_indices], list(counts[shard_indices].T))
    lookup = hash_map.reader()
    assert np.array_equal(lookup(stored_hashes), counts)
    assert not lookup(np.append(missing_hashes, np.uint64(7))).any()


@pytest.mark.parametrize("arrange", [np.sort, np.asarray])
@pytest.mark.parametrize("records", [0, 1, 3000])
def test_delta_encoding_round_trips_sorted_and_unsorted_columns(records, arrange):
    rng = np.random.default_rng(1)
    values = arrange(rng.integers(0, 1 << 32, records, np.uint32))
    shards = rng.integers(0, 5, records)
    blocks = pa.record_batch(
        partition_into_blocks(shards, [values, np.arange(records)], as_steps=True)
    )
    _, (decoded, indices) = gather(
        [blocks] if records else [], [np.uint32, np.int64], as_steps=True
    )
    assert np.array_equal(decoded[np.argsort(indices)], values)
