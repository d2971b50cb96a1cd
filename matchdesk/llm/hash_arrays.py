"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A hash's upper 32 bits select a bucket and its lower 32 bits are the fingerprint. Each shard is one file
in the shared folder, holding the sorted fingerprints, the bucket offsets, and a one-byte code per entry
into a dictionary of the shard's most frequent rows of counts. The few other entries store their own rows.
This takes about five bytes per entry, with a false positive rate of about one in a hundred million
lookups.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from matchdesk.llm.arrays import to_list_array, factorize_rows, find_run_offsets

# Maximum memory-mapped shards per task. Mapped pages live in the OS page cache, which evicts them as needed.
_MAX_MAPPED_SHARDS = 8192

# Maximum shards per map that a task caches in memory when the shared folder is not mounted.
_MAX_FETCHED_SHARDS = 16

# Sentinel code for entries whose row of counts is not in the dictionary.
_RARE_CODE = 255


class Shard(NamedTuple):
    """A shard's arrays. ``values`` holds the dictionary rows, followed by one row for each of the ``rare_places``."""

    bucket_starts: np.ndarray
    fingerprints: np.ndarray
    codes: np.ndarray
    rare_places: np.ndarray
    values: np.ndarray

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices into ``values`` for the entries at ``positions``."""
        rows = self.codes.take(positions).astype(np.intp)
        rare_indices = np.flatnonzero(rows == _RARE_CODE)
        rows[rare_indices] += np.searchsorted(
            self.rare_places, positions[rare_indices].astype(self.rare_places.dtype)
        )
        return rows


@dataclass(frozen=True)
class ShardedHashMap:
    """A lightweight handle to the map in ``folder``, with ``width`` counts per entry. It holds no data itself."""

    folder: str
    shards: int
    width: int

    @property
    def _buckets_per_shard(self) -> int:
        return min(1 << 15, (1 << 32) // self.shards)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to map keys, which sort by shard, then bucket, then fingerprint."""
        return (
            (hashes >> 32) * (self.shards * self._buckets_per_shard) >> 32 << 32
        ) | (hashes & 0xFFFFFFFF)

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) // self._buckets_per_shard

    def write(self, shard: int, keys: np.ndarray, counts: Sequence[np.ndarray]) -> None:
        """Write a shard's ascending ``keys`` and their ``counts``. The write is atomic, so it is safe to retry."""
        buckets = (
            np.arange(self._buckets_per_shard + 1, dtype=np.uint64)
            + shard * self._buckets_per_shard
        )
        arrays = Shard(
            np.searchsorted(keys >> 32, buckets).astype(np.int32),
            keys.astype(np.uint32),
            *_dictionary_encode_counts(counts),
        )
        batch = pa.record_batch(
            {
                name: to_list_array(array, [0, len(array)])
                for name, array in arrays._asdict().items()
            }
        )
        filesystem, path = self._locate(shard)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def read(self, shard: int) -> Shard:
        """Read a shard as views of the memory-mapped file, or of a fetched copy on a non-local filesystem."""
        filesystem, path = self._locate(shard)
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        *index_arrays, values = (column.values.to_numpy() for column in batch.columns)
        return Shard(*index_arrays, values.reshape(-1, self.width))

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps hashes to rows of counts (zeros if absent), with an LRU cache of open shards."""
        is_mounted = self._locate(0)[0].type_name == "local"
        read_cached = lru_cache(
            _MAX_MAPPED_SHARDS if is_mounted else _MAX_FETCHED_SHARDS
        )(self.read)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            keys = self.keys(hashes)
            order = np.argsort(keys)
            keys, counts = keys[order], np.zeros((len(keys), self.width), np.int64)
            shard_ids = self.shards_of(keys)
            for start, stop in pairwise(find_run_offsets(shard_ids)):
                shard = read_cached(int(shard_ids[start]))
                buckets = (
                    (keys[start:stop] >> 32)
                    - shard_ids[start] * self._buckets_per_shard
                ).astype(np.intp)
                hits, positions = _search_buckets(
                    shard, buckets, keys[start:stop].astype(np.uint32)
                )
                counts[order[start + hits]] = shard.values.take(
                    shard.rows_of(positions), axis=0
                )
            return counts

        return look_up

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            f"{self.folder.replace('s3a://', 's3://', 1)}/{shard}.arrow"
        )


def _dictionary_encode_counts(
    counts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode a shard's count columns into codes, rare entry positions and flattened values."""
    row_ids = factorize_rows(*counts)
    frequencies = np.bincount(row_ids)
    most_frequent = np.argsort(-frequencies, kind="stable")[:_RARE_CODE]
    code_by_id = np.full(len(frequencies), _RARE_CODE, np.uint8)
    position_by_id = np.zeros(len(frequencies), np.intp)
    code_by_id[most_frequent], position_by_id[row_ids] = np.arange(
        len(most_frequent)
    ), np.arange(len(row_ids))
    codes = code_by_id[row_ids]
    rare_positions = np.flatnonzero(codes == _RARE_CODE)
    stored_positions = np.concatenate([position_by_id[most_frequent], rare_positions])
    values = np.column_stack([column[stored_positions] for column in counts]).ravel()
    return (
        codes,
        rare_positions.astype(np.int32),
        values.astype(np.min_scalar_type(values.max(initial=0))),
    )


def _search_buckets(
    shard: Shard, buckets: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised binary search within each bucket. Return the matched query indices and their shard positions."""
    positions = shard.bucket_starts.take(buckets).astype(np.intp)
    stops = shard.bucket_starts.take(buckets + 1)
    if not len(shard.fingerprints):
        return positions[:0], positions[:0]
    for power in reversed(range(int((stops - positions).max()).bit_length())):
        probes = positions + (1 << power)
        positions += (
            (probes < stops)
            & (shard.fingerprints.take(probes, mode="clip") <= fingerprints)
        ) * (1 << power)
    hits = np.flatnonzero(
        (positions < stops)
        & (shard.fingerprints.take(positions, mode="clip") == fingerprints)
    )
    return hits, positions[hits]
