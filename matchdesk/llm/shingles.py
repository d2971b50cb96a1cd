"""Build shingle sets for prefix filtering, globally ordered by exact corpus frequency (rarest first).

A shingle unique to one document cannot match, so it counts towards the set size and is then dropped.
Documents with too many unique shingles cannot reach the similarity threshold and are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    hash_rows,
    select_rows_in_place,
    ranges,
    find_run_offsets,
    sorted_distinct,
)
from matchdesk.llm.blocks import (
    BLOCK_SCHEMA,
    shuffle_file_cleanup,
    shuffle_blocks,
    gather,
    materialize_compact,
    partition_into_blocks,
    compute_shard_count,
)
from matchdesk.llm.texts import (
    Batches,
    Columns,
    hash_strings,
    map_batches,
    slice_batches,
    split_words,
)
from matchdesk.sources.scratch import materialize_with_aggregates

# A shingle is hot if it occurs in at least this many documents of a slice. Hot shingles are partitioned by
# document to avoid skew, and sort last. The list is capped; any others are partitioned by shingle hash as usual.
_HOT_IN_SLICE, _MAX_HOT = 16, 100_000

# Shared shingles are encoded as tokens with the frequency in the high bits, so tokens sort rarest first.
_SERIAL_BITS, _HOT_FREQUENCY = 48, (1 << 15) - 1

# A tag packs a set's size with this many bits of its hash, to distinguish texts with the same ID.
_VARIANT_BITS = 16

_RECORD_DTYPES = (np.uint64, np.int64, np.int64)
_SLICE_BYTES = 6 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, flattened, and the set sizes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    parts = [
        _compute_slice_shingles(batch["text"], width)
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    hashes, sizes = zip(*parts)
    return np.concatenate(hashes), np.concatenate(sizes)


def _compute_slice_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shingle sets for one slice. Splitting and hashing use many times more memory than the result."""
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.maximum(words.counts, width) * (words.counts > 0)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(padded_lengths.sum() + width, np.uint64)
    word_hashes[ranges(offsets[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = hash_rows(word_hashes[i : i - width] for i in range(width))
    sets = [
        sorted_distinct(hashes[start : max(stop - width + 1, start)])
        for start, stop in pairwise(offsets)
    ]
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def build_ordered_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for every document, and the candidate sets that could reach ``percent`` similarity.

    Each set has ``doc_id``, ``size``, its shared shingles as ascending ``tokens``, the ``prefix``
    length, and fingerprints of the full set (``identity``) and of its size and prefix (``group``).
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    stats, totals = materialize_with_aggregates(
        map_batches(
            texts,
            partial(_compute_set_stats, width),
            "doc_id long, tag long, hot long, frequency long",
        ),
        shingles=f"coalesce(sum(shiftright(tag, {_VARIANT_BITS})), 0)",
    )
    hot_counts = (
        stats.filter("tag IS NULL")
        .groupBy("hot")
        .agg(F.sum("frequency").alias("frequency"))
    )
    hot_counts = (
        hot_counts.orderBy(F.desc("frequency"), "hot").limit(_MAX_HOT).toArrow()
    )
    hot = hot_counts["hot"].to_numpy().view(np.uint64)[::-1].copy()
    shards = compute_shard_count(docs.sparkSession, totals["shingles"])
    tags = (
        stats.filter("tag IS NOT NULL").groupBy("doc_id").agg(F.max("tag").alias("tag"))
    )

    with shuffle_file_cleanup(docs.sparkSession):
        blocks = map_batches(
            texts.dropna(subset="doc_id"),
            partial(_partition_shingles, width, hot, shards),
            BLOCK_SCHEMA,
        )
        blocks = map_batches(
            shuffle_blocks(blocks, shards),
            partial(_encode_shared_shingles, hot, shards),
            BLOCK_SCHEMA,
        )
        schema = "doc_id long, tag long, size long, prefix int, identity binary, group binary, tokens array<long>"
        sets = map_batches(
            shuffle_blocks(blocks, shards), partial(_assemble_sets, percent), schema
        )
        # Join on doc_id only to avoid shuffling the tags a second time.
        sets = sets.join(tags.toDF("doc_id", "highest"), "doc_id").filter(
            "tag >= highest"
        )
        sets = materialize_compact(sets.drop("tag", "highest"), "size(tokens)")
    return (
        tags.select("doc_id", F.shiftright("tag", _VARIANT_BITS).alias("n_shingles")),
        sets,
    )


def _compute_set_tags(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    set_hashes = np.diff(
        lengths_to_offsets(hashes.view(np.int64))[lengths_to_offsets(sizes)]
    )
    return sizes << _VARIANT_BITS | set_hashes & ((1 << _VARIANT_BITS) - 1)


def _assign_doc_shards(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    return hash_rows([doc_ids.view(np.uint64)]) % shards


def _compute_set_stats(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield a tag row per document and a frequency row per hot shingle in each slice."""
    for batch in slice_batches(batches, slice_bytes=_SLICE_BYTES):
        hashes, sizes = compute_shingle_sets(batch["text"], width)
        nulls = pa.nulls(len(batch))
        yield {
            "doc_id": batch["doc_id"],
            "tag": _compute_set_tags(hashes, sizes),
            "hot": nulls,
            "frequency": nulls,
        }
        unique_hashes, frequencies = np.unique(
            hashes.view(np.int64), return_counts=True
        )
        is_hot = frequencies >= _HOT_IN_SLICE
        nulls = pa.nulls(is_hot.sum())
        yield {
            "doc_id": nulls,
            "tag": nulls,
            "hot": unique_hashes[is_hot],
            "frequency": frequencies[is_hot],
        }


def _partition_shingles(
    width: int, hot: np.ndarray, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Partition (shingle, doc_id, tag) records by shingle hash for counting, or by document for hot shingles."""

    def partition_batch(batch: pa.RecordBatch) -> Columns:
        hashes, sizes = compute_shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()
        tags = _compute_set_tags(hashes, sizes)
        shard_ids = hashes % shards
        is_hot = pc.is_in(hashes, pa.array(hot)).to_numpy(zero_copy_only=False)
        np.copyto(
            shard_ids,
            np.repeat(_assign_doc_shards(doc_ids, shards), sizes),
            where=is_hot,
        )
        return partition_into_blocks(
            shard_ids, [hashes, np.repeat(doc_ids, sizes), np.repeat(tags, sizes)]
        )

    return map(partition_batch, slice_batches(batches, slice_bytes=_SLICE_BYTES))


def _encode_shared_shingles(
    hot: np.ndarray, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Count a shard's shingles, encode the shared ones as tokens, and repartition them by document."""
    shard_id, records = gather(batches, _RECORD_DTYPES)
    select_rows_in_place(records, np.argsort(records[0]))
    records[0] = _assign_shared_tokens(records[0], hot, shard_id, shards)
    select_rows_in_place(records, records[0] > 0)
    yield partition_into_blocks(_assign_doc_shards(records[1], shards), records)


def _assign_shared_tokens(
    hashes: np.ndarray, hot: np.ndarray, shard_id: int, shards: int
) -> np.ndarray:
    """Map a shard's ascending ``hashes`` to tokens, using 0 for shingles unique to one document."""
    run_offsets = find_run_offsets(hashes)
    hot_ranks = (
        pc.index_in(hashes[run_offsets[:-1]], pa.array(hot)).fill_null(-1).to_numpy()
    )
    frequencies = np.diff(run_offsets)
    is_shared = (frequencies > 1) | (hot_ranks >= 0)
    shared_mask = np.repeat(is_shared, frequencies)
    frequencies = frequencies[is_shared]
    hot_ranks = hot_ranks[is_shared].astype(np.int64)
    regular_tokens = (
        np.minimum(frequencies, _HOT_FREQUENCY - 1) << _SERIAL_BITS
        | np.arange(len(frequencies)) * shards + shard_id
    )
    tokens = np.zeros(len(hashes), np.int64)
    tokens[shared_mask] = np.where(
        hot_ranks < 0, regular_tokens, _HOT_FREQUENCY << _SERIAL_BITS | hot_ranks
    ).repeat(frequencies)
    return tokens


def _assemble_sets(percent: int, batches: Batches) -> Iterator[Columns]:
    """Sort and deduplicate each document's tokens, keeping only documents with a non-empty prefix."""
    _, records = gather(batches, _RECORD_DTYPES)
    select_rows_in_place(records, np.lexsort((records[0], records[2], records[1])))
    select_rows_in_place(records, find_run_offsets(*records)[:-1])
    tokens, doc_ids, tags = (column.view(np.int64) for column in records)
    run_offsets = find_run_offsets(doc_ids, tags)
    starts, shared_counts, sizes = (
        run_offsets[:-1],
        np.diff(run_offsets),
        tags[run_offsets[:-1]] >> _VARIANT_BITS,
    )
    # A match must overlap at least ``percent`` of the set, which the tokens after the prefix cannot cover alone.
    prefix_lengths = shared_counts - (percent * sizes + 99) // 100 + 1
    candidate_mask = np.repeat(prefix_lengths > 0, shared_counts)
    starts, shared_counts, sizes, prefix_lengths = (
        column[prefix_lengths > 0]
        for column in (starts, shared_counts, sizes, prefix_lengths)
    )

    def compute_fingerprints(lengths: np.ndarray, seeds: np.ndarray) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(tokens[start : start + n], seed)
            for start, n, seed in zip(starts, lengths, seeds.tolist())
        ]

    # Seed by document when a set has unique shingles: it cannot equal another set even if their tokens match.
    identity_seeds = np.where(
        shared_counts < sizes,
        hash_rows([doc_ids[starts].view(np.uint64), sizes.view(np.uint64)]),
        0,
    )
    yield {
        "doc_id": doc_ids[starts],
        "tag": tags[starts],
        "size": sizes,
        "prefix": prefix_lengths,
        "identity": compute_fingerprints(shared_counts, identity_seeds),
        "group": compute_fingerprints(prefix_lengths, sizes),
        "tokens": to_list_array(
            tokens[candidate_mask], lengths_to_offsets(shared_counts)
        ),
    }
