"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark builds the vocabulary, then counts n-grams with one shuffle per order, highest order first: the
distinct n-grams of each order provide the continuation counts and context totals of the order below.
N-grams are pre-aggregated within each task and partitioned by the hash of the full n-gram, so frequent
words do not skew the shards. Each shard is stored as sorted hash arrays, which scoring tasks memory-map.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.arrays import hash_rows, find_run_offsets
from matchdesk.llm.blocks import (
    BLOCK_SCHEMA,
    shuffle_file_cleanup,
    shuffle_blocks,
    gather,
    partition_into_blocks,
    compute_shard_count,
)
from matchdesk.llm.hash_arrays import ShardedHashMap
from matchdesk.llm.texts import (
    Batches,
    Columns,
    TokenizedTexts,
    annotate_rows,
    hash_strings,
    map_batches,
    slice_batches,
    split_words,
)
from matchdesk.sources.scratch import (
    materialize_with_aggregates,
    output_dir,
    qualify_path,
)

# Word ids: 0 is out-of-vocabulary, 1 is start-of-text padding, and vocabulary ids begin at 2.
_START, _FIRST_WORD = 1, 2

# Count columns per n-gram: its own count, then its context statistics (the total count of its successors
# and the number of successors with count 1, 2 and 3+). The highest order stores only the first column.
_NUM_COUNT_COLUMNS = 5

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_COUNTING_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram language model.

    ``tables`` and ``discounts`` have one entry per order, starting with unigrams. ``root`` holds the
    four context statistics of the empty context.
    """

    vocabulary: ShardedHashMap
    tables: Sequence[ShardedHashMap]
    discounts: np.ndarray
    root: np.ndarray
    distinct_tokens: int
    train_tokens: int


def train_ngram_model(
    docs: DataFrame, order: int = 3, model_dir: str | None = None
) -> NgramModel:
    """Train on each row's full ``text`` and write the model to ``model_dir``.

    ``model_dir`` defaults to a new subdirectory of the shared directory. Null text is treated as empty
    and still gets an end token. Rows are not deduplicated. If the input is empty, every token is
    out-of-vocabulary and has probability 1.
    """
    spark = docs.sparkSession
    texts_df = docs.select("text")
    model_dir = (
        qualify_path(spark, output_dir(spark, model_dir)).toUri().toASCIIString()
    )
    vocabulary, distinct_tokens, train_tokens = _write_vocabulary(
        texts_df, f"{model_dir}/vocabulary"
    )
    num_shards = compute_shard_count(spark, train_tokens)
    tables = [
        ShardedHashMap(
            f"{model_dir}/order-{n}", num_shards, _NUM_COUNT_COLUMNS if n < order else 1
        )
        for n in range(1, order + 1)
    ]

    blocks_df = map_batches(
        texts_df, partial(_count_ngrams, vocabulary, tables), BLOCK_SCHEMA
    )
    for n in range(order, 0, -1):
        blocks_df = map_batches(
            shuffle_blocks(blocks_df, num_shards),
            partial(_write_ngram_shard, tables[:n]),
            BLOCK_SCHEMA,
        )
    _run_write_tasks(blocks_df)

    counts_of_counts_df = map_batches(
        spark.range(num_shards),
        partial(_compute_counts_of_counts, tables),
        "n int, r int, grams long, total long",
    )
    counts_of_counts, totals = np.zeros((2, order, 6), np.int64)
    for n, count, *sums in (
        counts_of_counts_df.groupBy("n", "r").sum("grams", "total").collect()
    ):
        counts_of_counts[n, count], totals[n, count] = sums
    root = np.array(
        [
            totals[0].sum(),
            counts_of_counts[0, 1],
            counts_of_counts[0, 2],
            counts_of_counts[0, 3:].sum(),
        ]
    )
    return NgramModel(
        vocabulary,
        tables,
        np.array([_estimate_discounts(row) for row in counts_of_counts]),
        root,
        distinct_tokens,
        train_tokens,
    )


def score_texts(
    docs: DataFrame, model: NgramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full ``text`` without a shuffle. Null text is treated as empty.

    Returns the ``keep`` columns followed by ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
    under this model) and ``perplexity``.
    """
    readers: list[Callable[[np.ndarray], np.ndarray]] = []

    def score_batch(batch: pa.RecordBatch) -> Columns:
        if not readers:
            readers.extend(
                table.reader() for table in (model.vocabulary, *model.tables)
            )
        tokens = _tokenize(batch["text"])
        word_ids, counts = readers[0](hash_strings(tokens.vocabulary)).T
        unigram_log_probs = np.log10(
            (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
        )
        sum_per_text = partial(np.add.reduceat, indices=tokens.bounds[:-1])
        scores = sum_per_text(
            np.log10(_interpolate_probabilities(tokens, word_ids, model, readers[1:]))
        )
        return {
            "n_tokens": tokens.counts,
            "n_known": sum_per_text((counts > 0)[tokens.codes], dtype=np.int64),
            "base_score": sum_per_text(unigram_log_probs[tokens.codes]),
            "score": scores,
            "perplexity": 10 ** (-scores / tokens.counts),
        }

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return annotate_rows(docs, score_batch, schema, keep)


def _interpolate_probabilities(
    tokens: TokenizedTexts,
    word_ids: np.ndarray,
    model: NgramModel,
    readers: Sequence[Callable],
) -> np.ndarray:
    """Compute each token's probability, interpolating from the uniform distribution up to the highest order."""
    padded_ids, positions = _pad_token_ids(tokens, word_ids, len(readers))
    probabilities = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    context_stats = model.root[np.newaxis]
    for n, (lookup, discounts) in enumerate(zip(readers, model.discounts), start=1):
        # Row i is the n-gram starting at position i. The n-gram preceding a token is its context at the next order.
        ngram_stats = lookup(
            hash_rows(padded_ids[i : len(padded_ids) - n + 1 + i] for i in range(n))
        )
        counts = ngram_stats[positions - n + 1, 0]
        smoothed_counts = (
            counts
            - discounts[np.minimum(counts, 3)]
            + context_stats[:, 1:] @ discounts[1:] * probabilities
        )
        np.divide(
            smoothed_counts,
            context_stats[:, 0],
            out=probabilities,
            where=context_stats[:, 0] > 0,
        )
        context_stats = ngram_stats.take(positions - n, axis=0)[:, 1:]
    return probabilities


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append an end token (a newline, which cannot collide with a word)."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(["\n"], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


def _pad_token_ids(
    tokens: TokenizedTexts, word_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start ids. Return the flattened ids and the non-padding positions."""
    positions = np.arange(len(tokens.codes)) + (tokens.owners + 1) * (order - 1)
    padded_ids = np.full(positions[-1] + 1, _START, np.uint32)
    padded_ids[positions] = word_ids[tokens.codes]
    return padded_ids, positions


def _write_vocabulary(
    texts_df: DataFrame, path: str
) -> tuple[ShardedHashMap, int, int]:
    """Write a table mapping each word to its id and count. Frequent words get small ids, which compress well in shuffles."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes=_COUNTING_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            yield {
                "word": hash_strings(tokens.vocabulary).view(np.int64),
                "n": np.bincount(tokens.codes),
            }

    with shuffle_file_cleanup(texts_df.sparkSession):
        partial_counts_df = map_batches(
            texts_df, count_words, "word long, n long"
        ).filter("n > 0")
        word_counts_df, stats = materialize_with_aggregates(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")),
            words="count(*)",
            tokens="coalesce(sum(n), 0)",
        )
    if stats["words"] > 4_000_000_000:
        raise ValueError("Word ids have 32 bits, which is too few for this vocabulary.")
    table = ShardedHashMap(
        path, compute_shard_count(texts_df.sparkSession, stats["words"]), 2
    )

    def partition_by_shard(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            keys = table.keys(batch["word"].to_numpy().view(np.uint64))
            yield partition_into_blocks(
                table.shards_of(keys), [keys, batch["n"].to_numpy()]
            )

    def write_shard(batches: Batches) -> list[Columns]:
        shard_id, (keys, counts) = gather(batches, [np.uint64, np.int64])
        word_ids = (
            _FIRST_WORD
            + shard_id
            + table.shards * np.argsort(np.lexsort((keys, -counts)))
        )
        sort_indices = np.lexsort((word_ids, keys))
        table.write(
            shard_id, keys[sort_indices], [word_ids[sort_indices], counts[sort_indices]]
        )
        return []

    _run_write_tasks(
        map_batches(
            shuffle_blocks(
                map_batches(word_counts_df, partition_by_shard, BLOCK_SCHEMA),
                table.shards,
            ),
            write_shard,
            BLOCK_SCHEMA,
        )
    )
    return table, stats["words"], stats["tokens"]


def _count_ngrams(
    vocabulary: ShardedHashMap, tables: Sequence[ShardedHashMap], batches: Batches
) -> Iterator[Columns]:
    """Yield blocks of highest-order n-grams with their partial counts."""
    lookup, order = vocabulary.reader(), len(tables)
    for batch in slice_batches(batches, slice_bytes=_COUNTING_SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        padded_ids, positions = _pad_token_ids(
            tokens, lookup(hash_strings(tokens.vocabulary))[:, 0], order
        )
        ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
        yield _aggregate_into_blocks(
            tables[-1], ngrams, [np.ones(len(positions), np.int64)]
        )


def _write_ngram_shard(
    tables: Sequence[ShardedHashMap], batches: Batches
) -> Iterator[Columns]:
    """Aggregate and write one shard of the last table, then yield continuation counts and context statistics for the order below."""
    *lower_tables, table = tables
    shard_id, columns = gather(
        batches, [np.uint32] * len(tables) + [np.int64] * table.width, as_steps=True
    )
    keys = table.keys(hash_rows(columns[: len(tables)]))
    sort_indices = np.argsort(keys)
    run_starts = find_run_offsets(keys[sort_indices])[:-1]
    ngrams = [columns.pop(0)[sort_indices[run_starts]] for _ in tables]
    count_columns = [
        np.add.reduceat(columns.pop(0)[sort_indices], run_starts)
        for _ in range(table.width)
    ]
    table.write(shard_id, keys[sort_indices[run_starts]], count_columns)
    if lower_tables:
        # N-grams made up entirely of start padding occur only as contexts, so their count is zero.
        has_count = count_columns[0] > 0
        ngrams, counts = [column[has_count] for column in ngrams], count_columns[0][
            has_count
        ]
        zeros = np.zeros(len(counts), bool)
        yield _aggregate_into_blocks(
            lower_tables[-1], ngrams[1:], [~zeros, zeros, zeros, zeros, zeros]
        )
        yield _aggregate_into_blocks(
            lower_tables[-1],
            ngrams[:-1],
            [zeros, counts, counts == 1, counts == 2, counts > 2],
        )


def _aggregate_into_blocks(
    table: ShardedHashMap,
    ngrams: Sequence[np.ndarray],
    count_columns: Sequence[np.ndarray],
) -> Columns:
    """Sum counts per n-gram and partition them by shard, sorted by first word for better compression."""
    hashes = hash_rows(ngrams)
    sort_indices = np.argsort(
        ngrams[0].astype(np.uint64) << 32
        | (ngrams[1] if len(ngrams) == 2 else hashes >> 32)
    )
    run_starts = find_run_offsets(hashes[sort_indices])[:-1]
    sums = [
        np.add.reduceat(counts[sort_indices], run_starts, dtype=np.int64)
        for counts in count_columns
    ]
    unique_indices = sort_indices[run_starts]
    output_columns = [*(column[unique_indices] for column in ngrams), *sums]
    return partition_into_blocks(
        table.shards_of(table.keys(hashes[unique_indices])),
        output_columns,
        as_steps=True,
    )


def _compute_counts_of_counts(
    tables: Sequence[ShardedHashMap], batches: Batches
) -> Iterator[Columns]:
    """For the given shards, yield the number of n-grams with each count ``r`` (5 means 5+) and their total count."""
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for n, table in enumerate(tables):
            shard = table.read(shard_id)
            counts = shard.values[:, 0].astype(np.int64)
            num_ngrams = np.bincount(shard.rows_of(np.arange(len(shard.codes))))
            yield {
                "n": np.full(len(num_ngrams), n),
                "r": np.minimum(counts, 5),
                "grams": num_ngrams,
                "total": num_ngrams * counts,
            }


def _estimate_discounts(counts_of_counts: np.ndarray) -> Sequence[float]:
    """Estimate one order's discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not counts_of_counts[1:5].all():
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    estimates = [
        r - (r + 1) * scale * counts_of_counts[r + 1] / counts_of_counts[r]
        for r in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _run_write_tasks(df: DataFrame) -> None:
    """Trigger tasks that write their output as a side effect, then clean up the upstream shuffle files."""
    with shuffle_file_cleanup(df.sparkSession):
        df.write.format("noop").mode("overwrite").save()
