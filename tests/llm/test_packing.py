import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchdesk.llm.bpe import ID_TYPE, default_tokenizer_path
from matchdesk.llm.packing import (
    GeneticSearchConfig,
    Island,
    assemble_sequences,
    chunk_documents,
    migrate_elites,
    pack_chunks,
)
from matchdesk.llm.queries import pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_chunks_and_packs_documents_near_optimally(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        chunks = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed_df = pack_documents(
        spark, write_corpus(tmp_path, documents=make_document_table(texts))
    )
    rows = packed_df.collect()
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert (
        count_valid_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2
    )


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    # Triples that fill a sequence exactly are a known hard case for greedy packing.
    first, second = np.random.default_rng(0).integers([380, 250], [490, 260], (60, 2)).T
    sizes = np.concatenate([first, second, 1000 - first - second])
    num_greedy_bins = (
        Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    chunks_df = spark.createDataFrame(
        [(doc_id, 0, size) for doc_id, size in enumerate(sizes.tolist())], PIECES_SCHEMA
    )
    rows = pack_chunks(chunks_df, 1000).collect()
    assert count_valid_sequences(rows, 1000) <= num_greedy_bins - 3
    assert sorted(pack_chunks(chunks_df.repartition(5), 1000).collect()) == sorted(rows)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60))
def test_crossover_assigns_each_item_once_within_bin_capacity(sizes):
    island = Island(np.array(sizes), 20, np.random.default_rng(0))
    child = island.cross(np.arange(len(sizes), dtype=np.int32), island.founders(1)[0])
    assert (
        set(child) == set(range(child.max() + 1))
        and np.bincount(child, sizes).max() <= 20
    )


def test_elites_migrate_to_next_island(spark):
    rows = [(0, island, [1], [[10 * island], [10 * island + 1]]) for island in range(3)]
    islands_df = spark.createDataFrame(
        rows, "shard long, island int, sizes array<long>, packings array<array<int>>"
    )
    actual = {
        row.island: sorted(sum(row.packings, []))
        for row in migrate_elites(islands_df, 3, 2).collect()
    }
    assert actual == {0: [0, 1, 20], 1: [0, 10, 11], 2: [10, 20, 21]}


def test_handles_edge_case_chunks_across_shards(spark):
    rows = [(1, 0, 3)] * 40 + [(None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 7)]
    packed_df = pack_chunks(
        with_conflicting_columns(spark.createDataFrame(rows, PIECES_SCHEMA)),
        10,
        GeneticSearchConfig(shard_pieces=16),
    )
    actual = packed_df.collect()
    assert sorted(map(str, (row[:3] for row in actual))) == sorted(map(str, rows))
    assert count_valid_sequences(actual, 10) <= 17 and {
        row["size"] for row in actual
    } == {"clash"}
    assert pack_chunks(spark.createDataFrame([], PIECES_SCHEMA), 10).count() == 0
    with pytest.raises(ValueError, match="do not fit"):
        pack_chunks(spark.createDataFrame(rows, PIECES_SCHEMA), 9)


def test_assembled_sequences_contain_document_token_ids(spark):
    rows = [(1, np.arange(5, 10, dtype=ID_TYPE).tobytes()), (2, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    sequences = assemble_sequences(
        pack_chunks(chunk_documents(encoded_df, 4, end_id=1), 4)
    ).collect()
    short, full = sorted(
        (np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences), key=len
    )
    assert full == [5, 6, 7, 8] and short in ([9, 1, 1], [1, 9, 1])
