import os
import re
import subprocess
import sys
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from matchdesk.llm import blocks, jaccard, shingles
from matchdesk.llm.texts import map_batches


def measure_peak_memory(func: Callable[..., Iterable], *args) -> tuple[list, int]:
    tracemalloc.start()
    try:
        return list(func(*args)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_idle_worker_releases_freed_task_memory(spark):
    def allocate_arrays(batches):
        list(batches)
        status_before = Path("/proc/self/status").read_text()
        arrays = [pa.repeat(i, 1 << 15) for i in range(800)]
        yield {
            "pid": [os.getpid()],
            "before": [status_before],
            "used": [sum(array.nbytes for array in arrays)],
        }

    def parse_rss_bytes(status: str) -> int:
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) << 10

    [task] = map_batches(
        spark.range(1, numPartitions=1),
        allocate_arrays,
        "pid long, before string, used long",
    ).collect()
    assert (
        parse_rss_bytes(Path(f"/proc/{task.pid}/status").read_text())
        - parse_rss_bytes(task.before)
        < task.used / 8
    )


def test_tokenizer_releases_freed_memory_after_loading():
    script = """
from pathlib import Path
import ctypes
from matchdesk.llm.bpe import WordBpe

bpe = WordBpe()
print(Path("/proc/self/status").read_text())
ctypes.CDLL(None).malloc_trim(ctypes.c_size_t(0))
print(Path("/proc/self/status").read_text())
"""
    statuses = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], text=True
    )
    rss_after_load, rss_after_trim = (
        int(rss_kib) << 10 for rss_kib in re.findall(r"RssAnon:\s+(\d+)", statuses)
    )
    assert rss_after_load - rss_after_trim < 4 << 20


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    def measure_batches(batches):
        return ({"rows": [len(batch)], "bytes": [batch.nbytes]} for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    wide_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    with blocks.limit_arrow_batch_bytes(spark):
        batches = map_batches(
            wide_df, measure_batches, "rows long, bytes long"
        ).collect()
    assert sum(batch.rows for batch in batches) == 200
    assert max(batch.bytes for batch in batches) <= blocks.BATCH_BYTES + 100_000
    assert spark.conf.get(config_key) == original_value


def test_encoding_duplicate_shingles_uses_bounded_memory():
    doc_ids, hashes = np.divmod(np.arange(600_000), 200)
    columns = [hashes.astype(np.uint64), doc_ids, doc_ids + 7]
    block = pa.record_batch(
        blocks.partition_into_blocks(np.zeros_like(hashes), columns)
    )
    [encoded], peak_bytes = measure_peak_memory(
        shingles._encode_shared_shingles, np.zeros(0, np.uint64), 6, [block]
    )
    _, (tokens, token_doc_ids, tags) = blocks.gather(
        [pa.record_batch(encoded)], [np.int64] * 3
    )
    order = np.lexsort((tokens, token_doc_ids))
    assert (token_doc_ids[order] == doc_ids).all() and (tags == token_doc_ids + 7).all()
    assert (tokens[order] == 3000 << 48 | hashes * 6).all()
    assert peak_bytes < 3.5 * sum(column.nbytes for column in columns)


def test_near_duplicate_tile_does_not_materialize_all_pairs():
    sets = [
        {
            "id": key,
            "size": 11,
            "prefix": 2,
            "group": b"%d" % key,
            "tokens": [*range(10)],
        }
        for key in range(1500)
    ]
    tile = pa.record_batch({"left_sets": [sets], "right_sets": [sets]})
    [edges], peak_bytes = measure_peak_memory(jaccard._find_tile_edges, 80, [tile])
    assert dict(zip(edges["a"], edges["b"])) == dict.fromkeys(range(1, 1500), 0)
    assert peak_bytes < 64 << 20


def test_connected_components_merge_across_tile_chunks():
    def make_overlapping_set(key: int) -> dict:
        start = key + 100 * (key // 700)
        return {
            "id": key,
            "size": 10,
            "prefix": 3,
            "group": b"%d" % key,
            "tokens": [*range(start, start + 10)],
        }

    sets = [
        make_overlapping_set(key)
        for key in np.random.default_rng(0).permutation(1400).tolist()
    ]
    [edges] = jaccard._find_tile_edges(
        80, [pa.record_batch({"left_sets": [sets], "right_sets": [sets]})]
    )
    assert dict(zip(edges["a"], edges["b"])) == {
        key: key // 700 * 700 for key in range(1400) if key % 700
    }
