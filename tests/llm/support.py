"""Synthetic test corpora and pure-Python reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords\n",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "no\u00a0break\u2003space\u0085and\x1fcontrol\x00bytes",
    "ÀÉÎ İstanbul ΟΔΟΣ e\u0301 straße 漢字かな 🙂🙂 ½ ²",
    "1234 !!! ### $$$",
    "la " * 30_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate a text of synthetic words with a heavily skewed frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_document_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build a documents table. IDs start at 0 and metadata columns are null unless overridden in ``columns``."""
    nulls = dict.fromkeys(DOCUMENTS_SCHEMA.names, [None] * len(texts))
    return pa.table(
        {**nulls, "doc_id": list(range(len(texts))), "text": list(texts), **columns},
        schema=DOCUMENTS_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns)).repartition(3)


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "a b id size count kind start end row rank draw block state position kept score toxic ids document "
        "group tokens spans n_words n_tokens component_id sequence_id offset fingerprint _salt"
    )
    return df.withColumns(
        {name: F.lit("clash") for name in names.split() if name not in df.columns}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
