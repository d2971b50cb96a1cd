"""Helpers for vectorized processing of full texts in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchdesk.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_offsets,
)

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The vocabulary indices for text i are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, treating nulls as empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def slice_batches(
    batches: Batches, column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, limiting ``column`` to ``slice_bytes`` plus one value per slice."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(find_run_offsets(byte_offsets // slice_bytes)):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the named columns it yields to ``schema``.

    Each task releases freed memory to the OS when it finishes.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_types = {field.name: field.type for field in to_arrow_schema(schema)}

    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: to_arrow_array(columns[name], dtype)
                for name, dtype in arrow_types.items()
            }
        )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from map(to_record_batch, func(batches))
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def release_freed_memory() -> None:
    """Release freed memory to the OS.

    The Arrow and libc allocators each retain freed memory, so a long-lived process would otherwise hold both peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def annotate_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str],
    reads: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns followed by those computed by ``func``, without a shuffle.

    ``func`` receives the ``reads`` columns in slices sized by ``reads[0]``. A computed column
    replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]

    def annotate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, reads[0], slice_bytes):
            yield {**{name: batch[name] for name in passthrough_cols}, **func(batch)}

    input_df = df.select(*dict.fromkeys([*passthrough_cols, *reads]))
    return map_batches(
        input_df,
        annotate_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *computed_schema]
        ),
    )
