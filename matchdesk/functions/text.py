"""Display names, length checks, and normalisation for case- and accent-insensitive comparison."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the normalisation code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def agent_name() -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.expr("concat(first_name, ' ', last_name)")


def exceeds_limits(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points. Nulls count as length 0."""
    conditions = [
        f"coalesce(length({column}), 0) > {limit}"
        for column, limit in max_lengths.items()
    ]
    return F.expr(" OR ".join(conditions) or "false")


def normalize_string(value: str) -> str:
    """Lowercase a string and strip its accents."""
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()


def normalize_text(column: str) -> Column:
    """Apply :func:`normalize_string` to a column.

    Spark has no built-in Unicode decomposition, so a UDF normalises each distinct value once per Arrow batch.
    """

    @F.arrow_udf("string")
    def normalize_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            [normalize_string(value) for value in encoded.dictionary.to_pylist()],
            pa.string(),
        ).take(encoded.indices)

    return normalize_batch(column)


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one, and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, " +", " "))
