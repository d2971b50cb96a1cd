"""Document quality filtering based on distribution divergence.

Prose in a given language has stable distributions of character classes and common words, unlike menus,
symbol spam, all-caps text and keyword lists. A document is rejected when the Jensen-Shannon distance of
either distribution from its language's reference exceeds a threshold adjusted for sampling noise at
the document's length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.llm.arrays import crosstab, factorize_rows, sorted_distinct
from matchdesk.llm.blocks import materialize_compact
from matchdesk.llm.texts import (
    Batches,
    Columns,
    TokenizedTexts,
    annotate_rows,
    map_batches,
    slice_batches,
    split_words,
)
from matchdesk.operators.relational import union_all

CHAR_CLASSES = (
    "space",
    "markup",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "other",
)

# The first two classes are defined by explicit characters, and the next five by Unicode category.
_EXPLICIT_CLASS_CHARS = {"space": " \t\n\v\f\r", "markup": "#*$%&|<>"}
_UNICODE_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}

# Per-document class proportions are quantized to thousandths, so computing an exact median takes little memory.
_SHARE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails the base rules if it is below ``min_words`` or above ``max_repeat_percent``.

    Distances up to the configured maximums pass at any text length. Short texts get extra tolerance:
    ``chance`` times the divergence expected from sampling noise alone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_class_distance: float = 0.15
    max_word_distance: float = 0.3
    chance: float = 2.0


class ReferenceDistribution(NamedTuple):
    """A language's character class and word distributions. The last ``word_shares`` entry covers all words not in ``common_words``."""

    lang: str | None
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_reference_distributions(
    docs: DataFrame, rules: QualityRules = QualityRules(), max_languages: int = 1000
) -> list[ReferenceDistribution]:
    """Fit one reference per ``lang`` (including null) from all texts with at least ``rules.min_words`` words.

    For robustness to low-quality documents, class proportions are medians across documents, and common
    words are ranked by document frequency. Raises ``ValueError`` if there are more than
    ``max_languages`` labels.
    """
    char_class_table = _build_char_class_table()

    def count_by_language(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes=8 << 20):
            languages = batch["lang"].dictionary_encode(null_encoding="encode")
            for index, lang in enumerate(languages.dictionary):
                texts = batch["text"].filter(pc.equal(languages.indices, index))
                for columns in _tallies(texts, char_class_table, rules.min_words):
                    yield {"lang": pa.repeat(lang, len(columns["n"])), **columns}

    schema = "lang string, word string, class_share int, n long, documents long"
    partial_counts_df = map_batches(
        docs.select("lang", "text"), count_by_language, schema
    )
    counts_df = partial_counts_df.groupBy("lang", "word", "class_share").agg(
        *(F.sum(c).alias(c) for c in ("n", "documents"))
    )
    return _build_references(
        materialize_compact(counts_df), rules.common_words, max_languages
    )


def _tallies(
    texts: pa.Array, char_class_table: np.ndarray, min_words: int
) -> Iterator[Columns]:
    """Yield term and document frequencies per word, then document counts per character class and quantized proportion.

    Texts with no words or fewer than ``min_words`` words are skipped.
    """
    words = _normalize_words(split_words(texts))
    has_min_words = words.counts >= max(min_words, 1)
    vocab_size = len(words.vocabulary)
    text_indices = words.owners
    text_indices, codes = (
        text_indices[has_min_words[text_indices]],
        words.codes[has_min_words[text_indices]],
    )
    if not len(codes):
        return
    doc_counts = np.bincount(
        sorted_distinct(text_indices * vocab_size + codes) % vocab_size,
        minlength=vocab_size,
    )
    word_counts = np.bincount(codes, minlength=vocab_size)
    yield {
        "word": words.vocabulary,
        "class_share": pa.nulls(vocab_size),
        "n": word_counts,
        "documents": doc_counts,
    }
    quantized_shares = np.rint(
        _normalize_counts(_count_char_classes(texts, char_class_table)[has_min_words])
        * _SHARE_STEPS
    ).astype(int)
    class_share_keys, doc_counts = np.unique(
        quantized_shares * len(CHAR_CLASSES) + np.arange(len(CHAR_CLASSES)),
        return_counts=True,
    )
    yield {
        "word": pa.nulls(len(class_share_keys)),
        "class_share": class_share_keys,
        "n": np.zeros_like(class_share_keys),
        "documents": doc_counts,
    }


def _build_references(
    counts_df: DataFrame, num_common_words: int, max_languages: int
) -> list[ReferenceDistribution]:
    doc_frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("documents"), F.desc("n"), "word"
    )
    common_words_df = (
        counts_df.filter("n > 0 AND word != ''")
        .withColumn("rank", F.row_number().over(doc_frequency_window))
        .filter(F.col("rank") <= num_common_words)
        .selectExpr("lang", "struct(word, n) AS common")
    )
    medians_df = (
        counts_df.filter("class_share IS NOT NULL")
        .groupBy("lang", F.expr(f"class_share % {len(CHAR_CLASSES)} AS class"))
        .agg(
            F.expr(
                f"percentile(class_share div {len(CHAR_CLASSES)}, 0.5, documents) AS median"
            )
        )
        .selectExpr("lang", "struct(class, median) AS class_median")
    )
    language_stats_df = (
        union_all([counts_df.select("lang", "n"), medians_df, common_words_df])
        .groupBy("lang")
        .agg(
            F.sum("n"),
            F.sort_array(F.collect_list("class_median"))["median"],
            F.sort_array(F.collect_list("common")),
        )
        .orderBy("lang")
    )
    references = []
    for lang, total_words, class_medians, common_words in language_stats_df.take(
        max_languages + 1
    ):
        counts = np.array(
            [
                *(n for _, n in common_words),
                total_words - sum(n for _, n in common_words),
            ]
        )
        references.append(
            ReferenceDistribution(
                lang,
                _normalize_counts(np.array(class_medians)),
                [w for w, _ in common_words],
                _normalize_counts(counts),
            )
        )
    if len(references) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is intended."
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[ReferenceDistribution],
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply the quality rules to each row's full ``text`` without a shuffle. Null text is treated as empty.

    Returns the ``keep`` columns followed by the counts from ``_compute_base_counts``, ``base_failed``,
    the overall pass flag ``kept``, ``reference_lang``, and the ``class_distance`` and ``word_distance``
    to that language's reference. ``reference_lang`` is the row's ``lang``, falling back to the nearest
    reference if ``lang`` is null or has none. If ``references`` is empty, both distances are 0 and only
    the base rules apply.
    """
    char_class_table = _build_char_class_table()

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        class_counts = _count_char_classes(batch["text"], char_class_table)
        base_counts = _compute_base_counts(batch["text"], words, class_counts)
        is_repetitive = (
            100 * base_counts["n_repeat_words"]
            > rules.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < rules.min_words) | is_repetitive
        distance_ratios, distance_columns = _compare_to_references(
            batch["lang"], _normalize_words(words), class_counts, references, rules
        )
        return {
            **base_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (distance_ratios <= 1),
            **distance_columns,
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, reference_lang string, class_distance double, word_distance double"
    )
    return annotate_rows(docs, evaluate_batch, schema, keep, reads=["text", "lang"])


def _compare_to_references(
    langs: pa.Array,
    words: TokenizedTexts,
    class_counts: np.ndarray,
    references: Sequence[ReferenceDistribution],
    rules: QualityRules,
) -> tuple[np.ndarray, Columns]:
    """Return the larger of each text's two distance-to-threshold ratios, plus its reference language and distances."""
    if not references:
        zeros = np.zeros(len(langs))
        return zeros, {
            "reference_lang": pa.nulls(len(langs)),
            "class_distance": zeros,
            "word_distance": zeros,
        }
    word_to_column = {
        word: column
        for column, word in enumerate({w for r in references for w in r.common_words})
    }
    column_indices = (
        pc.index_in(words.vocabulary, pa.array(word_to_column, words.vocabulary.type))
        .fill_null(len(word_to_column))
        .to_numpy()
    )
    doc_term_matrix = crosstab(
        words.owners, column_indices[words.codes], (len(langs), len(word_to_column) + 1)
    )
    metrics = []
    for reference in references:
        common_word_counts = doc_term_matrix[
            :, [word_to_column[word] for word in reference.common_words]
        ]
        word_counts = np.column_stack(
            [common_word_counts, words.counts - common_word_counts.sum(axis=1)]
        )
        class_distances = jensen_shannon_distance(
            _normalize_counts(class_counts), reference.class_shares
        )
        word_distances = jensen_shannon_distance(
            _normalize_counts(word_counts), reference.word_shares
        )
        class_thresholds = _distance_threshold(
            rules.max_class_distance, len(CHAR_CLASSES), words.counts, rules.chance
        )
        word_thresholds = _distance_threshold(
            rules.max_word_distance,
            len(reference.word_shares),
            words.counts,
            rules.chance,
        )
        metrics.append(
            [
                np.maximum(
                    class_distances / class_thresholds, word_distances / word_thresholds
                ),
                class_distances,
                word_distances,
            ]
        )
    metrics = np.array(metrics)
    reference_langs = pa.array(
        [reference.lang for reference in references], pa.string()
    )
    label_indices = (
        pc.index_in(langs.cast(pa.string()), reference_langs, skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    reference_indices = np.where(
        label_indices >= 0, label_indices, metrics[:, 0].argmin(axis=0)
    )
    distance_ratios, class_distances, word_distances = metrics[
        reference_indices, :, np.arange(len(langs))
    ].T
    return distance_ratios, {
        "reference_lang": reference_langs.take(reference_indices),
        "class_distance": class_distances,
        "word_distance": word_distances,
    }


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Compute the Jensen-Shannon distance (0 to 1) between each row of ``distributions`` and ``reference``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(p, out=np.zeros(p.shape), where=p > 0)).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((distributions + reference) / 2)
            - (entropy(distributions) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _distance_threshold(
    base_threshold: float, num_bins: int, n_words: np.ndarray, noise_multiplier: float
) -> np.ndarray:
    """Compute each text's distance threshold, adjusted for sampling noise.

    A sample of size n has an expected divergence of about (num_bins - 1) / (8 n ln 2) bits. The word
    count is used as n for character classes too, since characters within a word are not independent.
    """
    expected_divergence = (num_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    return np.sqrt(base_threshold**2 + noise_multiplier * expected_divergence)


def _compute_base_counts(
    texts: pa.Array, words: TokenizedTexts, class_counts: np.ndarray
) -> Columns:
    """Count each text's words, code points in words, markup symbols, duplicate lines and words in repeated trigrams."""
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHAR_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHAR_CLASSES.index("markup")],
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
    }


def _count_repeated_lines(texts: pa.Array) -> list[int]:
    nonblank_lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in _as_bytes(texts)
    )
    return [len(lines) - len(set(lines)) for lines in nonblank_lines_per_text]


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _count_words_in_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = factorize_rows(
        text_indices[starts], *(words.codes[starts + i] for i in range(3))
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(text_indices), bool)
    in_repeated_trigram[repeated_starts[:, np.newaxis] + np.arange(3)] = True
    return np.bincount(text_indices[in_repeated_trigram], minlength=len(words.counts))


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase words and strip leading and trailing sentence punctuation."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), ".,;:!?\"'()"
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.bounds
    )


def _count_char_classes(texts: pa.Array, char_class_table: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(texts), len(CHAR_CLASSES)), np.int64)
    for row, text in zip(counts, texts.fill_null("").to_pylist()):
        row += np.bincount(
            char_class_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4")),
            minlength=len(CHAR_CLASSES),
        )
    return counts


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping each Unicode code point to its index in ``CHAR_CLASSES``."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    get_class_index = cache(
        lambda category: CHAR_CLASSES.index(
            _UNICODE_CATEGORY_TO_CLASS.get(
                category, _UNICODE_CATEGORY_TO_CLASS.get(category[0], "other")
            )
        )
    )
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    for class_name, characters in _EXPLICIT_CLASS_CHARS.items():
        table[list(map(ord, characters))] = CHAR_CLASSES.index(class_name)
    return table
