"""Toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted in order, each by a logistic regression on its own selected features and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so downstream
models learn how reliable they are on unseen text.

The selected features (``cues``) are words or within-word byte 5-grams that are significantly more frequent
in a category's documents. Subword features let the model generalize to unseen inflections.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchdesk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    ranges,
    find_run_offsets,
    sorted_distinct,
)
from matchdesk.llm.shingles import compute_shingle_sets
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
from matchdesk.sources.scratch import materialize, materialize_with_aggregates

_NGRAM_BYTES = 5
_DEDUP_SHINGLE_WORDS = 5
_EXAMPLES_PER_TASK = 1200

# A feature's value is the square root of its rate per this many words. The same number is added to each
# text's length as smoothing, so a single occurrence in a short text has little weight.
_RATE_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier chain.

    ``max_examples`` caps the hash-based labeled sample, and ``max_cues`` caps the features per category.
    A feature needs a G statistic of at least ``min_evidence`` and must be at least ``min_lift`` times as frequent
    in its category as outside it. ``penalty`` is the L2 regularization strength relative to the summed log loss.
    """

    max_examples: int = 20_000
    max_cues: int = 512
    min_evidence: float = 20.0
    min_lift: float = 8.0
    penalty: float = 0.02
    folds: int = 4
    steps: int = 400


class SparseFeatureMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray


class CategoryModel(NamedTuple):
    """Logistic regression for one category: feature weights, weights for preceding probabilities, and intercept."""

    cue_weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def probabilities(
        self, rates: SparseFeatureMatrix, earlier: np.ndarray
    ) -> np.ndarray:
        feature_logits = np.bincount(
            rates.texts, rates.values * self.cue_weights[rates.cues], len(earlier)
        )
        return 0.5 + 0.5 * np.tanh(
            (feature_logits + earlier @ self.chain_weights + self.intercept) / 2
        )


class ClassifierChain(NamedTuple):
    """The selected features across all categories, and each category's model in chain order."""

    cues: pa.Array
    links: dict[str, CategoryModel]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a classifier chain on ``categories`` (0/1 columns of ``labels``) in the given order.

    Feature selection and extraction run in Spark; only the bounded sample's sparse matrix is collected.
    Null labels are treated as unknown and null texts as empty. Duplicate labels resolve to their maximum, and
    labels with no matching document are ignored. A category with no positive examples is never predicted.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    boolean_labels = labels.select(
        "doc_id",
        *(F.col(c).cast("boolean").alias(n) for c, n in zip(categories, label_cols)),
    )
    sample = (
        boolean_labels.dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # The sample is capped, so derive the partition count from that cap rather than the corpus size.
    num_partitions = -(-training.max_examples // _EXAMPLES_PER_TASK)
    unique_docs = (
        texts.groupBy("doc_id", *label_cols)
        .agg(F.max("text").alias("text"))
        .coalesce(num_partitions)
    )
    examples = materialize(
        _deduplicate_examples(unique_docs, label_cols).coalesce(num_partitions)
    )
    class_cols = {
        f"{prefix}_{name}": (name, prefix == "with")
        for name in label_cols
        for prefix in ("with", "without")
    }
    frequencies, totals = materialize_with_aggregates(
        _count_features_by_label(examples, class_cols).coalesce(num_partitions),
        **{name: f"coalesce(sum({name}), 0)" for name in class_cols},
    )
    selected_features = [
        _select_features(frequencies, totals, name, training) for name in label_cols
    ]
    cues = pa.array(sorted(set().union(*selected_features)), pa.int64())
    table, rates = _collect_training_data(examples, cues, label_cols)

    fold_ids = np.arange(len(table)) % training.folds
    earlier = np.zeros((len(table), 0))
    models = {}
    for category, label_col, category_features in zip(
        categories, label_cols, selected_features
    ):
        category_mask = np.isin(cues, category_features)[rates.cues]
        category_rates = SparseFeatureMatrix(*(array[category_mask] for array in rates))
        outcome = table[label_col].cast(pa.float64()).to_numpy()
        models[category] = _fit(category_rates, earlier, outcome, len(cues), training)
        if len(models) < len(categories):
            out_of_fold = np.zeros(len(table))
            for fold in range(training.folds):
                fold_model = _fit(
                    category_rates,
                    earlier,
                    np.where(fold_ids == fold, np.nan, outcome),
                    len(cues),
                    training,
                )
                out_of_fold[fold_ids == fold] = fold_model.probabilities(
                    category_rates, earlier
                )[fold_ids == fold]
            earlier = np.column_stack([earlier, out_of_fold])
    return ClassifierChain(cues, models)


def classify(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply the chain to each row's full ``text`` without a shuffle, treating null texts as empty.

    Return the ``keep`` columns followed by, for each category, ``<category>_probability`` and a
    ``<category>`` flag that is true when the probability exceeds ``threshold``.
    """

    def predict(batch: pa.RecordBatch) -> Columns:
        rates = _compute_feature_rates(batch["text"], chain.cues)
        earlier = np.zeros((len(batch), 0))
        columns = {}
        for category, model in chain.links.items():
            probability = model.probabilities(rates, earlier)
            earlier = np.column_stack([earlier, probability])
            columns |= {
                f"{category}_probability": probability,
                category: probability > threshold,
            }
        return columns

    return annotate_rows(
        docs,
        predict,
        ", ".join(f"{c}_probability double, {c} boolean" for c in chain.links),
        keep,
    )


def _extract_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary word's features (its hash, then its byte n-grams), flattened, and the count per word."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", words.vocabulary, "", " ")
    )
    counts = np.maximum(np.diff(offsets) - _NGRAM_BYTES + 1, 0) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<i8", padded, strides=(1,))
    features = windows[ranges(offsets[:-1] - 1, counts)] & ((1 << 8 * _NGRAM_BYTES) - 1)
    features[lengths_to_offsets(counts)[:-1]] = hash_strings(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    ).view(np.int64)
    return features, counts


def _count_text_features(
    text_indices: np.ndarray,
    codes: np.ndarray,
    feature_indices: np.ndarray,
    counts: np.ndarray,
) -> SparseFeatureMatrix:
    """Count feature occurrences per text, given the word ``codes`` and each vocabulary word's feature indices."""
    repeats = counts[codes]
    packed_keys = np.sort(
        np.repeat(text_indices << 32, repeats)
        | feature_indices[ranges(lengths_to_offsets(counts)[codes], repeats)]
    )
    run_offsets = find_run_offsets(packed_keys)
    return SparseFeatureMatrix(
        packed_keys[run_offsets[:-1]] >> 32,
        packed_keys[run_offsets[:-1]] & 0xFFFFFFFF,
        np.diff(run_offsets),
    )


def _compute_feature_rates(texts: pa.Array, cues: pa.Array) -> SparseFeatureMatrix:
    words = split_words(pc.utf8_lower(texts))
    features, counts = _extract_word_features(words)
    cue_indices = pc.index_in(features, cues).fill_null(-1).to_numpy()
    cue_counts = np.bincount(
        lengths_to_parent_indices(counts)[cue_indices >= 0], minlength=len(counts)
    )
    has_cue = (cue_counts > 0)[words.codes]
    count_matrix = _count_text_features(
        words.owners[has_cue],
        words.codes[has_cue],
        cue_indices[cue_indices >= 0],
        cue_counts,
    )
    smoothed_lengths = words.counts / _RATE_WORDS + 1
    return count_matrix._replace(
        values=np.sqrt(count_matrix.values / smoothed_lengths[count_matrix.texts])
    )


def _deduplicate_examples(examples: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by labels and MinHash. Otherwise, every word of a heavily duplicated text would be selected."""

    def compute_min_hash(batch: pa.RecordBatch) -> Columns:
        hashes, sizes = compute_shingle_sets(batch["text"], _DEDUP_SHINGLE_WORDS)
        return {
            "min_hash": pa.array(
                np.append(hashes.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]],
                mask=sizes == 0,
            )
        }

    duplicate_groups = annotate_rows(
        examples, compute_min_hash, "min_hash long", examples.columns
    ).groupBy("min_hash", *label_cols)
    return duplicate_groups.agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text")
    )


def _count_features_by_label(
    examples: DataFrame, class_cols: Mapping[str, tuple[str, bool]]
) -> DataFrame:
    """Count words with each feature in each label's positive and negative class. A word counts once per document."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = split_words(pc.utf8_lower(batch["text"]))
            features, counts = _extract_word_features(words)
            unique_features, feature_indices = np.unique(features, return_inverse=True)
            text_word_pairs = sorted_distinct(words.owners << 32 | words.codes)
            count_matrix = _count_text_features(
                text_word_pairs >> 32,
                text_word_pairs & 0xFFFFFFFF,
                feature_indices,
                counts,
            )
            columns = {"feature": unique_features}
            for column, (label_col, label_value) in class_cols.items():
                in_class = (
                    pc.equal(batch[label_col], label_value)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                columns[column] = np.bincount(
                    count_matrix.cues,
                    count_matrix.values * in_class[count_matrix.texts],
                    len(unique_features),
                )
            yield columns

    partial_counts = map_batches(
        examples,
        count_features,
        ", ".join(["feature long", *(f"{column} double" for column in class_cols)]),
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(column).alias(column) for column in class_cols)
    )


def _select_features(
    frequencies: DataFrame,
    totals: Mapping[str, float],
    label_col: str,
    training: TrainingConfig,
) -> list[int]:
    """Select the features most strongly associated with the category, using the G-test of independence."""

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    pos_count = F.col(f"with_{label_col}")
    neg_count = F.col(f"without_{label_col}")
    pos_total = totals[f"with_{label_col}"]
    neg_total = totals[f"without_{label_col}"]
    alt_log_likelihood = log_likelihood(pos_count, neg_count) + log_likelihood(
        pos_total - pos_count, neg_total - neg_count
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(pos_total), F.lit(neg_total))
    )
    high_lift = frequencies.filter(
        pos_count * neg_total >= training.min_lift * neg_count * pos_total
    )
    significant = high_lift.select("feature", g_statistic.alias("evidence")).filter(
        F.col("evidence") >= training.min_evidence
    )
    return [
        row.feature
        for row in significant.orderBy(F.desc("evidence"), "feature").take(
            training.max_cues
        )
    ]


def _collect_training_data(
    examples: DataFrame, cues: pa.Array, label_cols: Sequence[str]
) -> tuple[pa.Table, SparseFeatureMatrix]:
    """Collect the sample's labels and feature rates to the driver, sorted by ``doc_id``."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        rates = _compute_feature_rates(batch["text"], cues)
        offsets = lengths_to_offsets(np.bincount(rates.texts, minlength=len(batch)))
        return {
            "cues": to_list_array(rates.cues, offsets),
            "rates": to_list_array(rates.values, offsets),
        }

    features_df = annotate_rows(
        examples,
        extract_features,
        "cues array<int>, rates array<double>",
        ["doc_id", *label_cols],
    )
    table = features_df.toArrow().sort_by("doc_id")
    cue_indices = table["cues"].combine_chunks()
    values = table["rates"].combine_chunks()
    coo_arrays = (
        cue_indices.value_parent_indices(),
        cue_indices.flatten().cast(pa.int64()),
        values.flatten(),
    )
    return table, SparseFeatureMatrix(*(array.to_numpy() for array in coo_arrays))


def _fit(
    rates: SparseFeatureMatrix,
    earlier: np.ndarray,
    outcome: np.ndarray,
    cue_count: int,
    training: TrainingConfig,
) -> CategoryModel:
    """Fit L2-regularized logistic regression by accelerated projected gradient, ignoring rows with a NaN ``outcome``.

    Feature weights are constrained to be non-negative, so that added words cannot cancel out toxic ones.
    """
    is_labeled = ~np.isnan(outcome)
    outcome = np.nan_to_num(outcome)
    if not outcome.any():
        return CategoryModel(np.zeros(cue_count), np.zeros(earlier.shape[1]), -np.inf)

    def to_model(weights: np.ndarray) -> CategoryModel:
        return CategoryModel(weights[:cue_count], weights[cue_count:-1], weights[-1])

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        feature_sums = np.bincount(
            rates.cues, rates.values * row_values[rates.texts], cue_count
        )
        return np.concatenate([feature_sums, row_values @ earlier, [row_values.sum()]])

    # All inputs are non-negative, so the row sums of the Hessian's upper bound give safe step sizes.
    row_sums = (
        np.bincount(rates.texts, rates.values, len(outcome)) + earlier.sum(axis=1) + 1
    )
    curvature = transpose_dot(row_sums * is_labeled) / 4 + training.penalty
    weights = lookahead = np.zeros(len(curvature))
    for step in range(training.steps):
        errors = (
            to_model(lookahead).probabilities(rates, earlier) - outcome
        ) * is_labeled
        new_weights = (
            lookahead
            - (transpose_dot(errors) + training.penalty * lookahead) / curvature
        )
        new_weights[:cue_count] = new_weights[:cue_count].clip(min=0)
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * step / (step + 3)
    return to_model(weights)
