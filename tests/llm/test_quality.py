import random
from collections import Counter

import numpy as np
import pytest

from matchdesk.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    fit_reference_distributions,
)
from matchdesk.llm.queries import evaluate_document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_on_whitespace,
)


def reference_quality_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    }


def test_base_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c a b",
        "a a a a",
        *(generate_text(rng, n, 9) for n in range(45, 70)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    actual = collect_by_id(
        evaluate_quality(docs_df, fit_reference_distributions(docs_df))
    )
    for doc_id, text in enumerate(texts):
        assert reference_quality_counts(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["kept"] and actual[doc_id]["base_failed"])


def test_quality_filter_agrees_with_unseen_labels(spark, sample_dir):
    actual = collect_by_id(evaluate_document_quality(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        assert (
            reference_quality_counts(row["text"]).items()
            <= actual[row["doc_id"]].items()
        )
    labelled_results = [
        (row["quality"], actual[row["doc_id"]])
        for row in read_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_results
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )


def test_each_histogram_rejects_independently_using_correct_language_reference(spark):
    rng = random.Random(1)
    w_texts = [generate_text(rng, 400, 300) for _ in range(30)]
    v_texts = [text.replace("w", "v") for text in w_texts]
    references = fit_reference_distributions(
        make_documents_df(spark, w_texts + v_texts, lang=["w"] * 30 + ["v"] * 30)
    )
    eval_df = make_documents_df(
        spark,
        [w_texts[0], w_texts[0].upper(), *[v_texts[0]] * 3],
        lang=["w", "w", "w", None, "unknown"],
    )
    actual = collect_by_id(evaluate_quality(eval_df, references))
    assert [actual[doc_id]["kept"] for doc_id in range(5)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert [actual[doc_id]["reference_lang"] for doc_id in range(5)] == [
        "w",
        "w",
        "w",
        "v",
        "v",
    ]
    assert actual[1]["word_distance"] == actual[0]["word_distance"]
    assert actual[2]["class_distance"] == actual[0]["class_distance"]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1.0, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_handles_empty_input_and_duplicate_rows(spark):
    references = fit_reference_distributions(make_documents_df(spark, []))
    duplicates_df = make_documents_df(
        spark, [generate_text(random.Random(2), 80)] * 3, doc_id=[1, 1, None]
    )
    assert (
        references == []
        and evaluate_quality(make_documents_df(spark, []), references).count() == 0
    )
    assert [
        row.kept for row in evaluate_quality(duplicates_df, references).collect()
    ] == [True] * 3
