import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchdesk.llm.language import (
    PhraseParser,
    identify_languages,
    train_language_parsers,
)
from matchdesk.llm.queries import predict_document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_greedy_longest_match(sample, text):
    num_phrases = start = 0
    while start < len(text):
        start = max(
            end
            for end in range(start + 1, len(text) + 1)
            if end == start + 1 or text[start:end] in sample
        )
        num_phrases += 1
    padded_bytes = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, np.newaxis]
    assert PhraseParser.of(np.frombuffer(sample.encode(), np.uint8)).phrases(
        padded_bytes
    ) == [num_phrases]


def test_held_out_accuracy(spark, sample_dir):
    actual = collect_by_id(predict_document_languages(spark, sample_dir))
    labelled_rows = read_rows(sample_dir, "documents")
    held_out = [
        row for row in labelled_rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in actual.items() if row["held_out"]
    }
    assert sum(
        actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(actual) == len(labelled_rows) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "hidden" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "seen"
        for doc_id in range(20)
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_table(langs, lang=langs))
    assert "hidden" in langs and {
        row.lang_pred for row in predict_document_languages(spark, data_dir).collect()
    } == {"seen"}


def test_handles_edge_cases_breaks_ties_and_scores_full_text(spark):
    train_df = make_documents_df(
        spark,
        ["abab ab", "abab ab", "xyz zyx", "unlabelled", "123"],
        lang=["b", "a", "x", None, "n"],
    )
    parsers = train_language_parsers(with_conflicting_columns(train_df))
    texts = [*EDGE_CASE_TEXTS, "ABAB!", "abab " * 500 + "xyz zyx " * 5000]
    actual = collect_by_id(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts)), parsers
        )
    )
    assert sorted(parsers) == ["a", "b", "x"]
    for doc_id, text in enumerate(texts):
        assert (actual[doc_id]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
    assert (actual[len(texts) - 2]["lang_pred"], actual[len(texts) - 2]["score"]) == (
        "a",
        0,
    )
    assert actual[len(texts) - 1]["lang_pred"] == "x"
    with pytest.raises(ValueError, match="more than 2"):
        train_language_parsers(train_df, max_languages=2)


def test_handles_empty_input_and_duplicate_rows(spark):
    empty_df = make_documents_df(spark, [])
    duplicates_df = make_documents_df(spark, ["abc"] * 3, doc_id=[1, 1, None])
    assert identify_languages(empty_df, {}).count() == 0
    actual = identify_languages(
        duplicates_df, train_language_parsers(empty_df)
    ).collect()
    assert [row[1:] for row in actual] == [("und", 0, None)] * 3
