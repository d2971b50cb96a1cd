import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchdesk.llm import backtracking
from matchdesk.llm.bpe import (
    ID_TYPE,
    WordBpe,
    decode_ids,
    default_tokenizer_path,
    encode_texts,
)
from matchdesk.llm.queries import tokenize_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def bpe() -> WordBpe:
    return WordBpe()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def assert_same_ids(bpe: WordBpe, reference: Tokenizer, texts: list[str]) -> None:
    for text, ids in zip(texts, bpe.encode(pa.array(texts)).to_pylist(), strict=True):
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        ), text[:80]


FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "</w>",
    " ",
    "\u0301",
    "É",
    "ß",
    "Σ",
    "a",
    "!",
    "7",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS), max_size=12))
def test_encode_matches_reference_for_arbitrary_text(bpe, library, fragments):
    assert_same_ids(bpe, library, ["".join(fragments)])


def test_encode_matches_reference_for_single_and_concatenated_tokens(bpe, library):
    tokens = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    assert_same_ids(
        bpe,
        library,
        [" ".join(tokens), " ".join(map(str.__add__, tokens, reversed(tokens)))],
    )


def test_encode_matches_reference_for_long_words_and_repeated_characters(bpe, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    assert_same_ids(
        bpe,
        library,
        [
            long_word,
            "a" * 100_001,
            *(char * n for char in "o!.-é🙂" for n in range(1, 70)),
        ],
    )


@pytest.mark.parametrize("table_slots", [7, 1_048_573])
def test_batch_encode_matches_reference_regardless_of_cache_size(
    library, monkeypatch, table_slots
):
    monkeypatch.setattr(backtracking, "_TABLE_SLOTS", table_slots)
    rng = random.Random(1)
    alphabets = ["etaoinshr", "ah", "éßøñ", "!.-?", "🙂😂❤", "дом", FRAGMENTS]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 90)))
        for _ in range(3000)
    ]
    assert_same_ids(WordBpe(), library, words)


def test_digests_match_reference_for_sample_and_edge_case_documents(
    spark, sample_dir, tmp_path, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    actual = collect_by_id(
        tokenize_documents(
            spark, write_corpus(tmp_path, documents=make_document_table(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id]["n_tokens"] == len(ids)
        assert (
            actual[doc_id]["ids_sha256"] == sha256(np.array(ids, ID_TYPE)).hexdigest()
        )
        assert (
            actual[doc_id]["decoded_sha256"]
            == sha256(library.decode(ids, False).encode()).hexdigest()
        )


def test_handles_empty_input_null_ids_and_duplicate_rows(spark, bpe):
    duplicates_df = with_conflicting_columns(
        make_documents_df(spark, ["Hello, world"] * 3, doc_id=[1, 1, None])
    )
    decoded_df = decode_ids(encode_texts(duplicates_df, bpe), bpe)
    assert [row.decoded for row in decoded_df.collect()] == [
        "hello</w> ,</w> world</w>"
    ] * 3
    assert (
        decode_ids(spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), bpe)
        .first()
        .decoded
        == ""
    )
    assert encode_texts(make_documents_df(spark, []), bpe).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        WordBpe(str(Path(default_tokenizer_path()).with_name("byte_bpe_50k.json")))
