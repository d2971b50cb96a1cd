import random
from itertools import combinations

import pytest

from matchdesk.llm import jaccard
from matchdesk.llm.jaccard import find_near_duplicate_texts
from matchdesk.llm.queries import find_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    reference_connected_components,
    with_conflicting_columns,
    split_on_whitespace,
)


def assert_equals_brute_force(
    actual: dict, texts: dict, shingle_size: int, threshold_pct: int
) -> None:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(text, lower=True)
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    expected = {
        doc_id: (len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    }
    assert {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in actual.items()
    } == expected


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int
) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) or 1)
        words[i : i + rng.randrange(2)] = [
            f"edit{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert_equals_brute_force(
        collect_by_id(find_duplicate_documents(spark, sample_dir)), texts, 4, 85
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 70)])
def test_matches_brute_force_near_threshold_with_small_blocks(spark, width, percent):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two WORDS", "É", "é"]
    shared_prefix = generate_text(rng, 60)
    unique_words = [f"n{i}" for i in range(23)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[4:]),
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(12))}" for _ in range(120)
    ]
    for num_words in (8, 30, 60, 150):
        variants = [generate_text(rng, num_words)]
        for _ in range(110):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(1, 4), 3)
            )
        texts += variants
    rng.shuffle(texts)
    actual_df = find_near_duplicate_texts(
        with_conflicting_columns(make_documents_df(spark, texts)),
        width,
        percent,
        block_tokens=3000,
    )
    assert_equals_brute_force(
        collect_by_id(actual_df), dict(enumerate(texts)), width, percent
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        comparison_counts.append(
            tiles_df.selectExpr(
                "coalesce(sum(size(left_sets) * size(right_sets)), 0)"
            ).first()[0]
        )
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    rng = random.Random(2)
    base_text = generate_text(rng, 200)
    texts = [apply_random_edits(rng, base_text, 1, 10**9) for _ in range(3000)]
    assert {
        row.component_id
        for row in find_near_duplicate_texts(make_documents_df(spark, texts)).collect()
    } == {0}
    assert sum(comparison_counts) < 10 * len(texts)


def test_handles_duplicate_and_null_ids(spark):
    short, long = "a b", "c d e f g h"
    docs_df = make_documents_df(
        spark,
        [short, short, short, long, short, long, short],
        doc_id=[1, 1, 2, 3, 3, 4, None],
    )
    actual = {
        doc_id: row["component_id"]
        for doc_id, row in collect_by_id(find_near_duplicate_texts(docs_df)).items()
    }
    assert actual == {1: 1, 2: 1, 3: 3, 4: 3, None: None}


def test_handles_empty_input(spark):
    assert find_near_duplicate_texts(make_documents_df(spark, [])).count() == 0
