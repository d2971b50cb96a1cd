import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from matchdesk.llm.kneser_ney import score_texts, train_ngram_model
from matchdesk.llm.queries import score_document_perplexity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_on_whitespace,
)

START, END = " start", " end"


def reference_tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(text, lower=True), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.successors = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count
            count_freq = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freq[r] for r in (1, 2, 3, 4)):
                estimates = [
                    r
                    - (r + 1)
                    * count_freq[1]
                    / (count_freq[1] + 2 * count_freq[2])
                    * count_freq[r + 1]
                    / count_freq[r]
                    for r in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + reference_tokenize(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.successors[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.successors[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *(generate_text(rng, rng.randrange(150), 900) for _ in range(80)),
    ]
    eval_texts = [
        *train_texts[:20],
        "never seen WORDS",
        *(generate_text(rng, 40, 2000) for _ in range(10)),
    ]
    reference = ReferenceKneserNey(train_texts, order)
    model = train_ngram_model(
        with_conflicting_columns(
            make_documents_df(spark, train_texts, doc_id=[None] * len(train_texts))
        ),
        order,
    )
    actual = collect_by_id(
        score_texts(
            with_conflicting_columns(make_documents_df(spark, eval_texts)), model
        )
    )
    assert [
        actual[doc_id]["score"] for doc_id in range(len(eval_texts))
    ] == pytest.approx(list(map(reference.score, eval_texts)))
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.successors[()], "?"]
    ) == pytest.approx(1)


def test_baseline_metrics_and_improvement_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(score_document_perplexity(spark, sample_dir))
    tokens_by_id = {
        row["doc_id"]: reference_tokenize(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = train_counts.total()
    for doc_id, tokens in tokens_by_id.items():
        row = actual[doc_id]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            len(tokens),
            total,
        )
        assert row["n_known"] == sum(token in train_counts for token in tokens)
        laplace_probs = (
            (train_counts[token] + 1) / (total + len(train_counts) + 1)
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(sum(map(math.log10, laplace_probs)))
    assert sum(actual[doc_id]["score"] for doc_id in held_out_ids) > sum(
        actual[doc_id]["base_score"] for doc_id in held_out_ids
    )


def test_handles_empty_training_corpus(spark):
    model = train_ngram_model(make_documents_df(spark, []), order=2)
    assert score_texts(make_documents_df(spark, ["a b"]), model).first() == (
        0,
        3,
        0,
        0,
        0,
        1,
    )
    assert score_texts(make_documents_df(spark, []), model).count() == 0
