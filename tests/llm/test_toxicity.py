import random

import numpy as np

from matchdesk.llm import toxicity
from matchdesk.llm.tables import read_corpus_table
from matchdesk.llm.toxicity import TrainingConfig, classify, train_chain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def make_synthetic_corpus(count: int) -> tuple[list[str], list[tuple]]:
    """Generate texts and labels, using nonsense words as placeholder insults and threats. Severe texts have both."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(count):
        insult = rng.random() < 0.4
        threat = rng.random() < 0.4
        texts.append(
            generate_text(rng, 80)
            + f" Grobnik{rng.randrange(99)}!" * insult
            + " zarthul" * threat
        )
        labels.append((doc_id, int(insult), int(threat), int(insult and threat)))
    return texts, labels


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = train_chain(
        docs_df,
        labels_df.filter("doc_id % 4 > 0").selectExpr("*", "1 - quality AS junk"),
        ["junk", "toxic"],
    )
    predictions = collect_by_id(classify(docs_df.filter("doc_id % 4 = 0"), chain))
    held_out = [row for row in read_rows(data_dir, "labels") if row["doc_id"] % 4 == 0]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["toxic"] for row in held_out if row["toxic"]]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["toxic"]
                for row in held_out
                if not row["toxic"]
            ]
        )
        <= 0.005
    )


def test_later_categories_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda *args: fit_calls.append((*args[:3], original_fit(*args)))
        or fit_calls[-1][-1],
    )
    texts, labels = make_synthetic_corpus(500)
    chain = train_chain(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels[:400], LABELS_SCHEMA),
        CATEGORIES,
        TrainingConfig(300),
    )
    predictions = collect_by_id(classify(make_documents_df(spark, texts), chain))
    assert [
        (doc_id, *(predictions[doc_id][category] for category in CATEGORIES))
        for doc_id in range(400, 500)
    ] == labels[400:]
    assert (chain.links["severe"].chain_weights > 1).all()

    out_of_fold_probs = fit_calls[1 + TrainingConfig.folds][1][:, 0]
    assert len(out_of_fold_probs) == 300
    for features, upstream_probs, targets, model in fit_calls[
        1 : 1 + TrainingConfig.folds
    ]:
        is_held_out = np.isnan(targets)
        assert (
            is_held_out.sum() == 75
            and (
                out_of_fold_probs[is_held_out]
                == model.probabilities(features, upstream_probs)[is_held_out]
            ).all()
        )


def test_toxic_near_duplicates_do_not_dominate_feature_selection(spark):
    texts, labels = make_synthetic_corpus(200)
    benign_text = " ".join(
        random.Random(seed).randbytes(4).hex() for seed in range(300)
    )
    texts += [f"{benign_text} zarthul copy{i}" for i in range(400)]
    labels += [(doc_id, 0, 1, 0) for doc_id in range(200, 600)]
    config = TrainingConfig(max_cues=20)
    chain = train_chain(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["threat"],
        config,
    )
    predictions = collect_by_id(classify(make_documents_df(spark, texts[:200]), chain))
    assert [predictions[doc_id]["threat"] for doc_id in range(200)] == [
        threat for _, _, threat, _ in labels[:200]
    ]


def test_handles_edge_case_documents_and_labels(spark):
    texts, labels = make_synthetic_corpus(120)
    edge_case_labels = [
        *labels,
        *labels[:5],
        (120, None, 0, None),
        (121, None, None, None),
        (999, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    duplicates_df = make_documents_df(spark, texts[:2], doc_id=[0, None])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS).union(duplicates_df)
    )
    chain = train_chain(
        docs_df,
        with_conflicting_columns(
            spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)
        ),
        CATEGORIES[:2],
    )
    rows = classify(docs_df, chain).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_TEXTS) + 2
    assert {row.doc_id for row in rows if row.threat} - {None} == {
        doc_id for doc_id, _, threat, _ in labels if threat
    }


def test_empty_labels_yield_no_toxic_predictions(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    chain = train_chain(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES[:2]
    )
    assert {row[1:] for row in classify(docs_df, chain).collect()} == {
        (0, False, 0, False)
    }
    assert classify(make_documents_df(spark, []), chain).count() == 0
