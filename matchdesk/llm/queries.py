"""Full-table entry points for the corpus operators. Each query takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.llm.bpe import ID_TYPE, WordBpe, encode_texts, round_trip_texts
from matchdesk.llm.embeddings import find_near_duplicate_vectors
from matchdesk.llm.jaccard import find_near_duplicate_texts
from matchdesk.llm.kneser_ney import score_texts, train_ngram_model
from matchdesk.llm.language import identify_languages, train_language_parsers
from matchdesk.llm.packing import chunk_documents, pack_chunks
from matchdesk.llm.quality import evaluate_quality, fit_reference_distributions
from matchdesk.llm.tables import in_fold, read_corpus_table
from matchdesk.llm.toxicity import ClassifierChain, classify, train_chain

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the corpus and flagging the rest as ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    return identify_languages(
        docs,
        train_language_parsers(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against the reference distributions for its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_reference_distributions(docs))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize all documents and return each chunk's position in the training sequences."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token IDs with a checksum to avoid shuffling them."""
    chunks = chunk_documents(
        encode_texts(docs, WordBpe(tokenizer_path)), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def score_document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus, flagging the rest as ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    model = train_ngram_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token IDs and decoded text."""
    return round_trip_texts(
        read_corpus_table(spark, data_dir, "documents"), WordBpe(tokenizer_path)
    ).selectExpr(
        "doc_id",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def find_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict ``junk``, then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    return train_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def classify_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` prediction and the classifier chain's probabilities."""
    classified = classify(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_chain(spark, data_dir),
    )
    return classified.select("doc_id", "toxic", "toxic_probability", "junk_probability")


def find_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicate_texts(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )
