"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return only the columns of ``documents``. Null ids, texts, languages and sources are allowed,
and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchdesk.llm.jaccard import find_near_duplicate_texts
from matchdesk.llm.quality import evaluate_quality, fit_reference_distributions
from matchdesk.llm.queries import build_packing_plan, train_toxicity_chain
from matchdesk.llm.secret_scan import find_secrets, redact_secrets
from matchdesk.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from matchdesk.llm.toxicity import classify
from matchdesk.sources.scratch import output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``. Keeps null texts."""
    classified_df = classify(
        docs, train_toxicity_chain(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return classified_df.filter("NOT toxic").select(*DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers for their language."""
    evaluated_df = evaluate_quality(
        docs, fit_reference_distributions(docs), keep=DOCUMENT_COLUMNS
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with the same id and text are deduplicated. Rows with a null id or no words are never clustered.
    """
    duplicate_ids_df = (
        find_near_duplicate_texts(docs, width=5, percent=80)
        .filter("NOT kept")
        .select("doc_id")
    )
    keyed_df = docs.select(
        *DOCUMENT_COLUMNS, F.coalesce("doc_id", F.xxhash64("text")).alias("key")
    )
    dedup_window = Window.partitionBy("key", "doc_id", F.xxhash64("text")).orderBy(
        "source", "lang", "n_chars"
    )
    filtered_df = keyed_df.join(
        duplicate_ids_df.toDF("copy_id"),
        F.expr("key = copy_id AND doc_id IS NOT NULL"),
        "left_anti",
    )
    return (
        filtered_df.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret and recompute ``n_chars``. No rows are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return redact_secrets(docs, find_secrets(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return each chunk's position in 4,096-token sequences. Null text counts as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``<output_path>/<stage>``.

    ``output_path`` defaults to a new directory under the shared one. Stage directories must not already exist.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_path = output_dir(spark, output_path)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
