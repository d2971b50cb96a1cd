import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_table,
    read_rows,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents")
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    labels_by_id = {
        row["doc_id"]: (row["quality"], row["toxic"]) for row in labels.to_pylist()
    }
    candidates = (
        row for row in rows if row["n_chars"] > 2000 and "=" not in row["text"]
    )
    clean_rows = [
        row for row in candidates if labels_by_id.get(row["doc_id"]) == (1, 0)
    ]
    base_doc, secret_doc, null_id_doc = (
        {**row, "text": " ".join(reversed(row["text"].split()))}
        for row in clean_rows[:30:10]
    )
    injected_rows = [
        *[{**base_doc, "doc_id": 5000}] * 2,
        {**base_doc, "doc_id": 5001},
        {
            **base_doc,
            "doc_id": 5002,
            "text": base_doc["text"] + " and more",
            "lang": None,
            "source": None,
            "n_chars": None,
        },
        # Dummy password, not a real credential.
        {
            **secret_doc,
            "doc_id": 5003,
            "text": secret_doc["text"] + " password=q1w2e3r4t5",
        },
        {**null_id_doc, "doc_id": None},
        *({"doc_id": 6000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    table = pa.Table.from_pylist(rows + injected_rows, DOCUMENTS_SCHEMA)
    table = table.append_column("kept", table["source"]).append_column(
        "toxic", table["source"]
    )
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=table, labels=labels), tmp_path / "out"
    )

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    nontoxic_ids, quality_ids, deduped_ids, redacted_ids = (
        output["doc_id"].to_pylist() for output in stage_outputs
    )
    assert all(
        output.column_names == DOCUMENTS_SCHEMA.names for output in stage_outputs
    )
    toxic_ids = {doc_id for doc_id, (_, is_toxic) in labels_by_id.items() if is_toxic}
    assert len(toxic_ids & set(nontoxic_ids)) <= 0.2 * len(
        toxic_ids
    ) and labels_by_id.keys() - toxic_ids <= set(nontoxic_ids)
    assert {6000, 6001} <= set(nontoxic_ids) - set(quality_ids) and {
        row["doc_id"] for row in clean_rows
    } | {5001, 5002} <= set(quality_ids)
    assert [deduped_ids.count(doc_id) for doc_id in (5000, 5001, 5002, 5003, None)] == [
        1,
        0,
        0,
        1,
        1,
    ]
    redacted_doc = stage_outputs[-1].to_pylist()[redacted_ids.index(5003)]
    assert redacted_doc["text"] == secret_doc[
        "text"
    ] + " password=<SECRET>" and redacted_doc["n_chars"] == len(redacted_doc["text"])
    assert (
        {row.doc_id for row in packed_df.collect()}
        == set(redacted_ids)
        == set(deduped_ids)
    )


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    data_dir = write_corpus(tmp_path, documents=make_document_table([]), labels=labels)
    assert corpus_pipeline.run(spark, data_dir).count() == 0
