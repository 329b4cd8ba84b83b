import numpy as np

import corpus_pipeline
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support.archives import read_parquet_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "kept", "spans", "length"
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").coalesce(
        1
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    clean_text = generate_text(3000, 1)
    benchmark_text = generate_text(30, 2)
    # The email address is fictitious.
    pii_text = f"{generate_text(100, 3)} someone@mail.example.com"
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} more"),
        (3, "spam " * 99),
        (4, None),
        (5, ""),
        (6, pii_text),
    ]
    columns = write_corpus(
        spark,
        tmp_path,
        [
            *texts,
            (7, f"{generate_text(100, 4)} {benchmark_text}"),
            (None, generate_text(90, 5)),
        ],
        [(0, benchmark_text)],
    )
    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("doc_id", "piece")
        .collect()
    )

    stage_outputs = [
        read_parquet_rows(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row["doc_id"] or 0 for row in rows) for rows in stage_outputs
    ]
    assert doc_ids_by_stage == [[0, 1, 1, 2, 6, 7], [0, 1, 6, 7], [0, 1, 6], [0, 1, 6]]
    assert all(
        list(row) == columns and row["kept"] == "mine"
        for rows in stage_outputs
        for row in rows
    )
    masked_texts = {
        1: clean_text,
        6: f"{generate_text(100, 3)} [EMAIL]",
        None: generate_text(90, 5),
    }
    assert {row["doc_id"]: row["text"] for row in stage_outputs[-1]} == masked_texts
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    for doc_id, text in masked_texts.items():
        token_bytes = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        assert np.frombuffer(token_bytes, "<u2").tolist() == [*library_ids(text), 0]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
