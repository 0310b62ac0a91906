"""Tests for the corpus pipeline on the supplied documents with injected junk and duplicates."""

import pandas as pd

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, to_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    all_docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    quality_docs = all_docs.merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet").query("quality == 1")
    )
    first_text, second_text = (
        quality_docs[quality_docs.n_chars > 3000]
        .drop_duplicates("text", keep=False)
        .text[:2]
    )
    # Synthetic rows: junk, a duplicate without line breaks and a near duplicate with an extra word.
    injected = {
        5000: " ".join(f"{word}!!" for word in first_text.upper().split()),
        5001: first_text.replace("\n", ""),
        5002: second_text + " afterthought",
    }
    rows = [
        *zip(quality_docs.doc_id, quality_docs.text, quality_docs.source),
        *((*row, "src0") for row in injected.items()),
    ]
    docs = make_documents_df(
        spark, [*rows, *((None, *row[1:]) for row in EDGE_CASE_ROWS)]
    )
    ids_by_stage = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, medium_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_rows = docs.where("start = 0") if name == "packing" else docs
        ids_by_stage[name] = [
            doc_id for (doc_id,) in to_sorted_rows(doc_rows.select("doc_id"))
        ]

    assert len(set(quality_docs.doc_id) - set(ids_by_stage["quality"])) <= 0.01 * len(
        quality_docs
    )
    assert injected.keys() & ids_by_stage["quality"] == {5001, 5002}
    assert injected.keys() & ids_by_stage["exact_dedup"] == {5002}
    assert not injected.keys() & ids_by_stage["near_dedup"] and len(
        ids_by_stage["near_dedup"]
    ) > 0.8 * len(quality_docs)
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["mixing"]) > 1.3 * len(ids_by_stage["near_dedup"])
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_corpus_passes_through_all_stages(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert to_sorted_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path))) == []
