"""Tests for the corpus pipeline, using synthetic documents with a targeted defect for each stage."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadmill.llm.scratch import materialize_parquet, temporary_results
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
    words,
)

SCHEMA = "doc_id long, text string, n_chars long"
PASSAGE = generate_text(500, 80)
ITEM = generate_text(501, 30)
CLEAN_DOCS = {seed: generate_text(seed, 2000) for seed in range(40)}
DEFECTIVE_DOCS = {
    101: "~~ ".join(words(101, 2000)),
    102: replace_random_words(CLEAN_DOCS[7], 1, 5),
    103: f"{generate_text(103, 300)}<{PASSAGE}>",
    104: f"{generate_text(104, 300)}({PASSAGE})",
    105: PASSAGE,
    106: f"{generate_text(106, 300)} {ITEM}",
}


def make_documents_with_length(spark, rows):
    return documents(
        spark,
        [(doc_id, text, text and len(text) or 0) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture
def folder(tmp_path):
    labels = {
        "doc_id": [*range(30), None],
        "quality": [1] * 31,
        "toxic": [0] * 30 + [None],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_defect_and_preserves_clean_documents(spark, folder):
    docs_df, remaining_ids_per_stage = (
        make_documents_with_length(spark, (CLEAN_DOCS | DEFECTIVE_DOCS).items()),
        [],
    )
    schema = docs_df.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_parquet(stage(spark, docs_df, folder))
        assert docs_df.schema == schema
        remaining_ids_per_stage.append(
            sorted(
                doc_id
                for (doc_id,) in collect_checked_results(docs_df, "doc_id")
                if doc_id in DEFECTIVE_DOCS
            )
        )
    assert remaining_ids_per_stage == [
        [102, 103, 104, 105, 106],
        [103, 104, 105, 106],
        [103, 104, 106],
        [103, 104],
    ]
    expected_texts = CLEAN_DOCS | {
        doc_id: DEFECTIVE_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (103, 104)
    }
    assert collect_checked_results(docs_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (
            corpus_pipeline.drop_low_quality,
            [9001, 9002, 9003, 9004, 9005, None, -5, 9009],
        ),
        (corpus_pipeline.drop_near_duplicates, [9006]),
        (corpus_pipeline.cut_repeated_bytes, [9006, 9006, 9007, None, -5, 9009]),
        (corpus_pipeline.drop_contaminated, []),
    ],
)
def test_stages_handle_edge_case_rows(spark, folder, stage, gone):
    docs_df = make_documents_with_length(spark, edge_case_rows())
    id_counts = collect_checked_results(stage(spark, docs_df, folder), "doc_id")
    id_counts.update((doc_id,) for doc_id in gone)
    assert id_counts == collect_checked_results(docs_df, "doc_id")


def test_dropping_emptied_documents_adds_no_second_python_udf_evaluation(spark, folder):
    deduplicated_df = corpus_pipeline.cut_repeated_bytes(
        spark, make_documents_with_length(spark, DEFECTIVE_DOCS.items()), folder
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_edge_case_rows_are_fully_packed_and_temporary_files_are_deleted(spark, folder):
    with temporary_results(spark):
        sequences_df = corpus_pipeline.pack_sequences(
            spark, make_documents_with_length(spark, edge_case_rows()), folder
        )
        chunks = sequences_df.collect()
        files = [Path(uri.removeprefix("file://")) for uri in sequences_df.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    assert [chunk.ids for chunk in chunks if chunk.doc_id in (9001, 9002)] == [
        b"\x01\0\0\0"
    ] * 2


def test_empty_input_returns_no_sequences(spark, folder):
    make_documents_with_length(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).isEmpty()


def test_pipeline_fully_packs_most_sample_documents_and_drops_low_quality_ones(
    spark, tiny
):
    packed_totals = (
        corpus_pipeline.run_pipeline(spark, tiny)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    low_quality_ids = {
        doc_id
        for doc_id, quality in sample_rows(tiny, "labels", "doc_id", "quality")
        if quality == 0
    }
    assert len(packed_totals) > len(sample_rows(tiny, "documents", "doc_id")) / 2
    assert all(
        total == doc_tokens and doc_id not in low_quality_ids
        for doc_id, doc_tokens, total in packed_totals
    )
