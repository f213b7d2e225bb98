"""Test that each pipeline stage removes only the synthetic documents it is meant to filter out."""

from pyspark.sql.functions import lit

import corpus_pipeline
from basketry.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 150 + doc_id)) for doc_id in range(60)]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 150).replace(" ", "### "))
    for doc_id in range(100, 130)
]
EXACT_DUPLICATES = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1].replace(". ", ".  ")),
]
NEAR_DUPLICATES = [
    (300, apply_random_edits(CLEAN_DOCS[2][1], 1, 0)),
    (301, apply_random_edits(CLEAN_DOCS[2][1], 2, 1)),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 150)} {BENCHMARK_ITEM}")]
LABELS = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
    (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
]


def test_only_clean_documents_are_packed(spark, tmp_path):
    rows = [
        (*row, f"source{row[0] % 7}")
        for row in CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_DOCS
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    plan = corpus_pipeline.run(
        spark, data_dir, work_dir := str(tmp_path / "work")
    ).collect()
    assert {chunk.doc_id for chunk in plan} == set(range(60))
    sequences = corpus_pipeline.read_training_sequences(spark, work_dir).collect()
    bin_assignments = [
        (sequence.bin_id, doc_id)
        for sequence in sequences
        for doc_id in sequence.doc_ids
    ]
    assert sorted(bin_assignments) == sorted(
        (chunk.bin_id, chunk.doc_id) for chunk in plan
    )
    assert sum(len(sequence.token_ids) for sequence in sequences) == sum(
        chunk.n_tokens for chunk in plan
    )


def test_each_stage_preserves_edge_case_rows_and_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs = documents(
        spark,
        CLEAN_DOCS[:3]
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCUMENTS,
    )
    docs = docs.withColumn("source", lit(None).cast("string"))
    dropped_per_stage = [
        [],
        [*EXACT_DUPLICATES, (902, ""), (None, None)],
        NEAR_DUPLICATES,
        CONTAMINATED_DOCS,
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(filter_stages, dropped_per_stage, strict=True):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.columns == docs.columns
        assert set(collect_sorted(filtered_df)) == {
            row for row in collect_sorted(docs) if row[:2] not in dropped_rows
        }
        docs = filtered_df
    assert docs.filter("doc_id = 908").count() == 1
    assert pack(spark, docs, data_dir).filter("token_start = 0").count() == docs.count()


def test_empty_input_returns_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
