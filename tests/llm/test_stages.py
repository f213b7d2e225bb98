"""Test that a failed run resumes after its last completed stage and never reuses checkpoints from other inputs."""

import pytest
from pyspark.sql.functions import assert_true, col

from basketry.llm.stages import run_stages, count_stage_rows
from basketry.sources import files
from basketry.sources.scratch import materialize
from tests.llm.corpora import write_corpus
from tests.support import collect_sorted

DOCUMENTS = [(doc_id, f"text {doc_id}") for doc_id in range(10)]


def keep_even(spark, docs, data_dir):
    return docs.filter(col("doc_id") % 2 == 0)


def keep_small(spark, docs, data_dir):
    return docs.filter(col("doc_id") < 5)


def stop_while_writing(spark, docs, data_dir):
    return docs.filter(assert_true(col("doc_id") < 8, "stopped on purpose").isNull())


def test_failed_run_resumes_without_rerunning_completed_stages(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    work_dir = str(tmp_path / "work")
    failing_stages = [("even", keep_even), ("small", stop_while_writing)]
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(spark, failing_stages, data_dir, work_dir)
    assert count_stage_rows(spark, failing_stages, work_dir) == {"even": 5}

    resumed_stages = [("even", stop_while_writing), ("small", keep_small)]
    assert collect_sorted(
        run_stages(spark, resumed_stages, data_dir, work_dir).select("doc_id")
    ) == [(0,), (2,), (4,)]
    assert count_stage_rows(spark, resumed_stages, work_dir) == {"even": 5, "small": 3}


def test_rejects_mismatched_checkpoints_and_duplicate_stage_names(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    work_dir = str(tmp_path / "work")
    run_stages(spark, [("even", keep_even)], data_dir, work_dir)
    with pytest.raises(ValueError, match="other stages or inputs"):
        run_stages(
            spark, [("small", keep_small), ("even", keep_even)], data_dir, work_dir
        )
    with pytest.raises(ValueError, match="other stages or inputs"):
        run_stages(
            spark,
            [("even", keep_even)],
            write_corpus(tmp_path, documents=DOCUMENTS[:3]),
            work_dir,
        )
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, [("same", keep_small), ("same", keep_even)], data_dir)


def test_intermediate_files_are_deleted_when_stage_completes(spark, tmp_path):
    intermediate_files = []

    def materialize_stage(spark, docs, data_dir):
        materialized_df = materialize(docs)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert run_stages(
        spark,
        [("copy", materialize_stage)],
        write_corpus(tmp_path, documents=DOCUMENTS),
    ).count() == len(DOCUMENTS)
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_stage_output_is_plain_parquet_and_committed_only_on_success(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(
            spark,
            [("even", keep_even), ("small", stop_while_writing)],
            data_dir,
            work_dir,
        )
    marker_files = [
        path
        for path, _ in files.iter_data_files(spark, work_dir)
        if not path.endswith(".parquet")
    ]
    assert [path.rpartition("/")[2] for path in marker_files] == ["even.done"]
    result_df = spark.read.parquet(
        f"{work_dir}/{files.read_first_line(spark, marker_files[0])}"
    )
    assert collect_sorted(result_df.select("doc_id", "text")) == DOCUMENTS[::2]
