"""Run a corpus through checkpointed pipeline stages, so that an interrupted run loses only its current stage."""

import hashlib
import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.queries import read_table
from basketry.sources import files
from basketry.sources.scratch import create_scratch_folder, scratch_scope

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]

INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession, stages: Stages, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the stages in order on the `documents` table, passing each stage's checkpointed output to the next.

    Each output is a plain Parquet directory in `work_dir`, recorded in a `<stage>.done` marker once fully written.
    Completed stages are skipped. A stage's intermediate data is deleted as soon as it ends. A `work_dir` that was
    initialized with different stage names, or with different input file names or sizes, is rejected.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("each stage needs a name of its own")
    checkpoint_dir = work_dir or create_scratch_folder(spark, "stages")
    docs = read_table(spark, data_dir, "documents")
    if work_dir:
        _claim_work_dir(spark, work_dir, _run_signature(spark, stages, data_dir))
    for name, stage in stages:
        if not files.exists(spark, _done_marker_path(checkpoint_dir, name)):
            output_name = f"{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{checkpoint_dir}/{output_name}"
                )
            files.create_file(
                spark, _done_marker_path(checkpoint_dir, name), output_name
            )
        docs = read_stage_result(spark, checkpoint_dir, name)
    return docs


def read_stage_result(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """Read the output of a completed stage."""
    return spark.read.parquet(
        f"{work_dir}/{files.read_first_line(spark, _done_marker_path(work_dir, name))}"
    )


def count_stage_rows(
    spark: SparkSession, stages: Stages, work_dir: str
) -> dict[str, int]:
    """Return the output row count of each completed stage."""
    completed = (
        name
        for name, _ in stages
        if files.exists(spark, _done_marker_path(work_dir, name))
    )
    return {
        name: read_stage_result(spark, work_dir, name).count() for name in completed
    }


def _done_marker_path(work_dir: str, name: str) -> str:
    return f"{work_dir}/{name}.done"


def _run_signature(spark: SparkSession, stages: Stages, data_dir: str) -> str:
    table_paths = (
        files.qualify_path(spark, f"{data_dir}/{name}.parquet") for name in INPUT_TABLES
    )
    input_files = [
        sorted(files.iter_data_files(spark, path))
        for path in table_paths
        if files.exists(spark, path)
    ]
    return hashlib.sha256(
        json.dumps([list(dict(stages)), input_files]).encode()
    ).hexdigest()


def _claim_work_dir(spark: SparkSession, work_dir: str, signature: str) -> None:
    signature_path = f"{work_dir}/_signature.txt"
    if not files.exists(spark, signature_path):
        files.create_file(spark, signature_path, signature)
    if files.read_first_line(spark, signature_path) != signature:
        raise ValueError(f"{work_dir} holds the results of other stages or inputs")
