"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from basketry.session import is_local_mode
from basketry.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Hash keys account for most of a mart's size. Zstandard compresses these hex strings by half, while Snappy does not
# compress them at all. The Parquet v2 writer also delta-encodes increasing IDs.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    return files.create_app_temp_folder(spark, get_shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running jobs do not accumulate scratch files."""
    with files.temporary_folder(spark, get_shared_folder(spark), "scope") as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in a scratch folder and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    scope_folder = _SCOPE_FOLDER.get()
    folder = (
        f"{scope_folder}/{uuid4().hex}"
        if scope_folder
        else create_scratch_folder(spark, "rows")
    )
    rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect the named aggregate metrics in the same Spark job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it has fewer files than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
