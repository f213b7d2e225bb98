"""Save and load a model's named numpy arrays as a Parquet folder on any storage that Spark supports."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from basketry.operators.frames import create_local_dataframe

ARRAY_SCHEMA = "name string, npy binary"


def save_arrays(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    """Write one row per array to a new folder. Fails if the folder already exists."""

    def serialize(values: ArrayLike) -> bytes:
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize(values)) for name, values in arrays.items()]
    create_local_dataframe(spark, rows, ARRAY_SCHEMA).coalesce(1).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays saved in a folder. Pickle is disabled, so loading cannot execute stored code."""
    rows = spark.read.schema(ARRAY_SCHEMA).parquet(folder).collect()
    return {name: np.load(io.BytesIO(npy), allow_pickle=False) for name, npy in rows}
