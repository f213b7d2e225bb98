"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    explode,
    explode_outer,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REPEATS_PER_ROW = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different columns by name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames and append a column with the name of each row's source DataFrame."""
    return union_all(
        df.withColumn(source_column, lit(source)) for source, df in dfs.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local report rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single job."""
    if not tables:
        return {}
    indexed_df = union_all(
        df.select(lit(index).alias("number"))
        for index, df in enumerate(tables.values())
    )
    counts = dict(indexed_df.groupBy("number").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(tables)}


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times and drop that column. Large counts are split across tasks."""
    n_copies = col(count_column)
    chunk_start = col("_first")
    chunk_starts = sequence(lit(1), n_copies, lit(REPEATS_PER_ROW))
    chunks_df = df.where(n_copies > 0).withColumn("_first", explode(chunk_starts))
    copy_indices = sequence(
        chunk_start, least(n_copies, chunk_start + REPEATS_PER_ROW - 1)
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("_first", explode(copy_indices)).drop(
        count_column, "_first"
    )


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column evaluated once per row. A plain `withColumn` is re-evaluated in each filter that uses it."""
    return rows.withColumn(name, explode_outer(array(value)))


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group, with their row number in `place`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_k_df = rows.withColumn("place", row_number).where(col("place") <= k)
    return top_k_df.withColumn("place", col("place").cast("bigint"))


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted by the `precedence` columns descending, nulls last."""
    return top_k_per_group(
        rows, keys, [desc_nulls_last(name) for name in precedence], 1
    ).drop("place")
