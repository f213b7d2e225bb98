"""Helpers for keying rows, filtering them by keep/drop decisions, and spreading skewed groups across tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.operators.joins import KeyBloomFilter, broadcast_if_small
from basketry.sources.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)

MIN_SALTS = 256
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 512
ROWS_PER_CHUNK = 256


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless already configured. Spark's default is 64 MB."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_name = unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def row_key() -> Column:
    """Return a document row's key: a struct of its id and text hash. Keys with null ids still compare equal."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def assign_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a unique `row_no`, and their count. They are materialized so retries cannot renumber them."""
    numbered, metrics = materialize_with_metrics(
        df.withColumn("row_no", monotonically_increasing_id()), n=F.count("*")
    )
    return numbered, metrics["n"]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` to the shared scratch directory, and delete its materialized intermediates."""
    result_dir = create_scratch_folder(spark, "outcome")
    with scratch_scope(spark):
        result = compute()
        result.write.mode("append").parquet(result_dir)
    return spark.read.schema(result.schema).parquet(result_dir)


def salted_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join `df`, which must have `row_no`, to a lookup with one row per key, salting to handle skew.

    Each key's rows are spread over at least as many salts as there are shuffle partitions. Its lookup row is
    replicated only for the salts that occur, so an ordinary key costs one row and no list of hot keys is needed.
    """
    n_salts = max(MIN_SALTS, shuffle_partitions(df.sparkSession))
    salted = df.withColumn("salt", pmod(xxhash64("row_no"), lit(n_salts)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"]).drop("salt")


def split_skewed_groups(
    df: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    """Add `part`: 0 for groups of up to `limit` rows, while larger groups are hashed by `row_no` into parts of about that size."""
    part_counts = df.groupBy(*group_keys).agg(
        ceil(F.count("*") / limit).alias("n_parts")
    )
    skewed_groups, metrics = materialize_with_metrics(
        part_counts.where(col("n_parts") > 1), n=F.count("*")
    )
    part = coalesce(pmod(xxhash64("row_no"), "n_parts"), lit(0))
    return (
        df.join(
            broadcast_if_small(skewed_groups, metrics["n"]), list(group_keys), "left"
        )
        .withColumn("part", part)
        .drop("n_parts")
    )


def prefilter_documents(
    docs: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible `row_key` matches for the materialized `keys`, and those ruled out without a shuffle."""
    if not KeyBloomFilter.pays_off(n_keys):
        return docs, docs.where(lit(False))
    bloom_filter = KeyBloomFilter(keys.select("row_key.*"), "doc_id", "text_hash")
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key")).select(
        "row", "key.*"
    )
    return bloom_filter.narrow(keyed_docs).select("row.*"), bloom_filter.rule_out(
        keyed_docs
    ).select("row.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept in the (`row_key`, `kept`) decisions, deduplicated by id and text.

    Only the keys of dropped and duplicate rows take part in the join. If there are few, no text is shuffled. Up to
    tens of millions of keys, the shuffle is limited almost entirely to those rows.
    """
    key_col = unused_column_name(docs)
    per_key = decisions.groupBy("row_key").agg(
        bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_keys, metrics = materialize_with_metrics(
        per_key.where(~col("kept") | (col("n_rows") > 1)),
        n=F.count("*"),
        repeated=count_if("kept"),
    )
    candidate_docs, unaffected_docs = prefilter_documents(
        docs, flagged_keys, metrics["n"]
    )

    def join_candidates(keys_df: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(
            keys_df.select(col("row_key").alias(key_col)), metrics["n"]
        )
        return candidate_docs.join(join_keys, row_key() == col(key_col), how)

    kept_docs = join_candidates(flagged_keys, "left_anti").union(unaffected_docs)
    if not metrics["repeated"]:
        return kept_docs
    duplicate_docs = join_candidates(flagged_keys.where("kept"), "left_semi")
    return kept_docs.union(
        duplicate_docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through `transform`, emitting the output in batches of a few megabytes."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_CHUNK):
                yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_partition, schema)
