"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
)

from basketry.llm.rows import (
    filter_kept_documents,
    assign_row_numbers,
    row_key,
    salted_join,
    shuffle_partitions,
    materialize_result,
)
from basketry.sources import files
from basketry.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# Matches every run of ASCII whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Without this setting, Spark re-sorts a bucket even if it consists of a single sorted file.
BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of a text with whitespace runs collapsed to one space. Null is treated as empty."""
    return unhex(
        sha2(
            regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " "),
            256,
        )
    )


class DigestIndex:
    """Maps the digest of every ingested text to its canonical document id, bucketed and sorted by digest.

    Each batch is sort-merge joined against the buckets, so only the batch's digests are shuffled. The index
    supports one writer at a time. The bucket count is fixed at creation and defaults to the number of shuffle
    partitions. Without a folder, the index is stored in scratch space and lasts only as long as the application.

    Single-file buckets stream into the join without sorting. Each batch adds a file to a bucket, after which
    tasks must sort that bucket first, until the index is rewritten with `compacted`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or create_scratch_folder(spark, "digests")
        )
        bucket_count_path = f"{self.folder}/buckets.txt"
        if not files.exists(spark, bucket_count_path):
            files.make_folder(spark, f"{self.folder}/digests")
            files.create_file(
                spark, bucket_count_path, str(buckets or shuffle_partitions(spark))
            )
        self.buckets = int(files.read_first_line(spark, bucket_count_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {self.folder} has {self.buckets} buckets, not {buckets}"
            )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table, since Spark reads bucketing metadata from the catalog."""
        table_name = f"digest_index_{uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :folder""",
            args={"folder": f"{self.folder}/digests"},
        )
        previous_conf = self.spark.conf.get(BUCKET_ORDERING_CONF)
        self.spark.conf.set(BUCKET_ORDERING_CONF, True)
        try:
            yield table_name
        finally:
            self.spark.conf.set(BUCKET_ORDERING_CONF, previous_conf)
            self.spark.sql(f"DROP TABLE {table_name}")

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy of the index with one sorted file per bucket. Pass `buckets` to resize a growing index.

        The target folder must not already contain digests. This index is not modified.
        """
        if files.list_names(self.spark, f"{folder}/digests"):
            raise FileExistsError(f"{folder} already holds digests")
        new_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        with self.as_table() as source, new_index.as_table() as target:
            new_index._append(self.spark.table(source), target)
        return new_index

    def _append(self, entries: DataFrame, table: str) -> None:
        entries.repartition(self.buckets, "digest").write.insertInto(table)

    def unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    def admit(self, docs: DataFrame) -> DataFrame:
        """Append the digests of a batch's new texts to the index, and return a deduplication result for each row.

        The columns are `doc_id`, `keep_id`, `group_size` (rows in this batch with the same text), `kept`,
        `text_sha256` and `row_key`. An indexed text retains its canonical id, and a new text gets the smallest id
        in its group. The operation is idempotent: retrying a batch, e.g. after a crash, returns the same results
        and adds no duplicate entries.

        Null text is treated as empty. A null id is canonical only if no other id has the same text. Duplicate rows
        are each counted and get the same result. Other columns are ignored, and an empty batch returns no rows.
        """
        return materialize_result(self.spark, lambda: self._verdicts(docs))

    def _enter(self, groups: DataFrame) -> DataFrame:
        """Append the groups with new digests and return all groups, using the index's `keep_id` for existing digests.

        The append runs last because a bucket that has gained a file must be sorted on the next read.
        """
        groups, batch_metrics = materialize_with_metrics(groups, n=count("*"))
        with self.as_table() as table:
            new_groups, new_metrics = materialize_with_metrics(
                self.unseen(groups, table), n=count("*")
            )
            resolved_groups = new_groups
            if new_metrics["n"] < batch_metrics["n"]:
                existing_groups = groups.drop("keep_id").join(
                    self.spark.table(table).hint("merge"), "digest"
                )
                resolved_groups = new_groups.unionByName(materialize(existing_groups))
            self._append(new_groups.select("digest", "keep_id"), table)
        return resolved_groups

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        doc_id = col("row_key.doc_id")
        digests, _ = assign_row_numbers(
            docs.select(
                row_key().alias("row_key"), text_digest(col("text")).alias("digest")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min(doc_id).alias("keep_id"), count("*").alias("group_size")
        )
        return salted_join(digests, self._enter(groups), "digest").select(
            doc_id,
            "keep_id",
            "group_size",
            doc_id.eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the documents that `DigestIndex.admit` keeps, with all their columns. Duplicate rows are kept once."""
    return filter_kept_documents(
        docs, (index or DigestIndex(docs.sparkSession)).admit(docs)
    )
