"""Streaming sources: append-only Parquet tables and replay of historical deliveries."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.sources import files
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import SCHEMAS
from basketry.streaming.jobs import StreamJob

FILES_PER_BATCH = 10_000


def table_stream(
    dataset: Dataset, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema, limiting the files per micro-batch."""
    if not files.exists(dataset.spark, dataset.parquet_path(name)):
        raise FileNotFoundError(
            f"a stream follows Parquet files, but there is no {dataset.parquet_path(name)}"
        )
    # A file stream source requires a folder or a glob. The braces make the path a glob, so a single file works too.
    pattern = dataset.parquet_path(f"{{{name}}}")
    reader = dataset.spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(pattern)


class DeliveryReplay:
    """Replays historical deliveries through a streaming job one at a time, in arrival order.

    This backfills a new job while advancing its watermark as a live run would. The inbox must be retained as
    long as the job's checkpoint. Deliveries already in the inbox are skipped.
    """

    def __init__(self, dataset: Dataset, inbox_dir: str):
        self.dataset = dataset
        self.inbox = Dataset(dataset.spark, inbox_dir)
        self._moves = defaultdict(list)

    def stream(self, name: str) -> DataFrame:
        """Stage a table's new deliveries and return a stream that receives them once `feed` is called."""
        spark = self.dataset.spark
        inbox_path = self.inbox.parquet_path(name)
        files.make_folder(spark, inbox_path)
        inbox_entries = files.list_names(spark, inbox_path)
        replayed_nos = [
            int(folder.removeprefix("no="))
            for folder in inbox_entries
            if folder.startswith("no=")
        ]
        pending_df = self.dataset.read(name).filter(
            ~col("delivery_no").isin(replayed_nos)
        )
        staging_dir = files.create_app_temp_folder(spark, self.inbox.folder, "queue")
        pending_df.withColumn("no", col("delivery_no")).write.mode(
            "append"
        ).partitionBy("no").parquet(staging_dir)
        partitions = files.list_names(spark, staging_dir)
        for folder in partitions:
            self._moves[int(folder.removeprefix("no="))].append(
                (f"{staging_dir}/{folder}", f"{inbox_path}/{folder}")
            )
        if not partitions and not inbox_entries:
            # Write one empty file so the job still runs a micro-batch and creates its tables.
            pending_df.write.mode("append").parquet(inbox_path)
        return table_stream(self.inbox, name)

    def feed(self, job: StreamJob) -> DataFrame:
        """Run the job and return its result, releasing each delivery only after the previous one is committed."""
        query = job.start(processingTime="0 seconds")
        try:
            for delivery_no in sorted(self._moves):
                for staged_path, inbox_path in self._moves.pop(delivery_no):
                    files.move(self.dataset.spark, staged_path, inbox_path)
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        return job.read()
