"""Read a job's input tables by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import files
from basketry.sources.schemas import RAW_TABLES, SCHEMAS
from basketry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Input tables stored as `<name>.parquet` in a directory, or ingested into a warehouse."""

    spark: SparkSession
    folder: str

    def parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        path = self.parquet_path(name)
        if files.exists(self.spark, path):
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return Warehouse(self.spark, self.folder).read(name)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {table.name: self.read(table.name) for table in RAW_TABLES}
