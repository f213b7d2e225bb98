"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before its replacement is complete, and an interrupted append leaves
partial output behind. Here each write goes to a new folder under `<table>/parts` and is committed by a
one-line manifest under `<table>/versions` that lists the table's parts. Files are never modified in
place or deleted. Each table supports a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from basketry.sources import files
from basketry.sources.scratch import PARQUET_OPTIONS, create_scratch_folder

# Above this part count, the newest parts are compacted, together with any older parts that are not much larger.
MAX_PARTS = 16
COMPACTION_SIZE_RATIO = 2

# Combines rows during compaction. Must preserve the table's logical contents.
CombineFn = Callable[[DataFrame], DataFrame]


def file_name() -> Column:
    """Return the source file name of each row read directly from a table. Spark generates unique file names."""
    return col("_metadata.file_name")


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 means the table does not exist yet.

    `maxima` holds the maximum value of each column for which the writer supplied one.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    rewritten_files: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_batch: int | None = None
    maxima: dict[str, int] = field(default_factory=dict)

    def has_batch(self, batch: int) -> bool:
        return self.last_batch is not None and batch <= self.last_batch


@dataclass(frozen=True)
class PendingWrite:
    """A part that is written but not yet committed, and the table version it is based on."""

    part: str
    schema: StructType
    base: Version


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    folder: str

    def version(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so an exponential search finds it quickly."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        latest = bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        return (
            Version(
                **json.loads(
                    files.read_first_line(self.spark, self._version_file(latest))
                )
            )
            if latest
            else Version()
        )

    def exists(self) -> bool:
        return files.exists(self.spark, self._version_file(1))

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch ID, such as a delivery or micro-batch number, is already committed."""
        return self.version().has_batch(batch)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes do not affect the result."""
        version = version or self.version()
        if not version.number:
            raise MissingTableError(f"no table at {self.folder}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        df = reader.parquet(*map(self._part_folder, version.parts))
        return (
            df.filter(~file_name().isin(version.rewritten_files))
            if version.rewritten_files
            else df
        )

    def draft(self, df: DataFrame) -> PendingWrite:
        """Write the DataFrame as an uncommitted part that is not visible to readers."""
        pending = PendingWrite(uuid4().hex, df.schema, self.version())
        df.write.options(**PARQUET_OPTIONS).parquet(self._part_folder(pending.part))
        return pending

    def read_draft(self, pending: PendingWrite) -> DataFrame:
        return self.spark.read.schema(pending.schema).parquet(
            self._part_folder(pending.part)
        )

    def publish(
        self,
        pending: PendingWrite,
        *,
        append: bool = False,
        rewrites: Sequence[str] = (),
        batch: int | None = None,
        maxima: dict[str, int] | None = None,
        fold: CombineFn | None = None,
    ) -> None:
        """Commit a pending write as an overwrite or an append. Fails if another write was committed first.

        An append can replace existing files, listed in `rewrites`. If the table then has too many parts, the
        small ones are compacted, so each row is rewritten only a logarithmic number of times.
        """
        base = pending.base
        retained = base if append else Version()
        version = Version(
            number=base.number + 1,
            parts=[*retained.parts, pending.part],
            rewritten_files=[*retained.rewritten_files, *rewrites],
            schema=retained.schema or pending.schema.jsonValue(),
            last_batch=base.last_batch if batch is None else batch,
            maxima=maxima or {},
        )
        if rewrites:
            version = self._without_spent_parts(version)
        self._record(version)
        if len(version.parts) > MAX_PARTS:
            sizes = [
                files.size(self.spark, self._part_folder(part))
                for part in version.parts
            ]
            candidates = (
                i
                for i in range(len(sizes) - 2)
                if sizes[i] <= COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
            )
            self.compact(fold, keep=next(candidates, len(sizes) - 2))

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Create the table or overwrite its data and schema, and return the new snapshot."""
        self.publish(self.draft(df), batch=batch)
        return self.read()

    def append(
        self, df: DataFrame, batch: int | None = None, fold: CombineFn | None = None
    ) -> None:
        """Append rows. The write is idempotent when a batch ID is given.

        A replayed batch is still evaluated, because a stateful stream only commits its state on evaluation.
        """
        pending = self.draft(df)
        if batch is None or not pending.base.has_batch(batch):
            self.publish(pending, append=True, batch=batch, fold=fold)

    def compact(self, fold: CombineFn | None = None, keep: int = 0) -> None:
        """Compact all parts except the first `keep` into a single part."""
        version = self.version()
        retained_parts = version.parts[:keep]
        parts_to_compact = version.parts[keep:]
        df = self.read(replace(version, parts=parts_to_compact))
        parts = [*retained_parts, self.draft(fold(df) if fold else df).part]
        rewritten = [
            path.rpartition("/")[2]
            for path in self._rewritten_in(replace(version, parts=retained_parts))
        ]
        self._record(
            replace(
                version,
                number=version.number + 1,
                parts=parts,
                rewritten_files=rewritten,
            )
        )

    def reclaimable(self) -> list[str]:
        """Return the paths of superseded data and uncommitted writes, for cleanup by a retention policy."""
        version = self.version()
        unreferenced = sorted(
            set(files.list_names(self.spark, f"{self.folder}/parts")).difference(
                version.parts
            )
        )
        return [*map(self._part_folder, unreferenced), *self._rewritten_in(version)]

    def _without_spent_parts(self, version: Version) -> Version:
        """Drop older parts whose files have all been rewritten, so readers need not list or filter out those files."""
        *older_parts, latest_part = version.parts
        parts = []
        rewritten = set(version.rewritten_files)
        for part in older_parts:
            names = files.list_names(self.spark, self._part_folder(part))
            if rewritten.issuperset(names):
                rewritten.difference_update(names)
            else:
                parts.append(part)
        return replace(
            version, parts=[*parts, latest_part], rewritten_files=sorted(rewritten)
        )

    def _rewritten_in(self, version: Version) -> list[str]:
        rewritten = set(version.rewritten_files)
        folders = map(self._part_folder, version.parts if rewritten else [])
        return [
            f"{path}/{name}"
            for path in folders
            for name in files.list_names(self.spark, path)
            if name in rewritten
        ]

    def _record(self, version: Version) -> None:
        files.create_file(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )

    def _part_folder(self, part: str) -> str:
        return f"{self.folder}/parts/{part}"

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"


class Warehouse:
    """A folder of named tables. If no folder is given, an empty warehouse is created in scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else create_scratch_folder(spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def inbox(self, name: str) -> str:
        """Return the input folder for a stream. It must be retained as long as the stream's checkpoint."""
        return f"{self.folder}/inboxes/{name}"

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table, and return the new snapshot."""
        return self.table(name).replace(df)

    def reclaimable(self) -> list[str]:
        """Return all paths that no table currently references. They are safe to delete while no job is running."""
        return [
            path
            for name in files.list_names(self.spark, self.folder)
            for path in self.table(name).reclaimable()
        ]
