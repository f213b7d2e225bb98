"""Registry of the sixteen warehouse tables, loaded lazily by name."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from basketry.models.catalog import TABLES
from basketry.models.marts import MART_MODELS
from basketry.models.staging import STAGING_MODELS, TableReader
from basketry.sources.dataset import Dataset
from basketry.sources.warehouse import Warehouse


class NamedTables(Mapping[str, DataFrame]):
    """Lazy mapping of table names to DataFrames.

    Raw tables and `stored_marts` are loaded with `read`. Staging views and other marts are derived from them.
    """

    def __init__(self, read: TableReader, stored_marts: set[str]):
        self.read, self.stored_marts = read, stored_marts
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def as_stored(cls, warehouse: Warehouse) -> "NamedTables":
        """Return the tables of a built warehouse. Accessing a missing mart raises an error."""
        return cls(warehouse.read, set(MART_MODELS))

    @classmethod
    def of(cls, dataset: Dataset) -> "NamedTables":
        """Return the tables of a data directory or warehouse. Missing marts are derived from its raw tables."""
        warehouse = Warehouse(dataset.spark, dataset.folder)
        return cls(
            dataset.read,
            {name for name in MART_MODELS if warehouse.table(name).exists()},
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if TABLES[name].layer == "raw" or name in self.stored_marts:
                self._opened[name] = self.read(name)
            else:
                self._opened[name] = (STAGING_MODELS | MART_MODELS)[name](
                    self.__getitem__
                )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def register_sql_views(warehouse: Warehouse) -> None:
    """Register all sixteen tables as temp views in the warehouse's session, without building or copying data.

    The views reflect the currently published snapshot. Call this again to pick up a later build.
    """
    for name, df in NamedTables.as_stored(warehouse).items():
        df.createOrReplaceTempView(name)
