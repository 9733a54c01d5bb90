"""Data lake storage: one folder per layer, containing one Parquet folder per table."""

from collections.abc import Callable, Collection, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliospark.session import parallel_map
from foliospark.sources.folders import Folder
from foliospark.sources.scratch import create_scratch_folder
from foliospark.sources.tables import Tables, row_counts, union_all

LAYERS = ("raw", "bronze", "silver", "warehouse", "mart")

EVENT_FEEDS = (
    "purchases",
    "sip_installments",
    "redemptions",
    "brokerage",
    "trail_commissions",
)


class Layer(Tables):
    """The fully written tables in a folder. Partially written tables are treated as missing."""

    def __init__(
        self, folder: Folder, is_large: Callable[[str], bool] = lambda name: False
    ):
        """`is_large` takes a table name and returns whether to use the compact write options."""
        self.folder = folder
        self._is_large = is_large
        self._schemas: dict[str, StructType] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions if it is partitioned."""
        if name not in self:
            raise KeyError(f"no table {name} is stored in {self.folder.uri}")
        table = (self.folder / name).read(self._schemas.get(name), partitions)
        self._schemas[name] = table.schema
        return table

    def __contains__(self, name: object) -> bool:
        return (self.folder / str(name)).is_complete()

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.folder.subfolders() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        stored = (self.folder / name).write(df, self._is_large(name))
        self._schemas[name] = stored.schema
        return stored

    def write_all(self, tables: Tables, names: Iterable[str] | None = None) -> "Layer":
        """Overwrite all the given tables concurrently, or only those in `names`."""
        table_names = tables if names is None else names
        parallel_map(
            self.folder.spark, lambda name: self.write(name, tables[name]), table_names
        )
        return self

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return `table_name`, `column_count` and `row_count` per table, reading no column data."""
        tables = self if names is None else {name: self[name] for name in names}
        return row_counts(self.folder.spark, tables)


class Lake:
    """The five data lake layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.layers = {
            name: Layer(self.root / name, _is_event_table) for name in LAYERS
        }
        self.raw, self.bronze, self.silver, self.warehouse, self.mart = (
            self.layers.values()
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root` or, if unset, a temporary lake deleted on application exit."""
        return cls(spark, root or create_scratch_folder(spark).uri)

    def ensure_layers(self) -> None:
        for layer in self.layers.values():
            layer.folder.create()

    def list_layers(self) -> list[str]:
        return [name for name in LAYERS if self.root.has(name)]

    def row_counts(self) -> DataFrame:
        """Return `layer`, `table_name` and `row_count` for every stored table."""
        return union_all(
            layer.row_counts().select(
                F.lit(name).alias("layer"), "table_name", "row_count"
            )
            for name, layer in self.layers.items()
        )


def _is_event_table(table: str) -> bool:
    return table in EVENT_FEEDS or table.startswith("fact_")
