"""Named collections of DataFrames.

Every layer is a mapping from table name to DataFrame, so jobs use the same interface for
persisted tables and tables derived on demand.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A thread-safe mapping that builds each table once, on first access."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
        return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def memoize_tables(tables: Tables, names: Iterable[str]) -> Tables:
    """Memoize lookups of persisted tables so each table's files are listed only once."""
    return LazyTables(names, tables.__getitem__)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; `fill_missing` fills missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with a DDL schema, embedding the rows as literals in the plan."""
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(f"array<struct<{schema}>>"))
    )


def row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return `table_name`, `column_count` and `row_count` for each table in a single job."""
    dfs = dict(tables)
    metadata_df = from_rows(
        spark,
        [(name, len(df.columns), 0) for name, df in dfs.items()],
        "table_name string, column_count int, rows int",
    )
    row_marker_dfs = [
        df.select(F.lit(name), F.lit(0), F.lit(1)) for name, df in dfs.items()
    ]
    return (
        reduce(lambda left, right: left.union(right), row_marker_dfs, metadata_df)
        .groupBy("table_name")
        .agg(
            F.max("column_count").alias("column_count"),
            F.sum("rows").alias("row_count"),
        )
    )
