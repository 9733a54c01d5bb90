"""A merge-on-read Parquet table that supports upserts and deletes by key.

Plain Parquet doesn't support row updates, and rewriting a large table for every batch is wasteful.
Each commit is therefore written to its own versioned folder, and later folders override earlier
ones on read. A folder becomes visible only once its write completes, so an interrupted commit
leaves the table unchanged. Concurrent writers are not supported.

Commit cost is roughly proportional to the rows changed. Folders are range-partitioned and sorted by
the first key, so lookups scan only the relevant key ranges. A folder is compacted with later ones
only once their total size reaches its own, so each row is rewritten a logarithmic number of times.
"""

from collections.abc import Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    split_by_bloom_filter,
)
from foliospark.operators.ranking import first_per_group
from foliospark.operators.sizing import (
    fits_broadcast,
    get_input_bytes,
    estimate_task_count,
)
from foliospark.sources.folders import PARTITION_COLUMN, Folder
from foliospark.sources.lake import Layer
from foliospark.sources.tables import union_all

# Optional flags on a changed row: it is a tombstone, or its key is known not to be in the table.
DELETED_COLUMN = "_deleted"
NEW_KEY_COLUMN = "_new_key"

# Ranges of 2**RANGE_BITS IDs are assigned round-robin to NUM_PARTITIONS partitions.
RANGE_BITS = 20
NUM_PARTITIONS = 251

# Compaction runs only when the number of active folders exceeds this threshold.
FOLDER_COUNT_THRESHOLD = 8

# Approximate ratio of in-memory row size during grouping to on-disk size.
ROW_GROWTH = 20


class _Versions(NamedTuple):
    """The inclusive range of versions stored in one folder."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Versions":
        bounds = name.split("-")
        return cls(int(bounds[0]), int(bounds[-1]))

    @property
    def name(self) -> str:
        return "-".join(f"{version:010d}" for version in dict.fromkeys(self))


class KeyedTable:
    """A table that is unique on `keys` under null-safe equality. The first key must be an integer.

    Disable `by_range` for tables that are never read by key, to save one shuffle per commit.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        by_range: bool = True,
        compact: bool = False,
    ):
        self.keys = list(keys)
        self._by_range = by_range
        self._changes = Layer(folder / "changes", is_large=lambda name: compact)
        self._written: set[_Versions] = set()

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return next(
            (
                versions.last
                for versions in self._newest_first()
                if versions.name in self._changes
            ),
            None,
        )

    def next_version(self) -> int:
        last = self.last_version()
        return 0 if last is None else last + 1

    def has_version(self, version: int) -> bool:
        return version < self.next_version()

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, delete keys flagged by `DELETED_COLUMN`, and return the stored changes.

        Committing an existing `version` writes nothing, so batch retries are idempotent.
        Other underscore-prefixed columns are commit metadata and are excluded when reading
        the table.
        """
        version = self.next_version() if version is None else version
        if not self.has_version(version):
            missing_flags = [
                flag
                for flag in (DELETED_COLUMN, NEW_KEY_COLUMN)
                if flag not in df.columns
            ]
            flagged = df.withColumns(dict.fromkeys(missing_flags, F.lit(False)))
            self._write(_Versions(version, version), flagged)
            self._merge_folders()
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Return one commit's rows. Only the latest commit is guaranteed to remain available."""
        return self._changes[_Versions(version, version).name]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table.

        The base (oldest) folder, usually by far the largest, is only anti-joined against changed
        keys that may exist in it. If it is large, a Bloom filter limits the shuffle to rows that
        may have been replaced.
        """
        base, *deltas = self._open(self._current())
        if not deltas:
            return _drop_tombstones(base)
        changes = union_all(deltas)
        latest = self._newest(changes) if len(deltas) > 1 else changes
        updates = changes.filter(~F.col(NEW_KEY_COLUMN))
        result_dfs = [latest]
        if not fits_broadcast(base):
            unchanged, base = split_by_bloom_filter(base, updates, self.keys)
            result_dfs.append(unchanged)
        return _drop_tombstones(
            union_all([null_safe_anti_join(base, updates, self.keys), *result_dfs])
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching `keys_df` on the first key and any other keys it has."""
        return _drop_tombstones(self._newest(self._stored_for(keys_df)))

    def history(self, keys_df: DataFrame) -> DataFrame:
        """Return current and some superseded rows for the keys, with no deduplication shuffle."""
        return _drop_tombstones(self._stored_for(keys_df))

    def beside_stored(self, df: DataFrame) -> DataFrame:
        """Union `df` with the current rows for its keys, keeping the columns of both.

        The result includes `PARTITION_COLUMN` and is partitioned to match the storage layout, so
        grouping by partition and key, then committing with that column, needs no further shuffle.
        """
        combined = df.withColumns(
            {"_folder": F.lit(None).cast("int"), DELETED_COLUMN: F.lit(False)}
        )
        if self.last_version() is not None:
            stored = self._near(df)
            if fits_broadcast(df):
                stored = null_safe_semi_join(
                    stored, F.broadcast(df.select(self.keys).distinct()), self.keys
                )
            combined = combined.unionByName(stored, allowMissingColumns=True)
        is_incoming = F.isnull("_folder")
        key_window = Window.partitionBy(PARTITION_COLUMN, *self.keys)
        is_current = (F.col("_folder") == F.max("_folder").over(key_window)) & ~F.col(
            DELETED_COLUMN
        )
        return (
            combined.withColumn(PARTITION_COLUMN, self._part())
            .repartitionByRange(
                estimate_task_count(combined, ROW_GROWTH), PARTITION_COLUMN, *self.keys
            )
            .withColumn(
                "_wanted",
                is_incoming | (is_current & F.bool_or(is_incoming).over(key_window)),
            )
            .filter("_wanted")
            .drop("_wanted", "_folder", DELETED_COLUMN, NEW_KEY_COLUMN)
        )

    def _stored_for(self, keys_df: DataFrame) -> DataFrame:
        join_keys = [key for key in self.keys if key in keys_df.columns]
        return null_safe_semi_join(
            self._near(keys_df), keys_df.select(join_keys).distinct(), join_keys
        )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions containing the keys, filtered to the min/max key in each."""
        first_key = self.keys[0]
        key_ranges = (
            keys_df.groupBy(self._part())
            .agg(F.min(first_key), F.max(first_key))
            .collect()
        )
        predicates = [
            (
                f"{first_key} IS NULL"
                if low is None
                else f"{first_key} >= {low} AND {first_key} <= {high}"
            )
            for _, low, high in key_ranges
        ]
        stored = union_all(
            self._open(self._current(), [partition for partition, *_ in key_ranges])
        )
        return stored.filter(" OR ".join(predicates) or "false")

    def _part(self) -> Column:
        return F.expr(
            f"coalesce(int(pmod(shiftright({self.keys[0]}, {RANGE_BITS}), {NUM_PARTITIONS})), -1)"
        )

    def _write(self, versions: _Versions, df: DataFrame) -> None:
        if self._by_range:
            if PARTITION_COLUMN not in df.columns:
                df = df.withColumn(PARTITION_COLUMN, self._part()).hint(
                    "rebalance", PARTITION_COLUMN
                )
            df = df.sortWithinPartitions(PARTITION_COLUMN, self.keys[0])
        self._changes.write(versions.name, df)
        self._written.add(versions)

    def _merge_folders(self) -> None:
        """Compact the newest folders and delete those made obsolete by an earlier compaction.

        Deferring deletion gives readers until the next compaction to finish. Only folders written
        by this instance are deleted.
        """
        current = self._current()
        if len(current) <= FOLDER_COUNT_THRESHOLD:
            return
        folder_dfs = self._open(current)
        sizes = [get_input_bytes(df) for df in folder_dfs]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )
        if start is None:
            return
        always_new = F.bool_and(NEW_KEY_COLUMN).over(Window.partitionBy(*self.keys))
        df = self._newest(
            union_all(folder_dfs[start:]).withColumn(NEW_KEY_COLUMN, always_new)
        )
        compacted = df if start else df.filter(~F.col(DELETED_COLUMN))
        self._write(
            _Versions(current[start].first, current[-1].last), compacted.drop("_folder")
        )
        for obsolete in self._written - {*current, *self._current()}:
            (self._changes.folder / obsolete.name).remove()
            self._written.remove(obsolete)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [F.desc("_folder")])

    def _newest_first(self) -> list[_Versions]:
        version_ranges = map(_Versions.named, self._changes.folder.subfolders())
        return sorted(
            version_ranges, key=lambda versions: (-versions.last, versions.first)
        )

    def _current(self) -> list[_Versions]:
        """Return the minimal set of committed folders covering all versions, oldest first."""
        active, min_covered = [], inf
        for versions in self._newest_first():
            if versions.last < min_covered and versions.name in self._changes:
                active.insert(0, versions)
                min_covered = versions.first
        if not active:
            raise FileNotFoundError(
                f"nothing has been stored in {self._changes.folder.uri}"
            )
        return active

    def _open(
        self,
        version_ranges: Sequence[_Versions],
        partitions: Collection[int] | None = None,
    ) -> list[DataFrame]:
        folder_dfs = [
            self._changes.read(versions.name, partitions) for versions in version_ranges
        ]
        columns = [name for name in folder_dfs[0].columns if not name.startswith("_")]
        return [
            df.selectExpr(
                *columns, DELETED_COLUMN, NEW_KEY_COLUMN, f"{index} AS _folder"
            )
            for index, df in enumerate(folder_dfs)
        ]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED_COLUMN)).drop(
        DELETED_COLUMN, NEW_KEY_COLUMN, "_folder"
    )
