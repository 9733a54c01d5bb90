"""Incremental upserts of incoming batches into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.text import case_when
from foliospark.operators.numbering import number_by_id
from foliospark.sources.feeds import FEEDS
from foliospark.sources.folders import Folder
from foliospark.sources.keyed import NEW_KEY_COLUMN, KeyedTable
from foliospark.sources.lake import EVENT_FEEDS
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import union_all
from foliospark.warehouse import dimensions
from foliospark.warehouse.silver import (
    get_latest_versions_for_write,
    normalize_and_filter_valid,
    version_window,
)


class SilverTable:
    """A feed's silver table, updated incrementally from batches.

    Stores the latest version of every key, even if invalid, so a cancelled trade stays cancelled
    when an older version arrives late. Version precedence matches the full refresh, so merges are
    idempotent and batches may arrive in any order.
    """

    def __init__(self, folder: Folder, feed: str):
        self.feed = feed
        self.versions = KeyedTable(
            folder, FEEDS[feed].keys, compact=feed in EVENT_FEEDS
        )

    def merge(self, batch_df: DataFrame, version: int | None = None) -> int:
        """Upsert rows that are new or supersede stored rows, and return the commit version."""
        table = self.versions
        version = table.next_version() if version is None else version
        if table.has_version(version):
            return version
        incoming_df = get_latest_versions_for_write(batch_df, self.feed)
        if table.last_version() is None:
            upserts_df = incoming_df.withColumn(
                "_replaced", F.lit(None).cast(incoming_df.schema)
            )
        else:
            upserts_df = self._winners(incoming_df, table.history(batch_df))
        table.commit(
            upserts_df.withColumn(NEW_KEY_COLUMN, F.isnull("_replaced")), version
        )
        return version

    def _winners(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        candidates_df = incoming_df.withColumn("_delivered", F.lit(True)).unionByName(
            existing_df.withColumn("_delivered", F.lit(False))
        )
        # An existing row outranks an incoming duplicate. An upsert replaces the second-ranked row.
        window_spec = version_window(self.feed, candidates_df.columns)
        ranked_df = candidates_df.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS _place",
            f"lead(struct({', '.join(incoming_df.columns)})) OVER ({window_spec}) AS _replaced",
        )
        return ranked_df.filter("_delivered AND _place = 1").drop(
            "_delivered", "_place"
        )

    def read(self) -> DataFrame:
        """Return the current valid, normalized rows."""
        return normalize_and_filter_valid(self.versions.read(), self.feed)

    def added(self, version: int) -> DataFrame:
        """Return the valid, normalized rows upserted in `version`."""
        return normalize_and_filter_valid(self.versions.changes(version), self.feed)

    def withdrawn(self, version: int) -> DataFrame:
        """Return the valid, normalized rows that `version` replaced or cancelled."""
        replaced_df = self.versions.changes(version).filter("_replaced IS NOT NULL")
        return normalize_and_filter_valid(replaced_df.select("_replaced.*"), self.feed)


class ClientDimension:
    """An incrementally merged client dimension whose surrogate keys are never changed or reused.

    A client whose latest version is invalid is soft-deleted (old values kept, `is_current` false),
    because facts may reference the key. New clients get the next keys in ascending id order.
    """

    def __init__(self, folder: Folder):
        self._investors = SilverTable(folder / "investors", "investors")
        self._table = KeyedTable(folder / "dim_client", ["client_id"])
        self._last_key = KeyedTable(folder / "last_key", ["row"], by_range=False)

    def merge(self, batch_df: DataFrame) -> int:
        """Merge a batch of investor rows and return the commit version.

        Pending investor changes from an interrupted merge are applied first.
        """
        self._catch_up()
        version = self._investors.merge(batch_df)
        self._catch_up()
        return version

    def read(self) -> DataFrame:
        return self._table.read()

    def read_with_change(self, version: int) -> DataFrame:
        """Return all clients with their change type in `version`.

        `change` is "inserted", "updated", "retired" or "unchanged".
        """
        changes_df = self._table.changes(version).selectExpr(
            "client_id", "_change AS change"
        )
        return (
            self.read()
            .join(changes_df, "client_id", "left")
            .fillna({"change": "unchanged"})
        )

    def _catch_up(self) -> None:
        for version in range(
            self._table.next_version(), self._investors.versions.next_version()
        ):
            self._table.commit(self._changed_members(version), version)

    def _last_key_before(self, version: int) -> int:
        """Update and return the surrogate key high-water mark, avoiding a full table scan."""
        key_sources = [self._table.changes(version - 1)]
        if version > 1:
            key_sources.append(self._last_key.read())
        keys_df = union_all(df.select("client_key") for df in key_sources)
        max_key_df = keys_df.selectExpr(
            "0 AS row", "coalesce(max(client_key), 0) AS client_key"
        )
        return self._last_key.commit(max_key_df, version).first().client_key

    def _changed_members(self, version: int) -> DataFrame:
        valid_df = dimensions.clients(self._investors.added(version))
        members_df = valid_df.withColumn("is_current", F.lit(True))
        if version == 0:
            return self._inserted(members_df, last_key=0)

        changes_df = self._investors.versions.changes(version)
        attributes = F.struct(*members_df.columns)
        existing_df = self._table.read_keys(changes_df).select(
            "client_id", "client_key", attributes.alias("old")
        )
        comparison_df = materialize(
            existing_df.join(
                members_df.select("client_id", attributes.alias("new")),
                "client_id",
                "full",
            )
        )
        merged_record = F.coalesce(
            "new", F.col("old").withField("is_current", F.lit(False))
        )
        change_type = case_when([(F.isnull("new"), "retired")], default="updated")
        updates_df = (
            comparison_df.filter(F.col("old") != merged_record)
            .select(
                "client_key", merged_record.alias("final"), change_type.alias("_change")
            )
            .select("client_key", "final.*", "_change")
        )
        inserts_df = comparison_df.filter(F.isnull("old")).select("new.*")
        return updates_df.unionByName(
            self._inserted(inserts_df, self._last_key_before(version))
        )

    @staticmethod
    def _inserted(members_df: DataFrame, last_key: int) -> DataFrame:
        return number_by_id(members_df, "client_id", "client_key").withColumns(
            {"client_key": F.col("client_key") + last_key, "_change": F.lit("inserted")}
        )
