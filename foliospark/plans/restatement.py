"""Incremental restatement of daily holdings for late-arriving and corrected data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import sum_or_zero
from foliospark.functions.text import case_when
from foliospark.operators.joins import lookup_join
from foliospark.plans.merges import SilverTable
from foliospark.plans.positions import (
    POSITION_MEASURES,
    trades_to_deltas,
    apply_position_deltas,
    positions_to_deltas,
    netted,
    apply_sign,
    thinned,
)
from foliospark.session import parallel_map, run_concurrently
from foliospark.sources.folders import Folder
from foliospark.sources.keyed import DELETED_COLUMN, NEW_KEY_COLUMN, KeyedTable
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables, union_all
from foliospark.warehouse.holdings import (
    DAILY_VALUE_COLUMNS,
    HOLDING_KEYS,
    TRADE_FEEDS,
    daily_holdings,
)

HOLDINGS_FEEDS = (*TRADE_FEEDS, "sip_registrations", "folios", "nav_history")

SIP_KEYS = ["sip_id"]
ACCOUNT_KEYS = ["folio_id", "scheme_id"]
PRICE_KEYS = ["scheme_id", "nav_date"]
DAILY_HOLDING_KEYS = [*HOLDING_KEYS, "nav_date"]

# A batch's cumulative changes up to each day; all are null before its first change.
CHANGE_COLUMNS = {"changes": "1"} | {
    f"{name}_change": name for name in POSITION_MEASURES
}


class HoldingsTable:
    """Incrementally maintained daily holdings, where each batch writes only the changed rows.

    Trades roll up from SIP plan to folio to client, with a positions table at each level. A batch
    applies only its own trades, and an ownership change transfers the stored position of the plan
    or folio, so other trades are never reread. New NAV dates are valued from the closing
    positions. A merge never reads the large daily table.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._feeds = {
            feed: SilverTable(folder / feed, feed) for feed in HOLDINGS_FEEDS
        }
        self._by_plan = KeyedTable(folder / "plan_positions", SIP_KEYS, compact=True)
        self._by_folio = KeyedTable(
            folder / "folio_positions", ACCOUNT_KEYS, compact=True
        )
        self.positions = KeyedTable(
            folder / "client_positions", HOLDING_KEYS, compact=True
        )
        self._table = KeyedTable(
            folder / "daily", DAILY_HOLDING_KEYS, by_range=False, compact=True
        )

    def merge(self, batch: Tables) -> int:
        """Merge a batch of the `HOLDINGS_FEEDS` and return the commit version.

        Any interrupted merge is completed first. Replayed rows have no effect.
        """
        version = self._table.next_version()
        if any(feed.versions.has_version(version) for feed in self._feeds.values()):
            self._apply(batch, version)
            version += 1
        self._apply(batch, version)
        return version

    def read(self) -> DataFrame:
        return self._table.read()

    def changes(self, version: int) -> DataFrame:
        """Return rows changed in `version`; `_change` is "inserted", "deleted" or "restated"."""
        return self._table.changes(version)

    def daily_summary(self, version: int) -> DataFrame:
        """Return current totals and counts of rows changed in `version`, per scheme and day."""
        current_df = self.read().select(*PRICE_KEYS, "units_held", "market_value")
        changes_df = self.changes(version).select(*PRICE_KEYS, "_change")
        return (
            union_all([current_df, changes_df], fill_missing=True)
            .groupBy(PRICE_KEYS)
            .agg(
                F.count_if(F.col("units_held") > 0).alias("holders"),
                sum_or_zero("units_held").alias("units_held"),
                sum_or_zero("market_value").alias("market_value"),
                *[
                    F.count_if(F.col("_change") == change_type).alias(
                        f"{change_type}_rows"
                    )
                    for change_type in ("inserted", "deleted", "restated")
                ],
            )
        )

    def _apply(self, batch: Tables, version: int) -> None:
        feeds = self._feeds
        parallel_map(
            self._spark, lambda feed: feeds[feed].merge(batch[feed], version), feeds
        )
        deltas_df, prices_df = run_concurrently(
            self._spark,
            lambda: self._book_trades(version),
            lambda: materialize(feeds["nav_history"].read().select(*PRICE_KEYS, "nav")),
        )
        if version == 0:
            changes_df = daily_holdings(
                _deltas_to_trades(deltas_df), prices_df
            ).withColumn("_change", F.lit("inserted"))
        else:
            price_changes_df = self._changed_quotes(version)
            traded_df = self._traded_rows(
                deltas_df, price_changes_df, prices_df, version
            )
            changes_df = traded_df.unionByName(
                self._repriced_rows(deltas_df, price_changes_df)
            )
        change_flags = {
            NEW_KEY_COLUMN: F.col("_change") == "inserted",
            DELETED_COLUMN: F.col("_change") == "deleted",
        }
        self._table.commit(changes_df.withColumns(change_flags), version)

    def _book_trades(self, version: int) -> DataFrame:
        """Update plan, folio and client positions, and return the client-level deltas."""

        def get_trade_deltas(feed: str, keys: Sequence[str]) -> DataFrame:
            _, date_column, units_expr, cost_expr = TRADE_FEEDS[feed]
            select_exprs = [
                f"{date_column} AS event_date",
                f"{units_expr} AS units_delta",
                f"{cost_expr} AS cost_delta",
            ]
            trades_df = self._signed_rows(feed, version, *keys, *select_exprs)
            return trades_to_deltas(trades_df, keys, F.col("sign"))

        def commit_deltas(table: KeyedTable, *delta_dfs: DataFrame) -> DataFrame:
            valid_df = union_all(delta_dfs).dropna(subset=table.keys)
            # The initial load has no retractions, so its deltas cannot cancel out.
            deltas_df = materialize(
                (netted if version else thinned)(valid_df, table.keys), compact=True
            )
            apply_position_deltas(table, deltas_df, version)
            return deltas_df

        def propagate_deltas(
            table: KeyedTable, deltas_df: DataFrame, feed: str, target_keys: list[str]
        ) -> DataFrame:
            """Map deltas to current owners and transfer prior positions whose owner changed."""
            join_key = table.keys[0]
            owner_keys = [key for key in target_keys if key not in table.keys]
            owners_df = (
                self._feeds[feed]
                .versions.read_keys(deltas_df)
                .select(join_key, *owner_keys)
            )
            owner_deltas_df = deltas_df.join(owners_df, join_key)
            if version:
                ownership_groups = self._signed_rows(
                    feed, version, join_key, *owner_keys
                ).groupBy(join_key, *owner_keys)
                owner_changes_df = ownership_groups.agg(
                    F.sum("sign").alias("sign")
                ).filter("sign <> 0")
                prior_df = positions_to_deltas(
                    table.read_keys(owner_changes_df), table.keys
                ).union(apply_sign(deltas_df, -1))
                transfers_df = apply_sign(
                    prior_df.join(owner_changes_df, join_key), F.col("sign")
                )
                owner_deltas_df = owner_deltas_df.unionByName(transfers_df.drop("sign"))
            return owner_deltas_df.select(
                *target_keys, "event_date", *POSITION_MEASURES
            )

        plan_deltas_df = commit_deltas(
            self._by_plan, get_trade_deltas("sip_installments", SIP_KEYS)
        )
        folio_deltas_df = commit_deltas(
            self._by_folio,
            get_trade_deltas("purchases", ACCOUNT_KEYS),
            get_trade_deltas("redemptions", ACCOUNT_KEYS),
            propagate_deltas(
                self._by_plan, plan_deltas_df, "sip_registrations", ACCOUNT_KEYS
            ),
        )
        return commit_deltas(
            self.positions,
            propagate_deltas(
                self._by_folio, folio_deltas_df, "folios", list(HOLDING_KEYS)
            ),
        )

    def _signed_rows(self, feed: str, version: int, *columns: str) -> DataFrame:
        """Return valid rows changed in `version`, with `sign` 1 if added and -1 if retracted."""
        added_df = self._feeds[feed].added(version).selectExpr(*columns, "1 AS sign")
        return added_df.union(
            self._feeds[feed].withdrawn(version).selectExpr(*columns, "-1")
        )

    def _changed_quotes(self, version: int) -> DataFrame:
        """Return new and corrected prices, with the change type in `_change`."""
        return (
            self._feeds["nav_history"]
            .added(version)
            .filter("_replaced IS NULL OR nav IS DISTINCT FROM _replaced.nav")
            .withColumn(
                "_change",
                F.when(F.isnull("_replaced"), "inserted").otherwise("restated"),
            )
        )

    def _traded_rows(
        self,
        deltas_df: DataFrame,
        price_changes_df: DataFrame,
        prices_df: DataFrame,
        version: int,
    ) -> DataFrame:
        """Revalue affected holdings from their first changed trade and return the changed rows.

        Each row's previous state is derived from the cumulative deltas up to its date, which avoids
        a join to the daily table.
        """
        history_df = positions_to_deltas(self.positions.changes(version), HOLDING_KEYS)
        holdings_df = _daily_holdings_with_changes(
            history_df, deltas_df, prices_df, "changes > 0"
        )
        event_count = F.expr("coalesce(event_count, 0)")
        price_change_type = F.col("quote")
        is_held = event_count > 0
        was_held = (
            event_count > F.col("event_count_change")
        ) & ~price_change_type.eqNullSafe("inserted")
        has_changed = F.expr(
            "units_held_change <> 0 OR cost_value_change <> 0 OR quote IS NOT NULL"
        )
        change_type = case_when(
            [(~was_held, "inserted"), (~is_held, "deleted")], "restated"
        )
        value_columns = [
            F.when(is_held, F.col(name)).alias(name) for name in DAILY_VALUE_COLUMNS
        ]
        return (
            lookup_join(
                holdings_df,
                price_changes_df.selectExpr(*PRICE_KEYS, "_change AS quote"),
                PRICE_KEYS,
                "client_id",
            )
            .filter((is_held != was_held) | (is_held & has_changed))
            .select(*DAILY_HOLDING_KEYS, *value_columns, change_type.alias("_change"))
        )

    def _repriced_rows(
        self, deltas_df: DataFrame, price_changes_df: DataFrame
    ) -> DataFrame:
        """Value unchanged positions on dates with a new or corrected price."""
        min_nav_date = F.lit(price_changes_df.agg(F.min("nav_date")).first()[0]).cast(
            "date"
        )
        positions_df = self.positions.read().filter(min_nav_date.isNotNull())
        has_later_trades = F.col("last_event_date") > min_nav_date
        closing_df = positions_df.filter(
            F.isnull("last_event_date") | ~has_later_trades
        )
        history_df = positions_to_deltas(
            positions_df.filter(has_later_trades), HOLDING_KEYS
        ).union(closing_df.select(*HOLDING_KEYS, "last_event_date", *POSITION_MEASURES))
        unchanged_df = _daily_holdings_with_changes(
            history_df, deltas_df, price_changes_df, "changes IS NULL"
        )
        holdings_df = unchanged_df.select(*DAILY_HOLDING_KEYS, *DAILY_VALUE_COLUMNS)
        return lookup_join(
            holdings_df,
            price_changes_df.select(*PRICE_KEYS, "_change"),
            PRICE_KEYS,
            "client_id",
        )


def _deltas_to_trades(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.withColumnsRenamed(
        {"units_held": "units_delta", "cost_value": "cost_delta"}
    )


def _daily_holdings_with_changes(
    history_df: DataFrame, deltas_df: DataFrame, prices_df: DataFrame, predicate: str
) -> DataFrame:
    """Return daily holdings matching `predicate`, with running `event_count` and `CHANGE_COLUMNS`."""
    select_exprs = [f"{expr} AS {name}" for name, expr in CHANGE_COLUMNS.items()]
    changes_df = deltas_df.selectExpr(*HOLDING_KEYS, "event_date", *select_exprs)
    trades_df = union_all(
        [_deltas_to_trades(history_df), changes_df], fill_missing=True
    )
    return daily_holdings(
        trades_df, prices_df, ["event_count", *CHANGE_COLUMNS], predicate
    )
