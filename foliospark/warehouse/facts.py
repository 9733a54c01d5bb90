"""The five fact tables of the star schema.

Key lookups never drop or duplicate events: a null or unmatched foreign key only yields null for
the dimension keys resolved through it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliospark.functions.dates import date_key
from foliospark.functions.exact import or_zero
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import (
    number_by_id,
    number_in_place,
    running_total_by_id,
)
from foliospark.operators.sizing import fits_broadcast
from foliospark.sources.folders import PARTITION_COLUMN
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import LazyTables, Tables
from foliospark.warehouse.holdings import (
    booked_spans,
    client_trades,
    spread_by_client,
    explode_and_value_partitioned_spans,
)

MEMBER_KEY_COLUMNS = ("client_key", "advisor_key", "scheme_key")


@dataclass(frozen=True)
class ForeignKeyLookup:
    """A referenced table, its own foreign keys to follow, and the surrogate keys it resolves."""

    table: str
    onward: tuple[str, ...]
    reaches: tuple[str, ...]


FOREIGN_KEY_LOOKUPS = {
    "advisor_id": ForeignKeyLookup("dim_advisor", (), ("advisor_key",)),
    "scheme_id": ForeignKeyLookup("dim_scheme", (), ("scheme_key",)),
    "client_id": ForeignKeyLookup(
        "dim_client", ("advisor_id",), ("client_key", "advisor_key")
    ),
    "folio_id": ForeignKeyLookup(
        "folios", ("client_id",), ("client_key", "advisor_key")
    ),
    "sip_id": ForeignKeyLookup(
        "sip_registrations", ("folio_id", "scheme_id"), MEMBER_KEY_COLUMNS
    ),
}


@dataclass(frozen=True)
class EventFactSpec:
    """Defines a fact table with one row per source event, numbered by `sections`, then `event_id`."""

    key: str
    source: str
    event_id: str
    day: str
    links: tuple[str, ...]
    shown_ids: tuple[str, ...]
    details: tuple[str, ...]
    sections: tuple[str, ...] = ()


EVENT_FACTS = {
    "fact_transactions": EventFactSpec(
        key="transaction_key",
        source="purchases",
        event_id="transaction_id",
        day="transaction_date",
        links=("folio_id", "scheme_id"),
        shown_ids=("transaction_id",),
        details=("folio_id", "transaction_type", "amount", "units", "nav"),
    ),
    "fact_sip_installments": EventFactSpec(
        key="sip_installment_key",
        source="sip_installments",
        event_id="sip_installment_id",
        day="installment_date",
        links=("sip_id",),
        shown_ids=("sip_id",),
        details=("installment_amount", "units", "nav"),
    ),
    "fact_redemptions": EventFactSpec(
        key="redemption_key",
        source="redemptions",
        event_id="redemption_id",
        day="redemption_date",
        links=("folio_id", "scheme_id"),
        shown_ids=("redemption_id",),
        details=("redeemed_amount", "redeemed_units", "nav"),
    ),
    "fact_commissions": EventFactSpec(
        key="commission_key",
        source="commissions",
        event_id="commission_id",
        day="commission_date",
        links=("advisor_id", "scheme_id"),
        shown_ids=(),
        details=("commission_type", "commission_amount"),
        sections=("commission_type",),
    ),
}
HOLDINGS_FACT = "fact_portfolio_aum"
FACT_KEYS = {HOLDINGS_FACT: "aum_key"} | {
    name: spec.key for name, spec in EVENT_FACTS.items()
}

# (commission type, ID column, date column) for each commission feed.
COMMISSION_FEEDS = {
    "brokerage": ("BROKERAGE", "brokerage_id", "commission_date"),
    "trail_commissions": ("TRAIL", "trail_commission_id", "commission_month"),
}


def commissions(silver: Tables) -> DataFrame:
    """Union upfront and trail commissions into a common schema."""
    upfront_df, trail_df = (
        silver[feed].selectExpr(
            f"'{commission_type}' AS commission_type",
            f"{id_col} AS commission_id",
            "advisor_id",
            "scheme_id",
            f"{date_col} AS commission_date",
            "commission_amount",
        )
        for feed, (commission_type, id_col, date_col) in COMMISSION_FEEDS.items()
    )
    return upfront_df.unionByName(trail_df)


@dataclass(frozen=True)
class FactBuilder:
    """Builds fact tables from silver, looking up surrogate keys in the given dimensions.

    `stored` indicates that the silver tables are persisted, so rereading them does not rerun
    cleaning.
    """

    silver: Tables
    dimensions: Tables
    stored: bool = False

    def tables(self) -> Tables:
        """Return all five fact tables ready to write, with a month partition column on holdings."""

        def build_fact(name: str) -> DataFrame:
            if name != HOLDINGS_FACT:
                return self.event_fact(name)
            return self.holdings_fact().withColumn(
                PARTITION_COLUMN, F.expr("int(date_key div 100)")
            )

        return LazyTables(FACT_KEYS, build_fact)

    def event_fact(self, name: str) -> DataFrame:
        """Build a fact table with one row per event and surrogate keys 1 to N in event ID order.

        Persisted events that need a shuffle join are not shuffled again to assign keys. Otherwise
        the single shuffle is by event ID, an order in which keys and IDs compress very well.
        """
        spec = EVENT_FACTS[name]
        events_df = self.events(name, MEMBER_KEY_COLUMNS)
        dim_keys = [key for key in MEMBER_KEY_COLUMNS if key in events_df.columns]
        lookup_dfs = (
            self._parents(foreign_key, MEMBER_KEY_COLUMNS) for foreign_key in spec.links
        )
        avoid_reshuffle = self.stored and not all(map(fits_broadcast, lookup_dfs))
        add_key = number_in_place if avoid_reshuffle else number_by_id
        keyed_df = add_key(
            events_df, spec.event_id, spec.key, spec.sections, self._source(spec)
        )
        return keyed_df.select(
            spec.key, *spec.shown_ids, *dim_keys, "date_key", *spec.details
        )

    def events(self, name: str, dim_keys: Collection[str]) -> DataFrame:
        """Return a fact's source rows with `date_key` and only the requested dimension keys."""
        spec = EVENT_FACTS[name]
        events_df = self._source(spec).withColumn("date_key", date_key(spec.day))
        return self.resolve(events_df, spec.event_id, spec.links, dim_keys)

    def holdings_fact(self) -> DataFrame:
        """Build one row per holding and price day, keyed 1 to N by client, scheme and day.

        A running total of span lengths gives each span its last surrogate key, so daily keys are
        derived by subtraction without sorting the daily rows. The running total, the client key
        join and the explode all reuse a single shuffle of the spans by client.
        """
        prices_df = self.silver["nav_history"]
        spans_df = materialize(booked_spans(client_trades(self.silver), prices_df))
        span_length = F.col("last_day") - F.col("first_day") + 1
        counts_df = materialize(
            spans_df.groupBy("client_id").agg(F.sum(span_length).alias("rows"))
        )
        offsets_df = running_total_by_id(
            counts_df, ["client_id"], F.col("rows"), "rows_so_far"
        ).select(
            "client_id", (F.col("rows_so_far") - F.col("rows")).alias("rows_before")
        )
        clients_df = self.resolve(offsets_df, None, ["client_id"], MEMBER_KEY_COLUMNS)
        scheme_spans_df = self.resolve(
            spans_df, "client_id", ["scheme_id"], MEMBER_KEY_COLUMNS
        )

        # Co-partition both sides so the join does not shuffle the spans again.
        repartition = partial(
            spread_by_client, daily_rows=counts_df.agg(F.sum("rows")).first()[0] or 0
        )
        client_window = Window.partitionBy("client_id").orderBy(
            "scheme_id", "first_day"
        )
        running_window = client_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cumulative_df = repartition(scheme_spans_df).withColumn(
            "own_rows", F.sum(span_length).over(running_window)
        )
        keyed_df = cumulative_df.join(repartition(clients_df), "client_id", "left")
        # A null client_id has no join match and sorts first, so its offset is zero.
        last_key = or_zero("rows_before") + F.col("own_rows")
        aum_key = last_key - F.col("last_day") + F.col("day_no")
        daily_df = explode_and_value_partitioned_spans(keyed_df, prices_df)
        return daily_df.select(aum_key.alias("aum_key"), *holdings_columns())

    def resolve_holdings(self, holdings_df: DataFrame) -> DataFrame:
        """Add client, advisor and scheme keys. Holdings can be skewed by scheme but not client."""
        with_clients_df = self.resolve(
            holdings_df, None, ["client_id"], MEMBER_KEY_COLUMNS
        )
        return self.resolve(
            with_clients_df, "client_id", ["scheme_id"], MEMBER_KEY_COLUMNS
        )

    def resolve(
        self,
        df: DataFrame,
        row_id: str | Sequence[str] | None,
        foreign_keys: Sequence[str],
        dim_keys: Collection[str],
    ) -> DataFrame:
        """Resolve `foreign_keys` to the requested dimension keys.

        A chain such as SIP -> folio -> client -> advisor is joined starting from the smaller
        tables, so `df` itself is joined only once per foreign key.
        """
        for foreign_key in foreign_keys:
            if any(key in dim_keys for key in FOREIGN_KEY_LOOKUPS[foreign_key].reaches):
                df = lookup_join(
                    df, self._parents(foreign_key, dim_keys), foreign_key, row_id
                )
        return df

    def _parents(self, foreign_key: str, dim_keys: Collection[str]) -> DataFrame:
        """Build a lookup table from `foreign_key` to the requested keys it can resolve."""
        lookup = FOREIGN_KEY_LOOKUPS[foreign_key]
        output_keys = [key for key in lookup.reaches if key in dim_keys]
        layer = self.dimensions if lookup.table.startswith("dim_") else self.silver
        lookup_df = self.resolve(
            layer[lookup.table], foreign_key, lookup.onward, output_keys
        )
        return lookup_df.select(foreign_key, *output_keys)

    def _source(self, spec: EventFactSpec) -> DataFrame:
        is_feed = spec.source != "commissions"
        return self.silver[spec.source] if is_feed else commissions(self.silver)


def holdings_columns() -> list:
    """Return the holdings fact columns to select from valued holdings, excluding `aum_key`."""
    return [
        *MEMBER_KEY_COLUMNS,
        date_key("nav_date").alias("date_key"),
        "units_held",
        F.col("nav").alias("latest_nav"),
        "market_value",
        "cost_value",
        "gain_loss",
    ]
