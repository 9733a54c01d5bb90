"""Read interface for the star schema, backed by stored tables or derived from the feeds."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.functions.dates import Calendar, key_to_date, date_to_key
from foliospark.session import parallel_map
from foliospark.settings import CALENDAR
from foliospark.sources.feeds import FEEDS, read_feeds
from foliospark.sources.lake import Lake
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables, memoize_tables
from foliospark.warehouse.dimensions import DIMENSION_KEYS, build_dimension_tables
from foliospark.warehouse.facts import (
    COMMISSION_FEEDS,
    FACT_KEYS,
    HOLDINGS_FACT,
    FactBuilder,
    holdings_columns,
)
from foliospark.warehouse.holdings import client_trades, closing_holdings
from foliospark.warehouse.silver import active_plans, build_silver_tables

VALUATION_FEEDS = [feed for feed in FEEDS if feed not in COMMISSION_FEEDS]


@dataclass(frozen=True)
class Valuation:
    """Snapshot of the holdings fact on its latest date; `day` is None if the table is empty."""

    day: date | None
    holdings: DataFrame

    @classmethod
    def of_last_day(cls, fact_df: DataFrame) -> "Valuation":
        max_date_key = fact_df.agg(F.max("date_key")).first()[0]
        day = None if max_date_key is None else key_to_date(max_date_key)
        return cls(day, fact_df.filter(F.col("date_key") == max_date_key))


class StarSchema(ABC):
    """Warehouse interface used to build the marts."""

    def __init__(self, silver: Tables, dimensions: Tables, calendar: Calendar):
        self.silver = silver
        self.dimensions = dimensions
        self.calendar = calendar
        self._facts = FactBuilder(silver, dimensions)
        self._valuations: dict[date | None, Valuation] = {}
        self._lock = Lock()

    @abstractmethod
    def events(self, fact_name: str, *keys: str) -> DataFrame:
        """Return an event fact with measures, `date_key` and at least the given dimension keys."""

    @abstractmethod
    def _value(self, until: date | None) -> Valuation:
        """Find the latest NAV date on or before `until` and materialize its holdings."""

    def latest(self, until: date | None = None) -> Valuation:
        """Return holdings on the latest NAV date, cached so that all callers see the same date."""
        with self._lock:
            if until not in self._valuations:
                self._valuations[until] = self._value(until)
        return self._valuations[until]

    def active_plans(self, *keys: str) -> DataFrame:
        """Return active SIPs with the given dimension keys, resolved through the folio's client."""
        return self._facts.resolve(
            active_plans(self.silver), "sip_id", ["folio_id"], keys
        )


class StoredStarSchema(StarSchema):
    """Star schema backed by the warehouse layer of a lake."""

    def __init__(self, lake: Lake, calendar: Calendar = CALENDAR):
        self._layer = lake.warehouse
        self._warehouse = memoize_tables(lake.warehouse, [*DIMENSION_KEYS, *FACT_KEYS])
        super().__init__(memoize_tables(lake.silver, FEEDS), self._warehouse, calendar)

    def events(self, fact_name: str, *keys: str) -> DataFrame:
        return self._warehouse[fact_name]

    def last_stored_day(self, until: date | None = None) -> Valuation:
        """Return the latest stored valuation on or before `until`.

        Month partitions are listed and read newest first, stopping at the first match.
        """
        until_key = date_to_key(until or date.max)
        months = (self._layer.folder / HOLDINGS_FACT).parts()
        for month in [
            *(month for month in reversed(months) if month <= until_key // 100),
            0,
        ]:
            df = self._layer.read(HOLDINGS_FACT, [month]).filter(
                F.col("date_key") <= until_key
            )
            if (valuation := Valuation.of_last_day(df)).day:
                break
        return valuation

    def _value(self, until: date | None) -> Valuation:
        valuation = self.last_stored_day(until)
        return Valuation(valuation.day, materialize(valuation.holdings))


class LazyStarSchema(StarSchema):
    """Star schema computed on demand from the raw feeds.

    Produces the same marts as a stored warehouse, but skips dense surrogate keys and unneeded
    joins, and values holdings only on each scheme's latest NAV date.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_tables: Tables,
        silver: Tables | None = None,
        calendar: Calendar = CALENDAR,
    ):
        """Pass `silver` to reuse silver tables that are already stored."""
        self._spark = spark
        silver = (
            build_silver_tables(raw_tables)
            if silver is None
            else memoize_tables(silver, FEEDS)
        )
        dimensions = build_dimension_tables(
            spark, raw_tables, silver, calendar, dense_keys=False
        )
        super().__init__(silver, dimensions, calendar)

    def events(self, fact_name: str, *keys: str) -> DataFrame:
        return self._facts.events(fact_name, keys)

    def _value(self, until: date | None) -> Valuation:
        # Open the tables in parallel, since listing their files sequentially is slow.
        nav_df = parallel_map(self._spark, self.silver.__getitem__, VALUATION_FEEDS)[
            "nav_history"
        ]
        if until is not None:
            nav_df = nav_df.filter(F.col("nav_date") <= until)
        closing_df = closing_holdings(client_trades(self.silver), nav_df)
        holdings_df = self._facts.resolve_holdings(closing_df).select(
            *holdings_columns()
        )
        return Valuation.of_last_day(materialize(holdings_df))


def read_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Return a star schema computed on demand from the feeds in `folder`."""
    return LazyStarSchema(spark, read_feeds(spark, folder))
