"""Streaming position updates from the three trade feeds."""

from pyspark.sql import DataFrame

from foliospark.plans.positions import trades_to_deltas, apply_position_deltas, thinned
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables
from foliospark.streaming.job import RetractableTotalsStream
from foliospark.warehouse.holdings import HOLDING_KEYS, TRADE_FEEDS, client_trades


class PositionStream(RetractableTotalsStream):
    """Maintains units and cost per client and scheme."""

    inputs = tuple(TRADE_FEEDS)
    static_inputs = ("folios", "sip_registrations")
    keys = HOLDING_KEYS

    def read(self) -> DataFrame:
        return self._totals.read().drop("days")

    def _contributions(self, silver: Tables, sign: int) -> DataFrame:
        return trades_to_deltas(client_trades(silver), HOLDING_KEYS, sign)

    def _book(self, deltas_df: DataFrame, batch_id: int) -> None:
        apply_position_deltas(
            self._totals,
            materialize(thinned(deltas_df, HOLDING_KEYS), compact=True),
            batch_id,
        )
