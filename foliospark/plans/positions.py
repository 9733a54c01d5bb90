"""Incrementally maintained positions that support adding and retracting trades.

`contributions` are deltas: a signed trade count, units and cost for a key and `event_date`. Sums
can be reversed, but a max date cannot, so each stored position also keeps its daily measures in
`days`. The calendar bounds the size of that array, regardless of the account's trade volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import MONEY_TYPE, UNITS_TYPE
from foliospark.operators.joins import build_hot_key_predicate
from foliospark.sources.folders import PARTITION_COLUMN
from foliospark.sources.keyed import DELETED_COLUMN, KeyedTable

POSITION_MEASURES = {
    "event_count": "bigint",
    "units_held": UNITS_TYPE,
    "cost_value": MONEY_TYPE,
}


def trades_to_deltas(
    trades_df: DataFrame, keys: Sequence[str], sign: Column | int
) -> DataFrame:
    measure_exprs = [
        "1L AS event_count",
        "units_delta AS units_held",
        "cost_delta AS cost_value",
    ]
    return apply_sign(trades_df.selectExpr("*", *measure_exprs), sign).select(
        *keys, "event_date", *POSITION_MEASURES
    )


def apply_sign(contributions: DataFrame, sign: Column | int) -> DataFrame:
    return contributions.withColumns(
        {
            name: F.when(F.lit(sign) < 0, -F.col(name)).otherwise(F.col(name))
            for name in POSITION_MEASURES
        }
    )


def positions_to_deltas(positions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode stored positions into their daily deltas."""
    return positions_df.select(*keys, F.inline("days"))


def netted(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum deltas per key and day, dropping rows where all measures net to zero."""
    return _aggregate_by_day(contributions, keys).filter(
        " OR ".join(f"{name} <> 0" for name in POSITION_MEASURES)
    )


def thinned(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate deltas for hot keys only, avoiding a shuffle for the other keys."""
    is_hot = build_hot_key_predicate(
        contributions, keys, ["event_date", *POSITION_MEASURES]
    )
    if is_hot is None:
        return contributions
    return contributions.filter(~is_hot).unionByName(
        netted(contributions.filter(is_hot), keys)
    )


def apply_position_deltas(
    table: KeyedTable, deltas_df: DataFrame, version: int
) -> None:
    """Merge materialized deltas from `netted` or `thinned` into a positions table."""
    combined_df = table.beside_stored(deltas_df)
    keys = [PARTITION_COLUMN, *table.keys]
    daily_deltas = F.array(F.struct("event_date", *POSITION_MEASURES))
    if "days" in combined_df.columns:
        daily_deltas = F.coalesce("days", daily_deltas)
    table.commit(
        _add_up(combined_df.select(*keys, F.inline(daily_deltas)), keys), version
    )


def _add_up(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate deltas into positions, marking those with no remaining trades as deleted."""
    has_events = F.col("event_count") > 0
    return (
        _aggregate_by_day(contributions, keys)
        .groupBy(*keys)
        .agg(
            *_sum_measures(),
            F.max(F.when(has_events, F.col("event_date"))).alias("last_event_date"),
            F.collect_list(
                F.when(has_events, F.struct("event_date", *POSITION_MEASURES))
            ).alias("days"),
        )
        .withColumn(DELETED_COLUMN, ~has_events)
    )


def _aggregate_by_day(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return contributions.groupBy(*keys, "event_date").agg(*_sum_measures())


def _sum_measures() -> list[Column]:
    return [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in POSITION_MEASURES.items()
    ]
