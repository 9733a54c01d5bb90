"""FIFO cost basis of redemptions, computed without iterating over lots.

Lots are ordered by folio, scheme and date and mapped to consecutive intervals of cumulative units.
Each redemption also maps to an interval, and its cost is prorated from the lots it overlaps. Both
are derived from running totals, which run in parallel even within one very large folio.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.functions.exact import MONEY_TYPE
from foliospark.operators.joins import lookup_join, salted_lookup_join
from foliospark.operators.numbering import forward_fill, running_totals
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables, union_all
from foliospark.warehouse.holdings import folio_trades

ACCOUNT_KEYS = ["folio_id", "scheme_id"]
ACCOUNT_DAY_KEYS = [*ACCOUNT_KEYS, "event_date"]

# Wide enough for all units ever bought, and narrow enough to add and subtract exactly.
CUMULATIVE_UNITS_TYPE = "decimal(32,4)"


def compute_fifo_costs(silver: Tables) -> DataFrame:
    """Return each redemption's matched and unmatched units, and its matched cost and proceeds."""
    queue = _build_fifo_queue(silver)
    intervals = materialize(_compute_redemption_intervals(queue))
    matched_units = F.col("end") - F.col("start")
    return intervals.join(
        _compute_interval_costs(intervals, queue), "redemption_id", "left"
    ).select(
        "redemption_id",
        *ACCOUNT_KEYS,
        matched_units.alias("matched_units"),
        (F.col("asked") - matched_units).alias("unmatched_units"),
        F.coalesce("cost", F.lit(0.0)).alias("matched_cost"),
        _prorate(F.col("proceeds"), matched_units, F.col("asked")).alias(
            "matched_proceeds"
        ),
    )


def _get_trades_through_last_redemption(silver: Tables) -> DataFrame:
    """Return each account's dated trades through its last redemption; later lots never match."""
    last_sales = (
        silver["redemptions"]
        .groupBy(ACCOUNT_KEYS)
        .agg(F.max("redemption_date").alias("last_sale"))
    )
    trades = lookup_join(
        folio_trades(silver), last_sales, ACCOUNT_KEYS, row_id="trade_id", how="inner"
    )
    return materialize(trades.filter("event_date <= last_sale").drop("last_sale"))


def _build_fifo_queue(silver: Tables) -> DataFrame:
    """Return trades with cumulative units `bought`, units redeemed (`sought`) and cost (`spent`).

    Within a day purchases come first, then installments, then redemptions.
    """
    trades = _get_trades_through_last_redemption(silver).withColumn(
        "is_sale", F.col("units_delta") < 0
    )
    zero = F.lit(0)
    totals = {
        "bought": F.greatest("units_delta", zero),
        "sought": F.greatest(-F.col("units_delta"), zero),
        "spent": F.greatest("cost_delta", zero),
    }
    return running_totals(
        trades, [*ACCOUNT_DAY_KEYS, "is_sale", "feed", "trade_id"], totals
    ).withColumns(
        {
            name: F.col(name).cast(
                MONEY_TYPE if name == "spent" else CUMULATIVE_UNITS_TYPE
            )
            for name in totals
        }
    )


def _compute_redemption_intervals(queue: DataFrame) -> DataFrame:
    """Compute each redemption's `start` and `end` position in cumulative units.

    The end is the cumulative units redeemed plus an offset (`shift`), which aligns it with the
    account's first lot and subtracts units left unmatched by earlier redemptions. The offset is the
    minimum of `bought - sought` over the account's opening balance and all its earlier days.
    Both bounds are capped at the cumulative units bought.
    """
    cum_bought = F.col("bought")
    cum_redeemed = F.col("sought")
    units_delta = F.col("units_delta")
    # Only sales lower the balance, so aggregate each account to one row per sale day plus one for lots.
    daily_groups = queue.groupBy(
        *ACCOUNT_KEYS, F.when(units_delta < 0, F.col("event_date")).alias("event_date")
    )
    account_window = Window.partitionBy(ACCOUNT_KEYS)
    prior_days_window = account_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_balance = F.min("bought_before").over(account_window) - F.min(
        "sought_before"
    ).over(account_window)
    offsets = daily_groups.agg(
        F.min(F.least(cum_bought, cum_bought - units_delta)).alias("bought_before"),
        F.min(F.least(cum_redeemed, cum_redeemed + units_delta)).alias("sought_before"),
        F.min(F.when(F.col("is_sale"), cum_bought - cum_redeemed)).alias("balance"),
    ).select(
        *ACCOUNT_DAY_KEYS,
        F.least(opening_balance, F.min("balance").over(prior_days_window)).alias(
            "shift"
        ),
    )

    uncapped_end = cum_redeemed + F.col("shift")
    return salted_lookup_join(
        queue.filter("is_sale"), offsets, ACCOUNT_DAY_KEYS, row_id="trade_id"
    ).select(
        F.col("trade_id").alias("redemption_id"),
        *ACCOUNT_KEYS,
        (-units_delta).alias("asked"),
        (-F.col("cost_delta")).alias("proceeds"),
        F.least(uncapped_end + units_delta, "bought")
        .cast(CUMULATIVE_UNITS_TYPE)
        .alias("start"),
        F.least(uncapped_end, "bought").cast(CUMULATIVE_UNITS_TYPE).alias("end"),
    )


def _compute_interval_costs(intervals: DataFrame, queue: DataFrame) -> DataFrame:
    """Compute each interval's cost: its prorated first and last lots plus all lots in between."""
    lot = F.struct(
        F.col("bought").alias("end"),
        F.col("units_delta").alias("units"),
        F.col("cost_delta").alias("amount"),
        "spent",
    )
    lots = queue.filter(~F.col("is_sale")).select(
        (F.col("bought") - F.col("units_delta")).alias("point"),
        F.lit("lot").alias("kind"),
        lot.alias("lot"),
    )
    matched_intervals = intervals.filter("end > start")
    endpoints = matched_intervals.unpivot(
        "redemption_id", ["end", "start"], "kind", "point"
    )
    # At a lot boundary, `kind` breaks ties in the order end, lot, start, so an interval's end
    # matches the earlier lot and an interval's start matches the later one.
    filled_df = forward_fill(
        union_all([lots, endpoints], fill_missing=True), ["point", "kind"], "lot"
    )

    endpoint_lot = F.col("lot").withField("point", F.col("point"))
    first, last = F.col("first"), F.col("last")
    single_lot_cost = _prorate(first.amount, last.point - first.point, first.units)
    multi_lot_cost = (
        _prorate(first.amount, first.end - first.point, first.units)
        + (last.spent - last.amount - first.spent).cast("double")
        + _prorate(last.amount, last.units - (last.end - last.point), last.units)
    )
    cost = F.when(first.end == last.end, single_lot_cost).otherwise(multi_lot_cost)
    return (
        filled_df.filter(F.col("kind") != "lot")
        .groupBy("redemption_id")
        .agg(
            F.min_by(endpoint_lot, "point").alias("first"),
            F.max_by(endpoint_lot, "point").alias("last"),
        )
        .select("redemption_id", cost.alias("cost"))
    )


def _prorate(amount: Column, units: Column, total_units: Column) -> Column:
    return amount.cast("double") * (units.cast("double") / total_units.cast("double"))
