"""Holdings and their valuations per client and scheme over time.

Trades are netted per day before any window function runs, so even a pooled account has at most
one row per scheme and calendar day. Daily tables are many times larger than the trades, so they
are built from spans: ranges of price days over which a holding is unchanged. All sorts and joins
by client run on the spans, which are exploded into daily rows last.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.functions.exact import (
    MONEY_TYPE,
    UNITS_TYPE,
    gain,
    market_value,
    or_zero,
    sum_or_zero,
)
from foliospark.functions.text import case_when
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import number_by_id
from foliospark.operators.sizing import repartition_for_growth
from foliospark.sources.tables import Tables, union_all

HOLDING_KEYS = ("client_id", "scheme_id")
DAILY_VALUE_COLUMNS = ("nav", "units_held", "cost_value", "market_value", "gain_loss")

# (ID, date, units delta, cost delta) for each trade feed. Redemptions reduce cost by the proceeds.
TRADE_FEEDS = {
    "purchases": ("transaction_id", "transaction_date", "units", "amount"),
    "sip_installments": (
        "sip_installment_id",
        "installment_date",
        "units",
        "installment_amount",
    ),
    "redemptions": (
        "redemption_id",
        "redemption_date",
        "-redeemed_units",
        "-redeemed_amount",
    ),
}

# Approximate size ratio of the exploded daily rows to their input.
DAILY_GROWTH_FACTOR = 30

# Price days per period. A period's daily rows are generated, and therefore stored, together.
PERIOD_DAYS = 16

# Number of daily rows a task can sort in memory when writing monthly partitions.
DAILY_ROWS_PER_TASK = 2_000_000


def folio_trades(
    silver: Tables, feeds: Sequence[str] = tuple(TRADE_FEEDS)
) -> DataFrame:
    """Union the trade feeds as signed deltas; installments take their SIP's folio and scheme."""

    def normalize_feed(feed: str) -> DataFrame:
        id_col, date_col, units_expr, cost_expr = TRADE_FEEDS[feed]
        df = silver[feed]
        if feed == "sip_installments":
            registrations_df = silver["sip_registrations"].select(
                "sip_id", "folio_id", "scheme_id"
            )
            df = lookup_join(df, registrations_df, "sip_id", row_id=id_col)
        return df.selectExpr(
            f"'{feed}' AS feed",
            f"{id_col} AS trade_id",
            "folio_id",
            "scheme_id",
            f"{date_col} AS event_date",
            f"{units_expr} AS units_delta",
            f"{cost_expr} AS cost_delta",
        )

    return union_all(map(normalize_feed, feeds))


def client_trades(
    silver: Tables, feeds: Sequence[str] = tuple(TRADE_FEEDS)
) -> DataFrame:
    """Return `folio_trades` with each folio's `client_id`, which is null for unmatched folios."""
    folios_df = silver["folios"].select("folio_id", "client_id")
    return lookup_join(
        folio_trades(silver, feeds), folios_df, "folio_id", row_id="trade_id"
    )


def daily_trades(silver: Tables) -> DataFrame:
    """Sum the unit and cost deltas per holding and day, including groups with null keys."""
    return (
        client_trades(silver).groupBy(*HOLDING_KEYS, "event_date").agg(*_sum_deltas())
    )


def position_ledger(silver: Tables) -> DataFrame:
    """Return `daily_trades` with cumulative units and cost, counting undated trades first."""
    units, cost = _running_position("event_date")
    return daily_trades(silver).withColumns({"cum_units": units, "cum_cost": cost})


def daily_holdings(
    trades_df: DataFrame,
    prices_df: DataFrame,
    sum_cols: Sequence[str] = (),
    predicate: str = "true",
) -> DataFrame:
    """Return each known client's actual holdings on every price day from their first trade.

    `sum_cols` are additional trade columns to compute running totals for. `predicate` is a SQL
    filter on those totals, applied before the spans are exploded into daily rows.
    """
    positions_df = _with_running_position(
        _net_trades_by_price_day(
            trades_df.dropna(subset=["client_id"]), prices_df, sum_cols
        )
    )
    cumulative_df = positions_df.withColumns(
        {name: F.sum(name).over(_cumulative_window("day_no")) for name in sum_cols}
    )
    daily_df = explode_and_value_spans(
        _build_spans(cumulative_df, sum_cols).filter(predicate), prices_df
    )
    return daily_df.select(*HOLDING_KEYS, "nav_date", *DAILY_VALUE_COLUMNS, *sum_cols)


def booked_spans(trades_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Build the spans for the holdings fact, covering every price day of every traded scheme.

    A holding is booked only when it is traded on a price day, and is zero until then. Other trades
    take effect at the next booking, and trades without a client never take effect.
    """
    positions_df = _with_running_position(
        _net_trades_by_price_day(trades_df, prices_df)
    ).withColumn("is_first", F.row_number().over(_holding_window("day_no")) == 1)
    # A holding's first row also emits a zero opening balance just before the first price day.
    zero_cols = [
        F.lit(0).alias(name) for name in ("day_no", "units_held", "cost_value")
    ]
    opening = F.when(F.col("is_first"), F.struct(*zero_cols))
    booking = F.when(F.col("is_booked"), F.struct("day_no", "units_held", "cost_value"))
    starts_df = positions_df.select(
        *HOLDING_KEYS, "day_count", F.inline(F.array(opening, booking))
    )
    return _build_spans(starts_df.dropna(subset=["day_no"]))


def closing_holdings(trades_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return booked holdings on each scheme's last price day without generating earlier days."""
    day_no = F.col("day_no")
    last_booked_day = F.max(F.when(F.col("is_booked"), day_no)).over(
        Window.partitionBy(*HOLDING_KEYS)
    )
    holdings_df = (
        _net_trades_by_price_day(trades_df, prices_df)
        .withColumn("shows", day_no <= last_booked_day)
        .groupBy(
            *HOLDING_KEYS,
            F.col("last_date").alias("nav_date"),
            F.col("last_nav").alias("nav"),
        )
        .agg(
            sum_or_zero(F.when(F.col("shows"), F.col("units_delta"))).alias(
                "units_held"
            ),
            sum_or_zero(F.when(F.col("shows"), F.col("cost_delta"))).alias(
                "cost_value"
            ),
        )
    )
    return _with_valuation(holdings_df)


def explode_and_value_spans(spans_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Explode each span into one valued row per `day_no` from `first_day` to `last_day`.

    Each task generates its rows period by period, counting back from the last price day. This
    clusters the output by date, enabling data skipping on date filters without sorting the daily
    rows. Within a period, rows are ordered by scheme so that repeated prices compress well.
    """

    def get_period(day_col: str) -> Column:
        return F.floor((F.col("day_count") - F.col(day_col)) / PERIOD_DAYS).cast("int")

    period_end = F.col("day_count") - F.col("period") * PERIOD_DAYS
    day_numbers = F.sequence(
        F.greatest("first_day", period_end - PERIOD_DAYS + 1),
        F.least("last_day", period_end),
    )
    daily_df = (
        repartition_for_growth(
            spans_df, *HOLDING_KEYS, "first_day", growth=DAILY_GROWTH_FACTOR
        )
        .withColumn(
            "period",
            F.explode(F.sequence(get_period("last_day"), get_period("first_day"))),
        )
        .sortWithinPartitions("period", "scheme_id", "client_id", "first_day")
        .withColumn("day_no", F.explode(day_numbers))
    )
    return _join_prices_and_value(daily_df, prices_df)


def spread_by_client(frame: DataFrame, daily_rows: int) -> DataFrame:
    """Repartition by client, sizing the partition count for `daily_rows` output rows.

    Skew is bounded because no client has more daily rows than there are price rows.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        max(ceil(daily_rows / DAILY_ROWS_PER_TASK), parallelism), "client_id"
    )


def explode_and_value_partitioned_spans(
    spans_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Like `explode_and_value_spans`, for pre-partitioned spans written to monthly partitions.

    Partition pruning already skips whole months, so a holding's daily rows can stay contiguous
    and its repeated keys, units and cost compress well.
    """
    sorted_df = spans_df.sortWithinPartitions("scheme_id", "client_id", "first_day")
    day_numbers = F.sequence("first_day", "last_day")
    return _join_prices_and_value(
        sorted_df.withColumn("day_no", F.explode(day_numbers)), prices_df
    )


def snapshot_dates(
    last_day: date, count: int = 6, interval_days: int = 30
) -> list[date]:
    """Return evenly spaced dates counting back from the first day of `last_day`'s month."""
    return [
        last_day.replace(day=1) - timedelta(interval_days * step)
        for step in range(count)
    ]


def portfolio_snapshots(silver: Tables, dates: Sequence[date]) -> DataFrame:
    """Return each client's cost and market value per date, using the latest price as of that date.

    Trades are first netted per holding and the earliest snapshot date they affect. This leaves few
    enough rows per client that one more shuffle, by client, serves all remaining steps.
    """
    dates_desc = sorted(set(dates), reverse=True)

    def aggregate_by_date(df: DataFrame, keys: Sequence[str], build_aggs) -> DataFrame:
        entries = [
            F.struct(F.lit(day).alias("snapshot_date"), *build_aggs(F.lit(day)))
            for day in dates_desc
        ]
        grouped_df = df.groupBy(*keys).agg(F.array(*entries).alias("entries"))
        return grouped_df.select(*keys, F.inline("entries"))

    def get_position_as_of(day: Column) -> list[Column]:
        return [
            F.sum(F.when(_on_or_before(day), F.col(delta_col))).alias(name)
            for name, delta_col in (("units", "units_delta"), ("cost", "cost_delta"))
        ]

    def get_price_as_of(day: Column) -> list[Column]:
        return [
            F.max_by("nav", F.when(F.col("nav_date") <= day, F.col("nav_date"))).alias(
                "nav"
            )
        ]

    first_snapshot = case_when(
        (_on_or_before(F.lit(day)), day) for day in reversed(dates_desc)
    )
    net_trades_df = (
        client_trades(silver)
        .withColumn("event_date", first_snapshot)
        .dropna(subset=[*HOLDING_KEYS, "event_date"])
        .groupBy(*HOLDING_KEYS, "event_date")
        .agg(*_sum_deltas())
    )
    holdings_df = aggregate_by_date(
        net_trades_df.repartition("client_id"), HOLDING_KEYS, get_position_as_of
    )
    prices_df = aggregate_by_date(
        silver["nav_history"].dropna(subset=["nav"]), ["scheme_id"], get_price_as_of
    )
    totals = {
        "total_market_value": F.sum(market_value("units", "nav")),
        "total_cost_value": F.sum("cost"),
        "unpriced_holdings": F.count_if(F.isnull("nav") & (F.col("units") != 0)),
    }
    portfolios_df = (
        lookup_join(
            holdings_df, prices_df, ["scheme_id", "snapshot_date"], row_id="client_id"
        )
        .groupBy("client_id", "snapshot_date")
        .agg(*[total.alias(name) for name, total in totals.items()])
    )
    spine_df = number_by_id(
        silver["investors"].select("client_id"), "client_id", "client_no"
    ).select("*", F.posexplode(F.lit(dates_desc)).alias("date_no", "snapshot_date"))
    snapshot_id = (F.col("client_no") - 1) * len(dates_desc) + F.col("date_no") + 1
    return spine_df.join(portfolios_df, ["client_id", "snapshot_date"], "left").select(
        snapshot_id.alias("snapshot_id"),
        "client_id",
        "snapshot_date",
        *[or_zero(name).alias(name) for name in totals],
    )


def _holding_window(order_col: str):
    return Window.partitionBy(*HOLDING_KEYS).orderBy(order_col)


def _cumulative_window(order_col: str):
    return _holding_window(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _on_or_before(day: Column) -> Column:
    return F.isnull("event_date") | (F.col("event_date") <= day)


def _sum_deltas(*extra_cols: str) -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("units_delta", "cost_delta", *extra_cols)
    ]


def _running_position(order_col: str) -> tuple[Column, Column]:
    running_window = _cumulative_window(order_col)
    return (
        F.sum("units_delta").over(running_window).cast(UNITS_TYPE),
        F.sum("cost_delta").over(running_window).cast(MONEY_TYPE),
    )


def _number_price_days(prices_df: DataFrame) -> DataFrame:
    """Add a 1-based `day_no` per scheme and the first calendar date that each price covers."""
    scheme_window = Window.partitionBy("scheme_id").orderBy("nav_date")
    covers_from = F.coalesce(
        F.date_add(F.lag("nav_date").over(scheme_window), 1), "nav_date"
    )
    return prices_df.select(
        "scheme_id",
        "nav_date",
        "nav",
        F.row_number().over(scheme_window).alias("day_no"),
        covers_from.alias("covers_from"),
    )


def _summarize_price_history(prices_df: DataFrame) -> DataFrame:
    return prices_df.groupBy("scheme_id").agg(
        F.count("*").cast("int").alias("day_count"),
        F.max("nav_date").alias("last_date"),
        F.max_by("nav", "nav_date").alias("last_nav"),
    )


def _net_trades_by_price_day(
    trades_df: DataFrame, prices_df: DataFrame, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Net the trades of priced schemes per holding and first price day on or after the trade.

    Undated trades and trades before the price history map to day 1, collapsing years of history
    into one row. Trades after it map to `day_count + 1`. `is_booked` is true if a known client
    traded on the price day itself.
    """
    calendar_df = _number_price_days(prices_df).select(
        "scheme_id",
        "nav_date",
        "day_no",
        F.explode(F.sequence("covers_from", "nav_date")).alias("event_date"),
    )
    fallback_day = F.when(_on_or_before(F.col("last_date")), 1).otherwise(
        F.col("day_count") + 1
    )
    is_booked = (F.col("event_date") == F.col("nav_date")) & F.isnotnull("client_id")
    price_summary_df = _summarize_price_history(prices_df)
    row_id = (
        "trade_id" if "trade_id" in trades_df.columns else ("client_id", "event_date")
    )
    return (
        lookup_join(trades_df, price_summary_df, "scheme_id", row_id, how="inner")
        .join(calendar_df, ["scheme_id", "event_date"], "left")
        .groupBy(
            "client_id",
            *price_summary_df.columns,
            F.coalesce("day_no", fallback_day).alias("day_no"),
        )
        .agg(*_sum_deltas(*sum_cols), F.bool_or(is_booked).alias("is_booked"))
    )


def _with_running_position(net_trades_df: DataFrame) -> DataFrame:
    units, cost = _running_position("day_no")
    return net_trades_df.withColumns({"units_held": units, "cost_value": cost})


def _build_spans(positions_df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Convert each position to a span ending before the holding's next one; drop empty spans."""
    last_day = F.coalesce(
        F.lead("day_no").over(_holding_window("day_no")) - 1, "day_count"
    )
    return positions_df.select(
        *HOLDING_KEYS,
        "units_held",
        "cost_value",
        *sum_cols,
        "day_count",
        F.greatest("day_no", F.lit(1)).alias("first_day"),
        last_day.alias("last_day"),
    ).filter("first_day <= last_day")


def _join_prices_and_value(daily_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    return _with_valuation(
        lookup_join(
            daily_df,
            _number_price_days(prices_df),
            ["scheme_id", "day_no"],
            row_id=None,
        )
    )


def _with_valuation(holdings_df: DataFrame) -> DataFrame:
    valued_df = holdings_df.withColumn(
        "market_value", market_value("units_held", "nav")
    )
    return valued_df.withColumn("gain_loss", gain("market_value", "cost_value"))
