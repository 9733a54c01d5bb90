"""Money-weighted return (XIRR) per client."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import market_value
from foliospark.operators.joins import lookup_join
from foliospark.sources.tables import Tables
from foliospark.warehouse.holdings import client_trades

# Bisection bounds for the annual growth factor: from a 99% loss to a 1000% gain.
LOWEST_FACTOR, HIGHEST_FACTOR = 0.01, 11.0
BISECTION_ITERATIONS = 60


def compute_money_weighted_returns(silver: Tables, as_of: date) -> DataFrame:
    """Compute the `annual_factor` that compounds each client's cash flows to their `end_value`.

    Only schemes with a positive NAV on or before `as_of` are included. Cash flows are netted per
    client and day in Spark, so each collected array has at most one entry per calendar day.
    """
    latest_prices = (
        silver["nav_history"]
        .filter((F.col("nav") > 0) & (F.col("nav_date") <= as_of))
        .groupBy("scheme_id")
        .agg(F.max_by("nav", "nav_date").alias("nav"))
    )
    trades = client_trades(silver).filter(
        F.isnotnull("client_id") & (F.col("event_date") <= as_of)
    )
    cash_flow = F.struct(
        (F.datediff(F.lit(as_of), "event_date") / 365).alias("years"),
        F.col("paid").cast("double").alias("paid"),
    )
    client_flows = (
        lookup_join(trades, latest_prices, "scheme_id", row_id="trade_id", how="inner")
        .groupBy("client_id", "event_date")
        .agg(
            F.count_distinct("scheme_id").alias("flows"),
            F.sum("cost_delta").alias("paid"),
            F.sum(market_value("units_delta", "nav")).alias("value"),
        )
        .groupBy("client_id")
        .agg(
            F.sum("flows").alias("flow_count"),
            F.sum("value").cast("double").alias("end_value"),
            F.sort_array(F.collect_list(F.when(F.col("paid") != 0, cash_flow))).alias(
                "days"
            ),
        )
    )
    factor = F.arrow_udf(_solve_annual_factors, "double")(
        "end_value", "days.years", "days.paid"
    )
    return client_flows.select(
        "client_id", "flow_count", "end_value", factor.alias("annual_factor")
    )


def _solve_annual_factors(
    end_values: pa.Array, years: pa.Array, payments: pa.Array
) -> pa.Array:
    """Solve for each client's factor by vectorised bisection; null if no root is bracketed."""
    num_clients = len(end_values)
    end_value = end_values.to_numpy()
    client_idx = np.repeat(np.arange(num_clients), years.value_lengths().to_numpy())
    years_elapsed = years.flatten().to_numpy()
    amounts = payments.flatten().to_numpy()

    def residual_sign(factor: np.ndarray) -> np.ndarray:
        future_values = amounts * np.exp(years_elapsed * np.log(factor)[client_idx])
        return np.sign(end_value - np.bincount(client_idx, future_values, num_clients))

    low = np.full(num_clients, LOWEST_FACTOR)
    high = np.full(num_clients, HIGHEST_FACTOR)
    low_sign = residual_sign(low)
    has_root = low_sign * residual_sign(high) < 0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        is_root_above = residual_sign(mid) == low_sign
        low = np.where(is_root_above, mid, low)
        high = np.where(is_root_above, high, mid)
    return pa.array((low + high) / 2, mask=~has_root)
