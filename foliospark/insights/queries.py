"""Analytics queries that run against a feed directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.insights.estimates import (
    estimate_investor_reach,
    estimate_portfolio_percentiles,
)
from foliospark.insights.households import assign_households
from foliospark.insights.lots import compute_fifo_costs
from foliospark.insights.reconciliation import reconcile_brokerage
from foliospark.insights.returns import compute_money_weighted_returns
from foliospark.insights.schedules import build_installment_schedule
from foliospark.marts.build import client_portfolios
from foliospark.settings import LAST_TRADING_DAY
from foliospark.warehouse.silver import read_silver
from foliospark.warehouse.star import read_star_schema


def sip_schedule(
    spark: SparkSession, feed_dir: str, end_date: date = LAST_TRADING_DAY
) -> DataFrame:
    """Return each active SIP's due dates and whether they were paid, underpaid or missed."""
    return cast_decimals_to_double(
        build_installment_schedule(read_silver(spark, feed_dir), end_date)
    )


def brokerage_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Classify commissions as unpaid, duplicated, out of range, missing a purchase, or valid."""
    return cast_decimals_to_double(reconcile_brokerage(read_silver(spark, feed_dir)))


def redemption_fifo_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the FIFO cost basis and proceeds of each redemption."""
    return cast_decimals_to_double(compute_fifo_costs(read_silver(spark, feed_dir)))


def client_money_weighted_return(
    spark: SparkSession, feed_dir: str, as_of: date = LAST_TRADING_DAY
) -> DataFrame:
    """Compute each client's annualized money-weighted return."""
    return compute_money_weighted_returns(read_silver(spark, feed_dir), as_of)


def investor_households(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Group clients into households by shared PAN, mobile number or email."""
    return assign_households(read_silver(spark, feed_dir)["investors"])


def approx_investor_reach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate distinct paying clients per scheme and financial year, with subtotals."""
    return estimate_investor_reach(read_silver(spark, feed_dir))


def approx_portfolio_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate percentiles of portfolio value and gain per risk category."""
    star = read_star_schema(spark, feed_dir)
    return estimate_portfolio_percentiles(
        client_portfolios(star), star.dimensions["dim_client"]
    )
