"""Entry points that build warehouse tables directly from a folder of feeds.

Functions that take a `target` overwrite their table in the lake at that location (a temporary lake
by default) and return the written rows. Measures are stored as decimals and returned as doubles.
"""

from pyspark.sql import DataFrame, SparkSession

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.settings import CALENDAR, LAST_TRADING_DAY
from foliospark.sources.feeds import read_feeds
from foliospark.sources.lake import Lake
from foliospark.sources.tables import Tables
from foliospark.warehouse import holdings, quality
from foliospark.warehouse.dimensions import build_dimension_tables
from foliospark.warehouse.facts import FactBuilder
from foliospark.warehouse.silver import build_silver_tables, read_silver
from foliospark.warehouse.star import read_star_schema


def silver_advisors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the latest record for each advisor, with the status in upper case."""
    return _write_silver(spark, folder, "advisors", target)


def silver_investors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each client's latest record if its PAN (tax ID) is valid; goals are not returned."""
    return _write_silver(spark, folder, "investors", target).drop("goals")


def silver_schemes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each scheme's latest record if its expense ratio is in the valid range."""
    return _write_silver(spark, folder, "schemes", target)


def silver_installments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each SIP installment's latest record if its amount and units are positive."""
    return _write_silver(spark, folder, "sip_installments", target)


def silver_redemptions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each redemption's latest record if its units and amount are positive."""
    return _write_silver(spark, folder, "redemptions", target)


def silver_purchases(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each purchase's latest record if it passes validation."""
    return _write_silver(spark, folder, "purchases", target)


def silver_nav_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the latest NAV record for each scheme and date."""
    return _write_silver(spark, folder, "nav_history", target)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and unmatched values per foreign key, to explain null keys in the fact tables."""
    return quality.dangling_references(read_silver(spark, folder))


def dim_client(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the client dimension with standardised contact data, address and risk profile."""
    return _write_dimension(spark, folder, "dim_client", target)


def dim_advisor(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the advisor dimension with branch, region and zone."""
    return _write_dimension(spark, folder, "dim_advisor", target)


def dim_amc(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the AMC dimension with every fund house that has ever appeared in the scheme feed."""
    return _write_dimension(spark, folder, "dim_amc", target)


def dim_scheme(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the scheme dimension with fund house, category and asset class."""
    return _write_dimension(spark, folder, "dim_scheme", target)


def dim_goal(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the goal dimension from the savings goals nested in the client feed."""
    return _write_dimension(spark, folder, "dim_goal", target)


def fact_transactions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write purchases with their client, advisor, scheme and date keys."""
    return _write_fact(spark, folder, "fact_transactions", target)


def fact_sip_installments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write SIP installments, with dimension keys resolved through each SIP's registration."""
    return _write_fact(spark, folder, "fact_sip_installments", target)


def fact_redemptions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write redemptions with their client, advisor, scheme and date keys."""
    return _write_fact(spark, folder, "fact_redemptions", target)


def fact_commissions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write commissions with deterministic surrogate keys, numbering upfront before trail."""
    return _write_fact(spark, folder, "fact_commissions", target)


def fact_portfolio_aum(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write booked units, cost, value and gain per client, scheme and NAV date."""
    return _write_fact(spark, folder, "fact_portfolio_aum", target)


def position_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily net trades with cumulative units and cost per client and scheme."""
    return cast_decimals_to_double(holdings.position_ledger(read_silver(spark, folder)))


def daily_holdings_carry_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily holdings, including trades made on dates without a NAV."""
    silver = read_silver(spark, folder)
    trades_df = holdings.client_trades(silver)
    return cast_decimals_to_double(
        holdings.daily_holdings(trades_df, silver["nav_history"])
    )


def portfolio_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's portfolio on six snapshot dates 30 days apart."""
    dates = holdings.snapshot_dates(LAST_TRADING_DAY)
    return cast_decimals_to_double(
        holdings.portfolio_snapshots(read_silver(spark, folder), dates)
    )


def advisor_aum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten advisors by AUM, as a spot check that exercises every layer."""
    return cast_decimals_to_double(
        quality.top_advisors_by_aum(read_star_schema(spark, folder))
    )


def _write_silver(
    spark: SparkSession, folder: str, feed: str, target: str | None
) -> DataFrame:
    written_df = Lake.at(spark, target).silver.write(
        feed, read_silver(spark, folder)[feed]
    )
    return cast_decimals_to_double(written_df.drop("received_at"))


def _write_dimension(
    spark: SparkSession, folder: str, name: str, target: str | None
) -> DataFrame:
    warehouse = Lake.at(spark, target).warehouse
    return cast_decimals_to_double(
        warehouse.write(name, _build_dimensions(spark, folder)[name])
    )


def _write_fact(
    spark: SparkSession, folder: str, name: str, target: str | None
) -> DataFrame:
    """Write the dimensions that a fact table references, then the fact table itself."""
    dim_names = ["dim_advisor", "dim_scheme"]
    if name != "fact_commissions":
        dim_names.append("dim_client")
    warehouse = Lake.at(spark, target).warehouse.write_all(
        _build_dimensions(spark, folder), dim_names
    )
    facts = FactBuilder(read_silver(spark, folder), warehouse).tables()
    return cast_decimals_to_double(warehouse.write(name, facts[name]))


def _build_dimensions(spark: SparkSession, folder: str) -> Tables:
    feeds = read_feeds(spark, folder)
    return build_dimension_tables(spark, feeds, build_silver_tables(feeds), CALENDAR)
