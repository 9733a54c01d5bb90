"""Build marts, dashboard datasets and lookups directly from a folder of feeds.

Functions that take a `target` overwrite their mart in the lake at that location (a temporary lake
by default) and return the written rows. Metrics are stored as exact decimals and returned as
doubles.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.marts import dashboards
from foliospark.marts.build import build_mart_tables, read_marts, materialize_marts
from foliospark.marts.catalog import ENTITY_MARTS
from foliospark.settings import RUN_DATE
from foliospark.sources.lake import Lake
from foliospark.warehouse.star import read_star_schema

ADVISOR_SEARCH_TERMS = ("Desk", "vrek", "VREK", "D'", "É")


def mart_client_portfolio_summary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each client's cost, value, gain and active schemes at the latest valuation date."""
    return _write_mart(spark, folder, "client", target)


def mart_advisor_performance(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each advisor's client count, AUM, commission and active SIP count."""
    return _write_mart(spark, folder, "advisor", target)


def mart_scheme_performance(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each scheme's latest investor count, AUM, units and return on cost."""
    return _write_mart(spark, folder, "scheme", target)


def mart_revenue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return upfront and trail commission by advisor and month."""
    return _write_mart(spark, folder, "revenue", target)


def mart_sip_analytics(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return SIP installment totals and their current value by client and scheme."""
    return _write_mart(spark, folder, "sip", target)


def mart_redemption_analytics(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return redemption totals by client, scheme name and month."""
    return _write_mart(spark, folder, "redemption", target)


def mart_amc_business(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each AMC's AUM, investor count, scheme count and return on cost."""
    return _write_mart(spark, folder, "amc", target)


def mart_executive_dashboard(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return a single row of firm-wide metrics."""
    return _write_mart(spark, folder, "executive", target, run_date)


def dash_executive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total AUM, purchases, redemptions and revenue, unpivoted into four rows."""
    return dashboards.executive_totals(read_marts(spark, folder)["executive"])


def dash_client_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten portfolios by value, and the top and bottom ten by percentage gain."""
    marts = materialize_marts(spark, folder, ["client"])
    leaderboards = dashboards.union_leaderboards(
        marts, dashboards.CLIENT_LEADERBOARDS, dashboards.entity_board
    )
    return leaderboards.withColumnsRenamed(
        {"entity_id": "client_id", "name": "client_name"}
    )


def dash_gain_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count portfolios by gain in bins of five percentage points."""
    return dashboards.gain_histogram(read_marts(spark, folder)["client"])


def dash_client_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return every portfolio with its rank by value, for pagination."""
    return cast_decimals_to_double(
        dashboards.rank_clients_by_value(read_marts(spark, folder)["client"])
    )


def dash_client_diversification(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients by number of active schemes."""
    return dashboards.diversification(read_marts(spark, folder)["client"])


def dash_advisor_scheme_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return leaderboards for advisors (AUM, revenue, SIPs) and schemes (AUM, best/worst return)."""
    marts = materialize_marts(spark, folder, ["advisor", "scheme"])
    leaderboards = dashboards.ADVISOR_AND_SCHEME_LEADERBOARDS
    return dashboards.union_leaderboards(marts, leaderboards, dashboards.entity_board)


def dash_category_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Return AUM by scheme category."""
    return cast_decimals_to_double(
        dashboards.category_assets(read_marts(spark, folder)["scheme"])
    )


def dash_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return firm-wide upfront and trail commission by month."""
    return cast_decimals_to_double(
        dashboards.revenue_trend(read_marts(spark, folder)["revenue"])
    )


def dash_flow_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return leaderboards for revenue, SIP inflow, SIP value and redemptions."""
    marts = materialize_marts(spark, folder, ["revenue", "sip", "redemption"])
    return dashboards.union_leaderboards(
        marts, dashboards.FLOW_LEADERBOARDS, dashboards.flow_board
    )


def dash_redemption_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return redemption amount and count by month."""
    redemptions = dashboards.get_redemption_details(read_star_schema(spark, folder))
    return cast_decimals_to_double(dashboards.redemption_trend(redemptions))


def dash_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return SIP inflow, redemption outflow and net flow by month."""
    star = read_star_schema(spark, folder)
    return cast_decimals_to_double(
        dashboards.net_flow(star, dashboards.get_redemption_details(star))
    )


def _write_mart(
    spark: SparkSession,
    folder: str,
    name: str,
    target: str | None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    mart_df = build_mart_tables(read_star_schema(spark, folder), run_date)[name]
    return cast_decimals_to_double(Lake.at(spark, target).mart.write(name, mart_df))
