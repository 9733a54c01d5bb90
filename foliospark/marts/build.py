"""Data mart definitions.

Each mart aggregates facts by their integer keys before joining dimension names. This reduces
skewed clients, advisors and schemes ahead of the shuffle and avoids shuffling string columns with
fact rows.
"""

import logging
from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.functions.exact import (
    gain,
    gain_percent,
    market_value,
    or_zero,
    rounded_ratio,
    sum_or_zero,
)
from foliospark.marts.catalog import MARTS
from foliospark.operators.joins import lookup_join
from foliospark.settings import RUN_DATE
from foliospark.sources.feeds import FEEDS, read_feeds
from foliospark.sources.lake import Lake
from foliospark.sources.tables import LazyTables, Tables, union_all
from foliospark.warehouse.facts import COMMISSION_FEEDS
from foliospark.warehouse.silver import (
    build_silver_tables,
    build_silver_tables_for_write,
)
from foliospark.warehouse.star import (
    VALUATION_FEEDS,
    LazyStarSchema,
    StarSchema,
    read_star_schema,
)

log = logging.getLogger(__name__)

# Feeds each mart reads in addition to the latest holdings, which all but two marts share.
FEEDS_BY_MART = {
    "client": ("investors", "advisors"),
    "advisor": (
        *COMMISSION_FEEDS,
        "sip_registrations",
        "folios",
        "investors",
        "advisors",
    ),
    "scheme": ("schemes",),
    "revenue": (*COMMISSION_FEEDS, "advisors"),
    "sip": ("sip_installments", "sip_registrations", "folios", "investors", "schemes"),
    "redemption": ("redemptions", "folios", "investors", "schemes"),
    "amc": ("schemes",),
    "executive": (
        *COMMISSION_FEEDS,
        "purchases",
        "redemptions",
        "sip_registrations",
        "investors",
        "advisors",
    ),
}
MARTS_WITHOUT_VALUATION = ("revenue", "redemption")


def build_mart_tables(star: StarSchema, run_date: date = RUN_DATE) -> Tables:
    """Build the eight marts lazily from a star schema, keyed by short name."""
    builders = {
        "client": client_portfolios,
        "advisor": advisor_performance,
        "scheme": scheme_performance,
        "revenue": monthly_revenue,
        "sip": sip_analytics,
        "redemption": redemption_analytics,
        "amc": amc_business,
        "executive": lambda star_schema: executive_dashboard(star_schema, run_date),
    }
    return LazyTables(MARTS, lambda name: builders[name](star))


def read_marts(spark: SparkSession, folder: str) -> Tables:
    """Return marts built lazily from the feeds in `folder`."""
    return build_mart_tables(read_star_schema(spark, folder))


def write_marts(
    lake: Lake, folder: str, names: Collection[str] = tuple(MARTS)
) -> StarSchema:
    """Write marts from the feeds in `folder` without building a warehouse; return the star schema.

    Feeds used more than once by these marts are cleaned once and persisted to the silver layer.
    """
    feeds = read_feeds(lake.spark, folder)
    usage_counts = Counter(feed for name in names for feed in FEEDS_BY_MART[name])
    if any(name not in MARTS_WITHOUT_VALUATION for name in names):
        usage_counts.update(VALUATION_FEEDS)
    lazy_silver = build_silver_tables(feeds)
    shared_feeds = [feed for feed in FEEDS if usage_counts[feed] > 1]
    persisted_silver = lake.silver.write_all(
        build_silver_tables_for_write(feeds), shared_feeds
    )
    silver = LazyTables(
        FEEDS,
        lambda feed: (
            persisted_silver[feed] if usage_counts[feed] > 1 else lazy_silver[feed]
        ),
    )
    star = LazyStarSchema(lake.spark, feeds, silver)
    lake.mart.write_all(build_mart_tables(star), names)
    return star


def materialize_marts(
    spark: SparkSession, folder: str, names: Collection[str] = tuple(MARTS)
) -> Tables:
    """Materialize the named marts in a temporary lake, for jobs that read them repeatedly."""
    lake = Lake.at(spark, None)
    write_marts(lake, folder, names)
    return lake.mart


def client_portfolios(star: StarSchema) -> DataFrame:
    """Summarize each client's portfolio as of the latest valuation date.

    Holdings of unknown clients are grouped into one row with a null client.
    """
    totals = _aggregate_holdings(
        star.latest().holdings, ["client_key", "advisor_key"], "scheme_key"
    )
    clients = totals.join(_get_dimension_names(star, "client"), "client_key", "left")
    enriched_df = lookup_join(
        clients,
        _get_dimension_names(star, "advisor"),
        "advisor_key",
        row_id="client_key",
    )
    return _with_valuation_date(
        star,
        enriched_df.select(
            "client_id",
            "client_name",
            "advisor_name",
            F.col("cost").alias("total_investment"),
            F.col("value").alias("current_value"),
            gain("value", "cost").alias("gain_loss"),
            gain_percent("value", "cost").alias("gain_percent"),
            F.col("active").alias("active_scheme_count"),
            F.col("units").alias("total_units"),
        ),
    )


def advisor_performance(star: StarSchema) -> DataFrame:
    """Return each advisor's latest client count and AUM, all-time commission and active SIPs."""
    holding_totals = (
        star.latest()
        .holdings.groupBy("advisor_key")
        .agg(
            F.sum("market_value").alias("value"),
            F.count_distinct("client_key").alias("clients"),
        )
    )
    commission_totals = (
        star.events("fact_commissions", "advisor_key")
        .groupBy("advisor_key")
        .agg(F.sum("commission_amount").alias("earned"))
    )
    sip_counts = (
        star.active_plans("advisor_key")
        .groupBy("advisor_key")
        .agg(F.count("*").alias("plans"))
    )
    advisors = _get_dimension_names(star, "advisor")
    for metrics_df in (holding_totals, commission_totals, sip_counts):
        advisors = advisors.join(metrics_df, "advisor_key", "left")
    return _with_valuation_date(
        star,
        advisors.select(
            "advisor_id",
            "advisor_name",
            or_zero("clients").alias("total_clients"),
            or_zero("value").alias("total_aum"),
            or_zero("earned").alias("total_commission"),
            or_zero("earned").alias("total_revenue"),
            or_zero(rounded_ratio(F.col("value"), F.col("clients"), 2)).alias(
                "average_client_aum"
            ),
            or_zero("plans").alias("active_sip_count"),
        ),
    )


def scheme_performance(star: StarSchema) -> DataFrame:
    """Return each scheme's investor count, AUM and return on cost at the latest valuation date."""
    totals = _aggregate_holdings(star.latest().holdings, ["scheme_key"], "client_key")
    schemes = star.dimensions["dim_scheme"].join(totals, "scheme_key", "left")
    return _with_valuation_date(
        star,
        schemes.select(
            "scheme_id",
            "scheme_name",
            "amc_name",
            "category_name",
            or_zero("active").alias("investor_count"),
            or_zero("value").alias("total_aum"),
            or_zero(gain_percent("value", "cost")).alias("average_return"),
            or_zero("units").alias("units_held"),
            F.col("price").alias("latest_nav"),
        ),
    )


def amc_business(star: StarSchema) -> DataFrame:
    """Return each AMC's latest AUM, investor count, scheme count and return on cost."""
    scheme_to_amc = star.dimensions["dim_scheme"].select("scheme_key", "amc_id")
    holdings = lookup_join(
        star.latest().holdings, scheme_to_amc, "scheme_key", row_id="client_key"
    )
    return (
        star.dimensions["dim_amc"]
        .join(_aggregate_holdings(holdings, ["amc_id"], "client_key"), "amc_id", "left")
        .join(scheme_to_amc.groupBy("amc_id").count(), "amc_id", "left")
        .select(
            "amc_id",
            "amc_name",
            or_zero("value").alias("total_aum"),
            or_zero("active").alias("investor_count"),
            or_zero("count").alias("scheme_count"),
            or_zero(gain_percent("value", "cost")).alias("average_return"),
        )
    )


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Aggregate upfront and trail commission by advisor and month."""
    amounts = revenue_amounts()
    totals = (
        star.events("fact_commissions", "advisor_key")
        .groupBy(
            "advisor_key",
            star.calendar.year().alias("year"),
            star.calendar.month().alias("month"),
        )
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    )
    return totals.join(
        _get_dimension_names(star, "advisor"), "advisor_key", "left"
    ).select("advisor_id", "advisor_name", "month", "year", *amounts)


def revenue_amounts() -> dict[str, Column]:
    """Return expressions for a commission row's contribution to each revenue metric."""
    amount = F.col("commission_amount")
    commission_type = F.col("commission_type")
    return {
        "brokerage_amount": F.when(commission_type == "BROKERAGE", amount).otherwise(0),
        "trail_commission": F.when(commission_type == "TRAIL", amount).otherwise(0),
        "total_revenue": amount,
    }


def sip_analytics(star: StarSchema) -> DataFrame:
    """Aggregate SIP installments by client and scheme.

    Units are valued at the latest NAV without deducting redemptions.
    """
    installment_totals = (
        star.events("fact_sip_installments", "client_key", "scheme_key")
        .groupBy("client_key", "scheme_key")
        .agg(
            F.count("*").alias("installment_count"),
            F.sum("installment_amount").alias("total_sip_amount"),
            F.sum("units").alias("total_units"),
        )
        .join(_get_dimension_names(star, "client"), "client_key", "left")
    )
    latest_navs = (
        star.latest()
        .holdings.groupBy("scheme_key")
        .agg(F.max("latest_nav").alias("latest_nav"))
    )
    schemes = _get_dimension_names(star, "scheme").join(
        latest_navs, "scheme_key", "left"
    )
    return lookup_join(
        installment_totals, schemes, "scheme_key", row_id="client_key"
    ).select(
        "client_id",
        "client_name",
        "scheme_id",
        "scheme_name",
        "installment_count",
        "total_sip_amount",
        "total_units",
        "latest_nav",
        F.round(market_value("total_units", "latest_nav"), 2).alias("current_value"),
    )


def redemption_analytics(star: StarSchema) -> DataFrame:
    """Aggregate redemptions by client, scheme name and month, combining same-named schemes."""
    redemptions = star.events("fact_redemptions", "client_key", "scheme_key")
    period_cols = {
        "redemption_month": star.calendar.month(),
        "redemption_year": star.calendar.year(),
    }
    metrics = {
        "redemption_count": F.count("*"),
        "redeemed_amount": F.sum("redeemed_amount"),
        "redeemed_units": F.sum("redeemed_units"),
    }
    return (
        lookup_join(
            redemptions,
            _get_dimension_names(star, "scheme"),
            "scheme_key",
            row_id="redemption_id",
        )
        .withColumns(period_cols)
        .groupBy("client_key", "scheme_name", *period_cols)
        .agg(*[agg_expr.alias(name) for name, agg_expr in metrics.items()])
        .join(_get_dimension_names(star, "client"), "client_key", "left")
        .select("client_id", "client_name", "scheme_name", *metrics, *period_cols)
    )


def executive_dashboard(star: StarSchema, run_date: date) -> DataFrame:
    """Combine per-source aggregates into a single row of firm-wide metrics."""
    holdings = star.latest().holdings
    row_count = F.count("*")
    metrics = {
        "total_clients": (star.dimensions["dim_client"], row_count),
        "total_advisors": (
            star.dimensions["dim_advisor"].filter("status = 'ACTIVE'"),
            row_count,
        ),
        "total_aum": (holdings, F.sum("market_value")),
        "total_investment": (star.events("fact_transactions"), F.sum("amount")),
        "total_redemption": (star.events("fact_redemptions"), F.sum("redeemed_amount")),
        "total_revenue": (star.events("fact_commissions"), F.sum("commission_amount")),
        "active_sips": (star.active_plans(), row_count),
        "active_schemes": (
            holdings.filter("units_held > 0").select("scheme_key").distinct(),
            row_count,
        ),
    }
    metric_dfs = [
        source_df.agg(agg_expr.alias(name))
        for name, (source_df, agg_expr) in metrics.items()
    ]
    return union_all(metric_dfs, fill_missing=True).agg(
        *[sum_or_zero(name).alias(name) for name in metrics],
        F.lit(run_date).alias("dashboard_date"),
    )


def _aggregate_holdings(
    holdings: DataFrame, keys: list[str], distinct_col: str
) -> DataFrame:
    """Aggregate holdings by `keys`; `active` counts distinct `distinct_col` values with units."""
    return holdings.groupBy(*keys).agg(
        F.sum("cost_value").alias("cost"),
        F.sum("market_value").alias("value"),
        F.sum("units_held").alias("units"),
        F.max("latest_nav").alias("price"),
        F.count_distinct(F.when(F.col("units_held") > 0, F.col(distinct_col))).alias(
            "active"
        ),
    )


def _get_dimension_names(star: StarSchema, dimension: str) -> DataFrame:
    columns = [f"{dimension}_{suffix}" for suffix in ("key", "id", "name")]
    return star.dimensions[f"dim_{dimension}"].select(columns)


def _with_valuation_date(star: StarSchema, mart_df: DataFrame) -> DataFrame:
    """Add the valuation date column; return no rows if the date is outside the calendar."""
    valuation_date = star.latest().day
    result_df = mart_df.withColumn(
        "last_updated_date", F.lit(valuation_date).cast("date")
    )
    if valuation_date and valuation_date not in star.calendar:
        log.warning(
            "a mart stays empty: the last price day, %s, is outside the calendar from %s to %s",
            valuation_date,
            star.calendar.first_day,
            star.calendar.last_day,
        )
    return (
        result_df if valuation_date in star.calendar else result_df.filter(F.lit(False))
    )
