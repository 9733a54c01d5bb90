"""Approximate aggregates that use mergeable sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.dates import financial_year_label, financial_year_start
from foliospark.sources.tables import Tables
from foliospark.warehouse.holdings import client_trades

# 2**14 registers give a standard error of about 0.8 %.
HLL_LG_CONFIG_K = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def estimate_investor_reach(silver: Tables) -> DataFrame:
    """Estimate distinct paying clients per scheme and financial year; null marks a subtotal.

    One HyperLogLog sketch is built per scheme and year, and subtotals merge those sketches.
    """
    payments = client_trades(silver, ["purchases", "sip_installments"])
    sketch = F.hll_sketch_agg("client_id", HLL_LG_CONFIG_K)
    return (
        payments.dropna(subset=["client_id", "scheme_id", "event_date"])
        .groupBy("scheme_id", financial_year_start("event_date").alias("year"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        .withColumn("financial_year", financial_year_label(F.col("year")))
        .cube("scheme_id", "financial_year")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("investor_estimate"),
        )
    )


def estimate_portfolio_percentiles(
    portfolios: DataFrame, clients: DataFrame
) -> DataFrame:
    """Estimate value and gain percentiles by risk category for clients with positive investment."""
    metrics = [
        F.col(name).cast("double").alias(name)
        for name in ("current_value", "gain_percent")
    ]
    estimates = F.percentile_approx(
        "value", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        portfolios.filter("total_investment > 0")
        .join(clients.select("client_id", "risk_category"), "client_id")
        .unpivot("risk_category", metrics, "metric", "value")
        .dropna(subset=["value"])
        .groupBy("risk_category", "metric")
        .agg(F.count("*").alias("client_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("no", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(PERCENTILES)), "no"))
        .select("risk_category", "metric", "percentile", "client_count", "estimate")
    )
