"""Entry points that run each write job on a folder of feeds and report what was written.

Each job first writes its upstream layer, so it can run standalone. `target` is the root of the
output lake; if omitted, a temporary lake is used.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.marts.build import build_mart_tables, write_marts
from foliospark.plans.merges import ClientDimension, SilverTable
from foliospark.plans.refresh import (
    build_bronze_tables,
    read_validated_feeds,
    refresh,
    write_dimensions,
    write_facts,
)
from foliospark.plans.restatement import HOLDINGS_FEEDS, HoldingsTable
from foliospark.settings import CALENDAR, RUN_DATE
from foliospark.sources.feeds import FEEDS, read_feeds, read_input
from foliospark.sources.lake import Lake
from foliospark.sources.tables import union_all
from foliospark.warehouse import quality
from foliospark.warehouse.dimensions import build_dimension_tables
from foliospark.warehouse.facts import FactBuilder
from foliospark.warehouse.silver import build_silver_tables
from foliospark.warehouse.star import StoredStarSchema

log = logging.getLogger(__name__)

# Start dates of the second, third and fourth batches of the purchase history.
PURCHASE_DELIVERY_STARTS = (date(2025, 1, 1), date(2026, 1, 1), date(2026, 4, 1))


def raw_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Create the layers, validate the eleven feed schemas and load the feeds to raw unchanged."""
    lake = Lake.at(spark, target)
    lake.ensure_layers()
    lake.raw.write_all(read_validated_feeds(spark, folder))
    for layer in lake.list_layers():
        log.info(
            "layer %s holds: %s", layer, ", ".join(lake.layers[layer]) or "no tables"
        )
    return lake.raw.row_counts(FEEDS)


def bronze_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Copy every raw table to bronze with its ingest time and source system."""
    lake = Lake.at(spark, target)
    bronze = lake.bronze.write_all(
        build_bronze_tables(lake.raw.write_all(read_feeds(spark, folder)))
    )

    def summarize_table(name: str) -> DataFrame:
        bronze_df = bronze[name]
        return bronze_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(FEEDS[name].source_system).alias("source_system"),
            F.count("*").alias("row_count"),
            F.lit(len(bronze_df.columns)).alias("column_count"),
            F.count_distinct("_ingested_at").alias("ingest_times"),
        )

    return union_all(map(summarize_table, FEEDS))


def silver_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean every bronze table into silver and reconcile row counts, including dropped rows."""
    lake = Lake.at(spark, target)
    lake.bronze.write_all(build_bronze_tables(read_feeds(spark, folder)))
    return quality.reconcile_row_counts(
        lake.bronze, lake.silver.write_all(build_silver_tables(lake.bronze))
    )


def warehouse_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the six dimensions and five facts, and report key coverage and unresolved rows."""
    return quality.key_coverage(
        _build_lake_with_warehouse(spark, folder, target).warehouse
    )


def nightly_refresh_restart(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Simulate a restart: stop the refresh after the dimensions, resume, and return row counts."""
    root = Lake.at(spark, target).root.uri
    refresh(spark, folder, root, run_date, stop_after="dimensions")
    return refresh(spark, folder, root, run_date).row_counts()


def purchases_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batch_start_dates: Sequence[date] = PURCHASE_DELIVERY_STARTS,
    batch_order: Sequence[int] = (1, 3, 2, 4, 2),
) -> DataFrame:
    """Upsert the purchase history in batches, by default out of order and with one replayed.

    The `delivery` column holds the batch number of each purchase's latest version.
    """
    purchases_df = read_input(spark, folder, "purchases")
    batch_number = sum(
        ((~_received_before(day)).cast("int") for day in batch_start_dates), F.lit(1)
    )
    table = SilverTable(
        Lake.at(spark, target).root / "merged" / "purchases", "purchases"
    )
    for number in batch_order:
        table.merge(purchases_df.filter(batch_number == number))
    return cast_decimals_to_double(
        table.read().withColumn("delivery", batch_number).drop("received_at")
    )


def dim_client_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the client dimension as of `cutoff`, upsert all later rows, and report the changes."""
    investors_df = read_input(spark, folder, "investors")
    dimension = ClientDimension(Lake.at(spark, target).root / "merged" / "clients")
    dimension.merge(investors_df.filter(_received_before(cutoff)))
    version = dimension.merge(investors_df.filter(~_received_before(cutoff)))
    return dimension.read_with_change(version).select(
        "client_key", "client_id", "client_name", "pan", "email", "advisor_id", "change"
    )


def holdings_incremental_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = date(2026, 6, 1),
) -> DataFrame:
    """Load daily holdings as known at `cutoff`, merge all later rows, and report the changes."""
    feeds = read_feeds(spark, folder)
    table = HoldingsTable(Lake.at(spark, target).root / "merged" / "holdings")
    for batch_filter in (_received_before(cutoff), ~_received_before(cutoff)):
        version = table.merge(
            {feed: feeds[feed].filter(batch_filter) for feed in HOLDINGS_FEEDS}
        )
    return cast_decimals_to_double(table.daily_summary(version))


def _build_lake_with_warehouse(
    spark: SparkSession, folder: str, target: str | None
) -> Lake:
    lake = Lake.at(spark, target)
    write_dimensions(lake, read_feeds(spark, folder))
    write_facts(lake)
    return lake


def _build_lake_with_marts(
    spark: SparkSession, folder: str, target: str | None
) -> Lake:
    lake = Lake.at(spark, target)
    write_marts(lake, folder)
    return lake


def _received_before(cutoff: date) -> Column:
    return F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
