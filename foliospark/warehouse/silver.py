"""Silver layer: deduplicate and validate each feed, leaving one row per business key.

Feeds contain duplicates, re-sends and corrections. The most recently received record is the current
version. Validation runs after deduplication, so a correction that cancels a trade removes the trade
instead of falling back to the older version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.operators.joins import split_by_bloom_filter
from foliospark.operators.sizing import fits_broadcast
from foliospark.sources.feeds import FEEDS, read_feeds
from foliospark.sources.tables import LazyTables, Tables
from foliospark.warehouse.bronze import LINEAGE_COLUMNS

# Goals are versioned separately, and their dimension is built from all raw rows.
EXCLUDED_COLUMNS = (*LINEAGE_COLUMNS, "goals")

CASE_NORMALIZERS = {
    "investors": {"pan": F.upper, "email": F.lower},
    "advisors": {"status": F.upper},
}

# Predicates that the latest version must satisfy to be kept; a null result fails validation.
VALIDATION_RULES = {
    "investors": "length(pan) = 10",
    "schemes": "expense_ratio > 0 AND expense_ratio < 10",
    "purchases": "amount > 0 AND units > 0 AND nav > 0",
    "sip_installments": "installment_amount > 0 AND units > 0",
    "redemptions": "redeemed_units > 0 AND redeemed_amount > 0",
}


def read_silver(spark: SparkSession, folder: str) -> Tables:
    """Lazily build silver tables from the feeds in `folder`."""
    return build_silver_tables(read_feeds(spark, folder))


def build_silver_tables(raw_tables: Tables) -> Tables:
    """Return the cleaned version of every raw or bronze table."""
    return LazyTables(FEEDS, lambda feed: clean(raw_tables[feed], feed))


def build_silver_tables_for_write(raw_tables: Tables) -> Tables:
    """Like `build_silver_tables`, but deduplicate with `get_latest_versions_for_write`.

    Accessing a large table triggers a Spark job immediately.
    """
    return LazyTables(
        FEEDS,
        lambda feed: normalize_and_filter_valid(
            get_latest_versions_for_write(raw_tables[feed], feed), feed
        ),
    )


def clean(df: DataFrame, feed: str) -> DataFrame:
    return normalize_and_filter_valid(get_latest_versions(df, feed), feed)


def get_latest_versions(df: DataFrame, feed: str) -> DataFrame:
    """Return the latest version of each non-null key, trimmed but not validated.

    Spark selects the top row per key within each task before the shuffle, so even a skewed key
    shuffles only one row per task.
    """
    keyed_df = trim_strings(df.filter(has_key(feed)))
    columns = [column for column in df.columns if column not in EXCLUDED_COLUMNS]
    row_number_expr = f"row_number() OVER ({version_window(feed, columns)}) AS _place"
    return (
        keyed_df.selectExpr(*columns, row_number_expr)
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_versions_for_write(df: DataFrame, feed: str) -> DataFrame:
    """Like `get_latest_versions`, but optimised for data that is about to be written.

    For a large feed, keys are counted eagerly first so that only rows with duplicate keys need
    to be shuffled.
    """
    if fits_broadcast(df):
        return get_latest_versions(df, feed)
    keyed_df = trim_strings(df.filter(has_key(feed)))
    keys = FEEDS[feed].keys
    unique_df, candidates_df = split_by_bloom_filter(
        keyed_df, keyed_df.groupBy(*keys).count().filter("count > 1"), keys
    )
    latest_df = get_latest_versions(candidates_df, feed)
    return unique_df.select(latest_df.columns).union(latest_df)


def normalize_and_filter_valid(df: DataFrame, feed: str) -> DataFrame:
    """Standardise letter case and keep the rows that pass the feed's validation rule."""
    if feed in CASE_NORMALIZERS:
        df = df.withColumns(
            {
                column: normalize(column)
                for column, normalize in CASE_NORMALIZERS[feed].items()
            }
        )
    return df.filter(VALIDATION_RULES[feed]) if feed in VALIDATION_RULES else df


def version_window(feed: str, columns: Sequence[str]) -> str:
    """Return a SQL window spec that orders each key's versions from latest to earliest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    keys = FEEDS[feed].keys
    tiebreakers = [
        f"{column} NULLS LAST"
        for column in columns
        if column not in (*keys, "received_at")
    ]
    return f"PARTITION BY {', '.join(keys)} ORDER BY received_at DESC, {', '.join(tiebreakers)}"


def has_key(feed: str) -> Column:
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in FEEDS[feed].keys))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from top-level string columns."""
    return df.selectExpr(
        [
            f"trim({name}) AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        ]
    )


def active_plans(silver: Tables) -> DataFrame:
    """Return active SIP registrations. The status comparison is case-sensitive."""
    return silver["sip_registrations"].filter(F.col("status") == "ACTIVE")
