"""Data quality checks for rows dropped during cleaning and unresolved warehouse keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import or_zero
from foliospark.functions.text import case_when
from foliospark.operators.ranking import ranking_order, top_n
from foliospark.sources.feeds import FEEDS
from foliospark.sources.lake import Layer
from foliospark.sources.tables import Tables, from_rows, row_counts, union_all
from foliospark.warehouse.dimensions import DIMENSION_KEYS
from foliospark.warehouse.facts import FACT_KEYS, MEMBER_KEY_COLUMNS
from foliospark.warehouse.silver import has_key
from foliospark.warehouse.star import StarSchema

WAREHOUSE_KEYS = DIMENSION_KEYS | FACT_KEYS

# Maps each foreign key column name to the parent table it references.
PARENT_TABLES = {
    "advisor_id": "advisors",
    "client_id": "investors",
    "scheme_id": "schemes",
    "folio_id": "folios",
    "sip_id": "sip_registrations",
    "transaction_id": "purchases",
}


def reconcile_row_counts(raw_tables: Tables, silver: Tables) -> DataFrame:
    """Count the input, null-key, duplicate, invalid and output rows of each feed.

    Only key columns are read. Rows are counted in a separate query because metrics accumulated
    during the write would double-count retried tasks.
    """

    def select_keys(feed: str) -> DataFrame:
        key_cols = [
            F.col(key).alias(f"part_{i}") for i, key in enumerate(FEEDS[feed].keys)
        ]
        table_name_col = F.lit(feed).alias("table_name")
        return raw_tables[feed].select(
            table_name_col, has_key(feed).alias("has_key"), *key_cols
        )

    keys_df = union_all(map(select_keys, FEEDS), fill_missing=True)
    input_counts_df = (
        keys_df.groupBy(keys_df.columns)
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("rows_in"),
            F.sum(F.when(F.col("has_key"), F.col("count"))).alias("keyed_rows"),
            F.count_if("has_key").alias("distinct_keys"),
        )
    )
    return (
        row_counts(keys_df.sparkSession, {feed: silver[feed] for feed in FEEDS})
        .join(input_counts_df, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "rows_in",
            "rows_in - keyed_rows AS null_key_rows",
            "keyed_rows - distinct_keys AS repeated_rows",
            "distinct_keys - row_count AS rule_rows",
            "row_count AS rows_out",
        )
    )


def dangling_references(silver: Tables) -> DataFrame:
    """For each foreign key, count the silver rows where it is null or has no silver parent.

    Rows are aggregated by value before the join, so a skewed value is looked up only once.
    """
    foreign_keys = {
        feed: [
            name
            for name in silver[feed].columns
            if PARENT_TABLES.get(name, feed) != feed
        ]
        for feed in FEEDS
    }
    references_df = union_all(
        silver[feed].unpivot(
            [F.lit(feed).alias("table_name")], names, "column_name", "value"
        )
        for feed, names in foreign_keys.items()
        if names
    )
    parent_keys_df = union_all(
        silver[feed].selectExpr(
            f"'{key}' AS column_name", f"{key} AS value", "true AS known"
        )
        for key, feed in PARENT_TABLES.items()
    )
    is_dangling = F.col("value").isNotNull() & F.isnull("known")
    metrics = {
        "row_count": F.sum("count"),
        "null_rows": F.sum(F.when(F.isnull("value"), F.col("count"))),
        "dangling_rows": F.sum(F.when(is_dangling, F.col("count"))),
        "dangling_values": F.count_if(is_dangling),
    }
    metrics_df = (
        references_df.groupBy("table_name", "column_name", "value")
        .count()
        .join(parent_keys_df, ["column_name", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    foreign_keys_df = from_rows(
        references_df.sparkSession,
        [(feed, name) for feed, names in foreign_keys.items() for name in names],
        "table_name string, column_name string",
    )
    return foreign_keys_df.join(
        metrics_df, foreign_keys_df.columns, "left"
    ).withColumns({name: or_zero(name) for name in metrics})


def key_coverage(warehouse: Tables) -> DataFrame:
    """Return each table's row count, maximum key and count of fact rows with a null foreign key."""

    def compute_coverage(name: str) -> DataFrame:
        df = warehouse[name]
        foreign_keys = {*MEMBER_KEY_COLUMNS, "date_key"} if name in FACT_KEYS else set()
        null_checks = [
            f"{column} IS NULL" for column in df.columns if column in foreign_keys
        ]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(WAREHOUSE_KEYS[name]).cast("bigint").alias("max_key"),
            F.count_if(F.expr(" OR ".join(null_checks) or "false")).alias(
                "unresolved_rows"
            ),
        )

    return union_all(map(compute_coverage, WAREHOUSE_KEYS))


def check_table_status(warehouse: Layer) -> DataFrame:
    """Report each expected table as "ok", "empty" or "missing", and add a "total" summary row.

    Rows are counted eagerly, so the result reflects the warehouse at call time.
    """
    existing = [name for name in WAREHOUSE_KEYS if name in warehouse]
    counts = {
        row.table_name: row.row_count
        for row in warehouse.row_counts(existing).collect()
    }
    rows = [
        (name, "Fact" if name in FACT_KEYS else "Dimension", counts.get(name))
        for name in WAREHOUSE_KEYS
    ]
    overall_status = "ok" if all(count for _, _, count in rows) else "incomplete"
    status = case_when(
        [
            (F.col("table_type") == "All", overall_status),
            (F.isnull("row_count"), "missing"),
            (F.col("row_count") == 0, "empty"),
        ],
        default="ok",
    )
    return from_rows(
        warehouse.folder.spark,
        [*rows, ("total", "All", sum(counts.values()))],
        "table_name string, table_type string, row_count bigint",
    ).withColumn("status", status)


def top_advisors_by_aum(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the top `n` advisor names by AUM on the calendar's latest NAV date."""
    latest = star.latest(until=star.calendar.last_day)
    advisor_aum_df = (
        latest.holdings.filter(F.lit(latest.day in star.calendar))
        .groupBy("advisor_key")
        .agg(F.sum("market_value").alias("market_value"))
        .join(star.dimensions["dim_advisor"], "advisor_key")
        .groupBy("advisor_name")
        .agg(F.round(F.sum("market_value"), 2).alias("total_aum"))
    )
    return top_n(advisor_aum_df, ranking_order("total_aum", "advisor_name"), n)
