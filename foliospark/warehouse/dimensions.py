"""The six dimension tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.functions.dates import (
    Calendar,
    date_key,
    financial_year_label,
    financial_year_start,
)
from foliospark.functions.text import map_lookup
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import number_by_id
from foliospark.operators.ranking import ranking_order, first_per_group
from foliospark.sources.tables import LazyTables, Tables

# (surrogate key, business key) for each dimension sourced from the feeds.
MEMBER_DIMENSION_KEYS = {
    "dim_client": ("client_key", "client_id"),
    "dim_advisor": ("advisor_key", "advisor_id"),
    "dim_amc": ("amc_key", "amc_id"),
    "dim_scheme": ("scheme_key", "scheme_id"),
    "dim_goal": ("goal_key", "goal_id"),
}
DIMENSION_KEYS = {"dim_time": "date_key"} | {
    name: key for name, (key, _) in MEMBER_DIMENSION_KEYS.items()
}

# Maps scheme category to asset class.
ASSET_CLASSES = {
    "Equity": "Equity",
    "ELSS": "Equity",
    "Index": "Equity",
    "Debt": "Debt",
    "Liquid": "Debt",
    "Hybrid": "Hybrid",
}


def build_dimension_tables(
    spark: SparkSession,
    raw: Tables,
    silver: Tables,
    calendar: Calendar,
    dense_keys: bool = True,
) -> Tables:
    """Build all dimensions, assigning surrogate keys 1 to N in ascending business key order.

    Fund houses and goals have no dedicated feed. They are extracted from the `raw` tables so they
    are retained even if cleaning drops their scheme or client. If `dense_keys` is false, the
    business key serves as the surrogate key, which suffices when the schema is not persisted.
    """
    builders = {
        "dim_client": lambda: clients(silver["investors"]),
        "dim_advisor": lambda: advisors(silver["advisors"]),
        "dim_amc": lambda: get_latest_fund_houses(raw["schemes"]),
        "dim_scheme": lambda: schemes(
            silver["schemes"], get_latest_fund_houses(raw["schemes"])
        ),
        "dim_goal": lambda: goals(raw["investors"]),
    }

    def build_dimension(name: str) -> DataFrame:
        if name == "dim_time":
            return days(spark, calendar)
        surrogate_key, business_key = MEMBER_DIMENSION_KEYS[name]
        if dense_keys:
            return number_by_id(builders[name](), business_key, surrogate_key)
        return builders[name]().select(F.col(business_key).alias(surrogate_key), "*")

    return LazyTables(DIMENSION_KEYS, build_dimension)


def days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    day_count = (calendar.last_day - calendar.first_day).days + 1
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    year_start = financial_year_start(day, calendar.financial_year_first_month)
    return spark.range(day_count, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        financial_year_label(year_start).alias("financial_year"),
    )


def clients(investors_df: DataFrame) -> DataFrame:
    contact_cols = ["pan", "mobile", "email", "city", "state"]
    profile_cols = ["advisor_id", "risk_category", "risk_score", "onboarding_date"]
    return investors_df.select(
        "client_id", "client_name", "dob", *contact_cols, *profile_cols
    )


def advisors(advisors_df: DataFrame) -> DataFrame:
    branch_cols = ["branch_id", "branch_name", "city", "region_id", "region_name"]
    zone = F.col("region_name").alias("zone")
    return advisors_df.select(
        "advisor_id", "advisor_name", *branch_cols, zone, "joining_date", "status"
    )


def get_latest_fund_houses(raw_schemes_df: DataFrame) -> DataFrame:
    """Return each fund house with its most recently received name.

    Using an aggregation tells the optimizer that `amc_id` is unique, so it can eliminate the join
    from scheme queries that do not use the name.
    """
    name = F.trim("amc_name")
    age = F.expr("TIMESTAMP_NTZ '2000-01-01' - received_at")
    sort_key = F.when(name.isNotNull(), F.struct(age, name))
    return (
        raw_schemes_df.filter(F.col("amc_id").isNotNull())
        .groupBy("amc_id")
        .agg(F.min_by(name, sort_key).alias("amc_name"))
    )


def schemes(schemes_df: DataFrame, amc_df: DataFrame) -> DataFrame:
    return lookup_join(
        schemes_df.drop("amc_name"), amc_df, "amc_id", row_id="scheme_id"
    ).select(
        "scheme_id",
        "scheme_name",
        "amc_id",
        "amc_name",
        "category_id",
        "category_name",
        map_lookup("category_name", ASSET_CLASSES).alias("asset_class"),
        "risk_level",
        "expense_ratio",
    )


def goals(raw_investors_df: DataFrame) -> DataFrame:
    """Explode the goals of all raw investor rows and return the latest version of each."""
    goals_df = (
        raw_investors_df.select("received_at", F.inline("goals"))
        .filter(F.col("goal_id").isNotNull())
        .withColumn("goal_name", F.trim("goal_name"))
    )
    latest_first = ranking_order(
        "received_at", "goal_name", "target_amount", "target_date"
    )
    return first_per_group(goals_df, ["goal_id"], latest_first).drop("received_at")
