"""Source Parquet feeds and their declared schemas."""

from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliospark.sources.folders import Folder
from foliospark.sources.tables import LazyTables, Tables

BATCH_BYTES_CONF = "spark.foliospark.streamBatchBytes"
DEFAULT_BATCH_BYTES = str(32 * 2**30)


class FeedError(ValueError):
    """Raised when a feed is missing or doesn't match its declared schema."""


@dataclass(frozen=True)
class Feed:
    """A source table definition: source system, business key and schema."""

    source_system: str
    keys: tuple[str, ...]
    schema: str


FEEDS = {
    "advisors": Feed(
        "advisor_management",
        ("advisor_id",),
        """advisor_id bigint, advisor_name string, branch_id bigint, branch_name string,
        city string, region_id bigint, region_name string, joining_date date, status string,
        received_at timestamp_ntz""",
    ),
    "investors": Feed(
        "client_management",
        ("client_id",),
        """client_id bigint, client_name string, dob date, pan string, mobile string,
        email string, advisor_id bigint, onboarding_date date, address_line string, city string,
        state string, pincode string, risk_category string, risk_score bigint,
        received_at timestamp_ntz,
        goals array<struct<
            goal_id bigint, goal_name string, target_amount decimal(18,2), target_date date>>""",
    ),
    "schemes": Feed(
        "scheme_management",
        ("scheme_id",),
        """scheme_id bigint, scheme_name string, amc_id bigint, amc_name string,
        category_id bigint, category_name string, risk_level string, expense_ratio decimal(18,2),
        received_at timestamp_ntz""",
    ),
    "folios": Feed(
        "transaction_management",
        ("folio_id",),
        """folio_id bigint, client_id bigint, amc_id bigint, opened_date date,
        received_at timestamp_ntz""",
    ),
    "purchases": Feed(
        "transaction_management",
        ("transaction_id",),
        """transaction_id bigint, folio_id bigint, scheme_id bigint, transaction_date date,
        transaction_type string, amount decimal(18,2), units decimal(18,4), nav decimal(18,4),
        received_at timestamp_ntz""",
    ),
    "redemptions": Feed(
        "transaction_management",
        ("redemption_id",),
        """redemption_id bigint, folio_id bigint, scheme_id bigint, redemption_date date,
        redeemed_units decimal(18,4), nav decimal(18,4), redeemed_amount decimal(18,2),
        received_at timestamp_ntz""",
    ),
    "sip_registrations": Feed(
        "sip_management",
        ("sip_id",),
        """sip_id bigint, folio_id bigint, scheme_id bigint, sip_amount decimal(18,2),
        start_date date, frequency string, status string, received_at timestamp_ntz""",
    ),
    "sip_installments": Feed(
        "sip_management",
        ("sip_installment_id",),
        """sip_installment_id bigint, sip_id bigint, installment_date date,
        installment_amount decimal(18,2), units decimal(18,4), nav decimal(18,4),
        received_at timestamp_ntz""",
    ),
    "nav_history": Feed(
        "revenue_management",
        ("scheme_id", "nav_date"),
        "scheme_id bigint, nav_date date, nav decimal(18,4), received_at timestamp_ntz",
    ),
    "brokerage": Feed(
        "revenue_management",
        ("brokerage_id",),
        """brokerage_id bigint, transaction_id bigint, advisor_id bigint, scheme_id bigint,
        commission_date date, commission_amount decimal(18,2), received_at timestamp_ntz""",
    ),
    "trail_commissions": Feed(
        "revenue_management",
        ("trail_commission_id",),
        """trail_commission_id bigint, advisor_id bigint, scheme_id bigint, commission_month date,
        commission_amount decimal(18,2), received_at timestamp_ntz""",
    ),
}

SCHEMAS = {name: feed.schema for name, feed in FEEDS.items()} | {
    "questions": """question_id bigint, asked_at timestamp_ntz, channel string, text string,
        reply string, topic string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read an input table with its declared schema, without opening any files."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(folder, name))


def read_feeds(spark: SparkSession, folder: str) -> Tables:
    """Return all eleven raw source feeds."""
    return LazyTables(FEEDS, lambda name: read_input(spark, folder, name))


def stream_input(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream Parquet files recursively from `inbox/name` in size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(SCHEMAS[name]).parquet(f"{inbox}/{name}")


def validate_input_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise `FeedError` unless every file in the table has all declared columns and types.

    Schema merging on the executors detects a type mismatch in any file. A column missing from only
    some files is read as null in those files, so files with an all-null column are then validated
    individually.
    """
    df = _read_validated(spark, _path(folder, name), name)
    if not Folder(spark, _path(folder, name)).is_file():
        non_null_counts = [
            F.count(column) for column in StructType.fromDDL(SCHEMAS[name]).names
        ]
        per_file = df.groupBy("_metadata.file_path").agg(
            F.least(*non_null_counts).alias("fewest")
        )
        for file, _ in per_file.filter("fewest = 0").toLocalIterator():
            _read_validated(spark, unquote(file), name)


def _read_validated(spark: SparkSession, path: str, name: str) -> DataFrame:
    try:
        df = spark.read.parquet(path, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        raise FeedError(f"{name}: cannot read {path} under one schema") from error
    actual_types = dict(df.dtypes)
    mismatches = [
        f"column {field.name} should be {declared} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != (declared := field.dataType.simpleString())
    ]
    if mismatches:
        raise FeedError(f"{name}: {'; '.join(mismatches)} in {path}")
    return df


def _path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
