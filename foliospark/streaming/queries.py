"""Queries that replay a folder's full history through each stream, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.sources.folders import Folder
from foliospark.sources.scratch import create_scratch_folder
from foliospark.streaming.bronze import BronzeStream, delivery_audit
from foliospark.streaming.positions import PositionStream
from foliospark.streaming.replay import replay
from foliospark.streaming.revenue import RevenueStream
from foliospark.streaming.routes import RouteStream
from foliospark.warehouse.silver import read_silver


def stream_bronze_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Stream purchases into bronze exactly once and audit the output by received date."""
    bronze_df = replay(
        BronzeStream(*_create_stream_folders(spark), "purchases"), folder
    )
    return cast_decimals_to_double(delivery_audit(bronze_df))


def stream_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three trade feeds and return units and cost per client and scheme."""
    job = PositionStream(*_create_stream_folders(spark), read_silver(spark, folder))
    return cast_decimals_to_double(replay(job, folder))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the two commission feeds and return monthly commissions per advisor."""
    job = RevenueStream(*_create_stream_folders(spark), read_silver(spark, folder))
    return cast_decimals_to_double(replay(job, folder))


def stream_question_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the questions and return hourly counts per route and mart."""
    return replay(RouteStream(*_create_stream_folders(spark)), folder)


def _create_stream_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    root = create_scratch_folder(spark)
    return root / "inbox", root / "job"
