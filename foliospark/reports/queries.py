"""Report request and content queries over an input feed folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from foliospark.assistant.routing import with_route
from foliospark.marts.build import materialize_marts
from foliospark.marts.catalog import ENTITY_MARTS
from foliospark.reports import content, prompts
from foliospark.reports.narratives import parse_narratives
from foliospark.session import run_concurrently
from foliospark.sources.feeds import read_input
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables

RELATED_ROW_MARTS = ("sip", "redemption")


def report_related_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top related rows for every reportable entity."""
    return content.related_rows(materialize_marts(spark, folder, RELATED_ROW_MARTS))


def report_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Parse model replies into commentary fields, falling back to plain text for invalid JSON."""
    return parse_narratives(read_input(spark, folder, "questions"))
