"""Bronze lineage columns: ingestion timestamp and source system."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.sources.feeds import FEEDS

LINEAGE_COLUMNS = ("_ingested_at", "_source_system")


def add_lineage(
    df: DataFrame, feed: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add lineage columns, leaving the others unchanged; `ingested_at` defaults to write time."""
    timestamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return df.withColumns(
        dict(zip(LINEAGE_COLUMNS, (timestamp, F.lit(FEEDS[feed].source_system))))
    )
