"""Streaming ingestion into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliospark.functions.exact import sum_or_zero
from foliospark.sources.folders import Folder
from foliospark.streaming.job import StreamJob
from foliospark.warehouse.bronze import add_lineage


class BronzeStream(StreamJob):
    """Appends one feed with lineage columns; the file sink log ensures exactly-once writes."""

    def __init__(self, inbox: Folder, folder: Folder, feed: str):
        super().__init__(inbox, folder)
        self.inputs = (feed,)
        self._table = folder / feed

    def read(self) -> DataFrame:
        return self._table.read(self._rows().schema)

    def _writer(self) -> DataStreamWriter:
        return (
            self._rows().writeStream.format("parquet").option("path", self._table.uri)
        )

    def _rows(self) -> DataFrame:
        (feed,) = self.inputs
        return add_lineage(self._stream(feed), feed)


def delivery_audit(purchases_df: DataFrame) -> DataFrame:
    """Count total, null-key and late (over one day) rows and sum the amount per received date."""
    received_date = F.col("received_at").cast("date")
    return purchases_df.groupBy(received_date.alias("received_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("transaction_id")).alias("null_key_rows"),
        F.count_if(F.datediff(received_date, "transaction_date") > 1).alias(
            "late_rows"
        ),
        sum_or_zero("amount").alias("amount"),
    )
