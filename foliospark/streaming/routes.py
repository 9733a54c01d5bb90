"""Streaming question volume metrics for the assistant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliospark.assistant.routing import with_route
from foliospark.sources.folders import Folder
from foliospark.sources.keyed import KeyedTable
from foliospark.streaming.job import StreamJob


class RouteStream(StreamJob):
    """Counts questions per hour, route and mart.

    State grows by at most 27 counters per hour regardless of question volume, so it is never
    evicted and late questions are still counted in their event-time hour.
    """

    inputs = ("questions",)

    def __init__(self, inbox: Folder, folder: Folder):
        super().__init__(inbox, folder)
        keys = ["asked_date", "asked_hour", "route", "mart"]
        self._counts = KeyedTable(folder / "counts", keys, by_range=False)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _writer(self) -> DataStreamWriter:
        time_cols = {
            "asked_date": F.col("asked_at").cast("date"),
            "asked_hour": F.hour("asked_at"),
        }
        counts_df = (
            with_route(self._stream("questions"))
            .withColumns(time_cols)
            .groupBy(self._counts.keys)
            .agg(F.count("*").alias("question_count"))
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._counts.has_version(batch_id):
            # A retried batch must still be fully consumed, or Spark will not commit its state.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            self._counts.commit(updates_df, batch_id)
