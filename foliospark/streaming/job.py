"""Base classes for streaming jobs with an inbox, an output folder and a checkpoint."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliospark.plans.merges import SilverTable
from foliospark.session import parallel_map
from foliospark.sources.feeds import stream_input
from foliospark.sources.folders import Folder
from foliospark.sources.keyed import KeyedTable
from foliospark.sources.lake import Layer
from foliospark.sources.tables import Tables, union_all


class StreamJob(ABC):
    """Reads its `inputs` from `inbox` and stores its tables and checkpoint under `folder`."""

    inputs: tuple[str, ...]

    def __init__(self, inbox: Folder, folder: Folder):
        self.inbox = inbox
        self.folder = folder

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        With a trigger interval such as "1 minute", the query runs until stopped. Otherwise it
        processes the available files and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.folder / "progress"
        return (
            self._writer()
            .option("checkpointLocation", checkpoint.uri)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    def _stream(self, name: str) -> DataFrame:
        (self.inbox / name).create()
        return stream_input(self.inbox.spark, self.inbox.uri, name)


class RetractableTotalsStream(StreamJob):
    """Maintains totals over feeds in which a newer version of a row retracts the previous one.

    Each micro-batch is first merged into one silver table per feed. Added rows contribute positive
    deltas and retracted rows negative deltas, and only the affected totals are rewritten. Every
    table uses the batch ID as its version, so retries are idempotent: a retried batch skips the
    writes it has already committed.
    """

    static_inputs: tuple[str, ...]
    keys: tuple[str, ...]

    def __init__(self, inbox: Folder, folder: Folder, silver: Tables):
        """Static tables are snapshotted from `silver` on the first start and never refreshed, so
        a retracted row is always subtracted from the total it was added to.
        """
        super().__init__(inbox, folder)
        self._silver = silver
        self._static = Layer(folder / "static")
        self._feeds = {feed: SilverTable(folder / feed, feed) for feed in self.inputs}
        self._totals = KeyedTable(folder / "totals", self.keys, compact=True)

    @abstractmethod
    def _contributions(self, silver: Tables, sign: int) -> DataFrame:
        """Convert silver rows to deltas for the totals, multiplied by `sign`."""

    @abstractmethod
    def _book(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Upsert the affected totals as version `batch_id`, marking empty groups as deleted."""

    def _writer(self) -> DataStreamWriter:
        missing_tables = [
            name for name in self.static_inputs if name not in self._static
        ]
        self._static.write_all(self._silver, missing_tables)
        streams = [
            self._stream(feed).select(F.struct("*").alias(feed)) for feed in self.inputs
        ]
        return union_all(streams, fill_missing=True).writeStream.foreachBatch(
            self.apply_batch
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch that has one struct column per feed, named after the feed."""
        if self._totals.has_version(batch_id):
            return

        def merge_feed(feed: str) -> None:
            feed_df = batch_df.filter(F.col(feed).isNotNull()).select(f"{feed}.*")
            self._feeds[feed].merge(feed_df, batch_id)

        parallel_map(self.folder.spark, merge_feed, self.inputs)
        static_tables = dict(self._static)
        additions = {feed: table.added(batch_id) for feed, table in self._feeds.items()}
        retractions = {
            feed: table.withdrawn(batch_id) for feed, table in self._feeds.items()
        }
        deltas_df = self._contributions(static_tables | additions, 1).unionByName(
            self._contributions(static_tables | retractions, -1)
        )
        self._book(deltas_df, batch_id)
