"""Base class for streaming views, providing storage, checkpointing and exactly-once updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plotlex.sources import paths


class StreamingView(ABC):
    """A materialized view stored in ``folder`` and updated incrementally from a stream.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. A view
    uses that ID to version its table commits, which are idempotent, so no row is lost or counted
    twice. No watermark is set, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`update`."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result over all data processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.update)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        return paths.join(self.folder, name)
