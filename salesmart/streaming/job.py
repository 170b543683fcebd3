"""Base class for streaming jobs, with a checkpoint in the warehouse and processing-time or available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.session import SHUFFLE_PARTITIONS_KEY, setting
from salesmart.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "increment"


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint.

    On restart, Spark retries the unfinished micro-batch with the same batch id, so every write
    must be idempotent.
    """

    name: str

    # Number of shuffle partitions, or None for the session's setting. A state store keeps its initial partition count.
    partitions: int | None = None

    def __init__(self, warehouse: Warehouse):
        self.checkpoint = f"{warehouse.folder}/_checkpoints/{self.name}"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that connects the input streams to the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Run with a processing-time trigger until the returned query is stopped."""
        return self._start(streams, processingTime=every)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self._start(streams, availableNow=True).awaitTermination()

    def _start(self, streams: tuple[DataFrame, ...], **trigger) -> StreamingQuery:
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        if self.partitions is None:
            return writer.start()
        # A query copies the session config at startup, so a temporary override is enough.
        with setting(
            streams[0].sparkSession, SHUFFLE_PARTITIONS_KEY, str(self.partitions)
        ):
            return writer.start()
