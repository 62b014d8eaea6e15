"""Base class for streaming jobs.

Readings can arrive arbitrarily late, so a watermark cannot expire per-reading or per-day state.
That state is kept in tables, where each micro-batch reads only the data it affects, rather than
in a state store that grows without bound. Spark's state store is used where the state stays small.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandflow.sources.workspace import Workspace


class StreamJob(ABC):
    """A job that applies the micro-batches of a stream with the declared `schema` to its tables."""

    def __init__(self, workspace: Workspace, name: str, schema: str) -> None:
        self.workspace = workspace
        self.name = name
        self.schema = schema

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. It may be replayed with the same label after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed micro-batch."""

    def watch(
        self, folder: str, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Return a streaming DataFrame that reads files as they arrive in `folder`."""
        return self.workspace.spark.readStream.load(
            folder, file_format, self.schema, **options
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint, triggering every `interval` or with availableNow."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint yields new batch labels.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, f"{query_id}#{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation", self.workspace.folder("checkpoints", self.name)
            )
            .trigger(**trigger)
            .start()
        )
