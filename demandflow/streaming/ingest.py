"""Streaming ingestion of queue messages, raw readings and precomputed features."""

from pyspark.sql import DataFrame

from demandflow import schemas
from demandflow.config import SeriesConfig
from demandflow.plans.ingestion import MESSAGE_KEY, IngestionTables
from demandflow.plans.preparation import add_readings
from demandflow.sources.feature_table import FeatureTable
from demandflow.sources.messages import parse_messages
from demandflow.sources.workspace import Workspace
from demandflow.streaming.job import StreamJob


class MessageIngest(StreamJob):
    """Validates queue messages and appends each reading exactly once, even on late redelivery.

    If given a feature table, it also updates the daily means with the valid readings.
    """

    def __init__(
        self, workspace: Workspace, features: FeatureTable | None = None
    ) -> None:
        super().__init__(workspace, "messages", schemas.MESSAGES)
        self.intake = IngestionTables(workspace, "message", MESSAGE_KEY)
        self.features = features

    def process(self, batch_df: DataFrame, label: str) -> None:
        # The log commits last. A batch that fails before then is replayed with the same readings,
        # and the feature table uses the label to avoid applying it twice.
        with self.intake.log.atomically():
            readings_df = self.intake.take(batch_df, parse_messages)
            if self.features:
                add_readings(readings_df, self.features, label)

    def result(self) -> DataFrame:
        return self.intake.log.read()


class ReadingsToFeatures(StreamJob):
    """Incrementally maintains the daily mean of all readings across micro-batches."""

    def __init__(
        self,
        target: FeatureTable,
        config: SeriesConfig = SeriesConfig(),
        schema: str | None = None,
    ) -> None:
        name = f"{target.table.name}_readings"
        super().__init__(target.workspace, name, schema or schemas.READINGS)
        self.target = target
        self.config = config

    def process(self, batch_df: DataFrame, label: str) -> None:
        add_readings(batch_df, self.target, label, self.config)

    def result(self) -> DataFrame:
        return self.target.read()


class FeatureMerge(StreamJob):
    """Upserts a stream of precomputed feature rows, keeping the latest row for each key."""

    def __init__(self, target: FeatureTable, schema: str) -> None:
        super().__init__(target.workspace, f"{target.table.name}_merge", schema)
        self.target = target

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.target.write(batch_df, "merge", label)

    def result(self) -> DataFrame:
        return self.target.read()
