"""Ingest CSV exports and queue messages exactly once, quarantining invalid records."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from demandflow import schemas
from demandflow.operators.features import deduplicate_updates
from demandflow.plans.preparation import rebuild_features
from demandflow.sources.exports import parse_export_lines
from demandflow.sources.feature_table import FeatureTable
from demandflow.sources.messages import parse_messages
from demandflow.sources.validation import (
    READING_COLUMNS,
    get_valid_readings,
    get_rejected_records,
)
from demandflow.sources.workspace import Workspace
from demandflow.storage import materialize

EXPORT_KEY = ["file_name", "line_no"]
MESSAGE_KEY = ["message_id"]


class IngestionTables:
    """The ingestion tables for one raw data source.

    `log` stores each record's validation result by key. `readings`, which uses the sales history
    schema, and `quarantine` are committed atomically with it, so neither can lose or duplicate a
    record.
    """

    def __init__(self, workspace: Workspace, source: str, key: list[str]) -> None:
        self.log = workspace.table(f"{source}_log", key)
        self.readings = self.log.companion("readings", schema=schemas.READINGS)
        self.quarantine = self.log.companion("quarantine")

    def take(
        self, raw_df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Ingest records with new keys, parsing each once, and return their valid readings."""
        with self.log.atomically():
            records = self.log.append(parse_fn(self.log.unseen(raw_df)))
            self.quarantine.append(get_rejected_records(records))
            return self.readings.append(get_valid_readings(records))


def load_exports(lines: DataFrame, workspace: Workspace) -> IngestionTables:
    """Ingest export file lines idempotently, skipping those already loaded."""
    tables = IngestionTables(workspace, "export", EXPORT_KEY)
    tables.take(lines, parse_export_lines)
    return tables


def rebuild_from_all_sources(
    history: DataFrame,
    updates: DataFrame,
    lines: DataFrame,
    messages: DataFrame,
    target: FeatureTable,
) -> DataFrame:
    """Overwrite the feature table from all four sources, and return the quarantined records."""
    export_records = parse_export_lines(lines).dropDuplicates(EXPORT_KEY)
    message_records = parse_messages(messages).dropDuplicates(MESSAGE_KEY)
    records = materialize(
        export_records.withColumn("source", lit("export")).unionByName(
            message_records.withColumn("source", lit("message")),
            allowMissingColumns=True,
        )
    )
    quarantine = target.workspace.table(f"{target.table.name}_quarantine")
    quarantine.overwrite(get_rejected_records(records))

    sources = [history, deduplicate_updates(updates), get_valid_readings(records)]
    readings = reduce(
        DataFrame.union, (source.select(*READING_COLUMNS) for source in sources)
    )
    rebuild_features(readings, target, extras=[count("*").alias("readings")])
    return quarantine.read()
