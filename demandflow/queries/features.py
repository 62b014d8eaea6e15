"""Data ingestion and feature table lifecycle jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandflow import schemas
from demandflow.config import SERIES_ID_COLUMNS, SeriesConfig
from demandflow.operators.features import (
    build_daily_features,
    deduplicate_updates,
    preview,
)
from demandflow.operators.quality import compute_monthly_profile
from demandflow.plans import ingestion, preparation
from demandflow.plans.preparation import get_feature_table, rebuild_features
from demandflow.queries.chain import RetailDataset
from demandflow.sources.history import read_history, write_history
from demandflow.sources.workspace import Workspace
from demandflow.streaming.replay import split_by_time


def prepare_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job, aggregating the raw history to one row per day and series."""
    target = get_feature_table(Workspace.scratch(spark))
    preparation.prepare_features(RetailDataset(spark, data_dir).history(), target)
    return target.read().drop("y_count")


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table and read its first ten rows by catalog name, as a SQL user would."""
    target = get_feature_table(Workspace.scratch(spark))
    rebuild_features(RetailDataset(spark, data_dir).history(), target)
    catalog_df = spark.table(target.workspace.catalog_name(target.table.name))
    return preview(catalog_df.drop("y_count"), target.primary_key, 10)


def feature_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the history, then upsert the updates' daily means, replacing matching rows."""
    dataset = RetailDataset(spark, data_dir)
    target = get_feature_table(Workspace.scratch(spark))
    rebuild_features(dataset.history(), target)
    target.write(build_daily_features(deduplicate_updates(dataset.updates())), "merge")
    return target.read().drop("y_count")


def feature_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the history, then add the updates as new readings in periodic batches."""
    dataset = RetailDataset(spark, data_dir)
    target = get_feature_table(Workspace.scratch(spark))
    rebuild_features(dataset.history(), target)
    for batch in split_by_time(dataset.updates(), "received_at"):
        preparation.refresh_features(batch, target)
    return target.read().drop("y_count")


def feature_table_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the feature table and recreate it with one series per item across all stores."""
    history = RetailDataset(spark, data_dir).history()
    workspace = Workspace.scratch(spark)
    store_item_table = get_feature_table(workspace)
    rebuild_features(history, store_item_table)
    store_item_table.drop()

    config = SeriesConfig(id_cols=("item",))
    item_table = get_feature_table(workspace, config)
    rebuild_features(history, item_table, config)
    return item_table.read().drop("y_count")


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null or duplicate keys that prevent merging the unaggregated updates."""
    updates = RetailDataset(spark, data_dir).updates()
    batch = updates.select(
        col("date").alias("ds"), *SERIES_ID_COLUMNS, col("sales").alias("y")
    )
    return preparation.merge_if_valid(
        batch, get_feature_table(Workspace.scratch(spark))
    )


def features_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature table from the history, updates, CSV exports and queue messages."""
    dataset = RetailDataset(spark, data_dir)
    target = get_feature_table(Workspace.scratch(spark))
    ingestion.rebuild_from_all_sources(
        dataset.history(),
        dataset.updates(),
        dataset.export_lines(),
        dataset.messages(),
        target,
    )
    return target.read().select("ds", *SERIES_ID_COLUMNS, "y", "ts_id", "readings")


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each CSV export line, with parsed values for valid lines."""
    ingested = ingestion.load_exports(
        RetailDataset(spark, data_dir).export_lines(), Workspace.scratch(spark)
    )
    return ingested.log.read().drop("rejected_text")


def history_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the history through CSV, JSON and Parquet, and profile each copy."""
    history = RetailDataset(spark, data_dir).history()
    workspace = Workspace.scratch(spark)

    def round_trip(file_format: str) -> DataFrame:
        export_dir = workspace.folder("exports", file_format)
        write_history(history, export_dir, file_format)
        reloaded_df = read_history(
            spark, export_dir, source_format=file_format, schema=schemas.READINGS
        )
        return reloaded_df.withColumn("file_format", lit(file_format))

    combined_df = reduce(
        DataFrame.unionByName, map(round_trip, ("csv", "json", "parquet"))
    )
    return compute_monthly_profile(combined_df, by=["file_format"])
