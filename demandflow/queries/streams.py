"""Streaming jobs, backfilled from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators.features import build_daily_features, deduplicate_updates
from demandflow.plans.preparation import get_feature_table, rebuild_features
from demandflow.queries.chain import RetailDataset
from demandflow.sources.workspace import Workspace
from demandflow.streaming import ingest, monitors
from demandflow.streaming.replay import split_by_arrival_order, split_by_time, replay


def feature_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by streaming the historical readings, including late arrivals."""
    job = ingest.ReadingsToFeatures(get_feature_table(Workspace.scratch(spark)))
    return replay(
        job, split_by_arrival_order(RetailDataset(spark, data_dir).history())
    ).drop("y_count")


def feature_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of precomputed daily features into the historical feature table."""
    dataset = RetailDataset(spark, data_dir)
    feature_table = get_feature_table(Workspace.scratch(spark))
    rebuild_features(dataset.history(), feature_table)
    updates_df = build_daily_features(deduplicate_updates(dataset.updates()))
    job = ingest.FeatureMerge(feature_table, updates_df.schema.toDDL())
    return replay(job, split_by_time(updates_df, "ds")).drop("y_count")


def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue message's validation result, with parsed values for accepted messages."""
    job = ingest.MessageIngest(Workspace.scratch(spark))
    batches = split_by_time(RetailDataset(spark, data_dir).messages(), "received_at")
    return replay(job, batches).drop("rejected_text")


def stream_interval_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming readings that fall outside the production model's prediction interval."""
    dataset = RetailDataset(spark, data_dir)
    job = monitors.IntervalAlerts(Workspace.scratch(spark), dataset.models())
    return replay(job, split_by_time(dataset.updates(), "received_at"))


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's forecast accuracy against streamed sales."""
    dataset = RetailDataset(spark, data_dir)
    job = monitors.StoreAccuracy(Workspace.scratch(spark), dataset.issued_forecasts())
    return replay(job, split_by_time(dataset.updates(), "received_at"))


def stream_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly sales report with new and late-arriving readings."""
    dataset = RetailDataset(spark, data_dir)
    job = monitors.MonthlySales(Workspace.scratch(spark), dataset.history())
    return replay(job, split_by_time(dataset.updates(), "received_at"))


def stream_trend_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series' linear trend whenever a reading arrives for that series."""
    dataset = RetailDataset(spark, data_dir)
    job = monitors.TrendRefit(Workspace.scratch(spark), dataset.history())
    return replay(job, split_by_time(dataset.updates(), "received_at"))


def stream_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each experiment's best run as run records arrive."""
    job = monitors.BestRuns(Workspace.scratch(spark))
    return replay(
        job, split_by_time(RetailDataset(spark, data_dir).runs(), "start_time")
    )
