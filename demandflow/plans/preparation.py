"""Build and incrementally refresh the feature table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, current_timestamp

from demandflow.config import SeriesConfig
from demandflow.errors import ConfigError
from demandflow.functions.dates import PERIODS, period_start_sql, to_utc_date
from demandflow.functions.expressions import is_finite, ts_id
from demandflow.operators import trends
from demandflow.operators.features import (
    combine_means,
    build_daily_features,
    prepare_readings,
    last_day,
)
from demandflow.operators.quality import find_key_violations
from demandflow.sources.feature_table import FeatureTable
from demandflow.sources.workspace import Workspace

log = logging.getLogger(__name__)

FEATURE_TABLE = "demand_features"


@dataclass(frozen=True)
class PreparationReport:
    """Summary of the preparation job: input and output previews, and calendar trends."""

    history_preview: list[Row]
    trends: list[Row]
    feature_preview: list[Row]


def get_feature_table(
    workspace: Workspace,
    config: SeriesConfig = SeriesConfig(),
    name: str = FEATURE_TABLE,
    period: str = "quarter",
) -> FeatureTable:
    """Return the feature table for `config`, partitioned by `period` and sorted by series.

    A merge rewrites every affected partition, so use a shorter period as the series count grows.
    """
    if period not in PERIODS:
        raise ConfigError(f"the period must be one of {PERIODS}, not {period!r}")
    description = (
        f"Mean {config.target_col} per {config.unit} and {', '.join(config.id_cols)}"
    )
    generated_cols = {"ts_id": ts_id(config.id_cols)}
    partition_expr = period_start_sql("ds", period)
    return FeatureTable(
        workspace, name, config.feature_key, description, generated_cols, partition_expr
    )


def rebuild_features(
    readings: DataFrame,
    target: FeatureTable,
    config: SeriesConfig = SeriesConfig(),
    label: str = "",
    extras: Sequence[Column] = (),
) -> None:
    """Overwrite the feature table with daily means and any extra aggregates."""
    features = build_daily_features(readings, config, extras, target.table.partition)
    is_partitioned = bool(target.table.partition)
    target.write(
        features,
        "overwrite",
        label,
        grouped_by=config.feature_key,
        arranged=is_partitioned,
    )


def prepare_features(
    history: DataFrame,
    target: FeatureTable,
    config: SeriesConfig = SeriesConfig(),
    label: str = "",
) -> PreparationReport:
    """Validate the raw history, rebuild the features and return a summary report."""
    config.check(history)
    history_preview = _collect_and_log("history", history.limit(5))
    trend_rows = _collect_and_log("trends", trends.all_trends(history, config))
    rebuild_features(history, target, config, label)
    return PreparationReport(
        history_preview,
        trend_rows,
        _collect_and_log("features", target.read().limit(10)),
    )


def add_readings(
    readings: DataFrame,
    target: FeatureTable,
    label: str,
    config: SeriesConfig = SeriesConfig(),
) -> None:
    """Merge new readings into the stored daily means, applying each labeled batch only once.

    Only affected partitions are read and written. Partitions with too many new readings to patch
    are aggregated in the same shuffle as the readings, so their rows are not shuffled or written twice.
    """
    table = target.table
    key_cols = config.feature_key
    prepared_df = prepare_readings(readings, config)
    combine = partial(combine_means, keep_stored=True)
    if partitions_to_rewrite := table.crowded_by(prepared_df):
        weighted_df = prepared_df.withColumn(
            "y_count", col("y").isNotNull().cast("bigint")
        )
        features = combine(
            weighted_df, table.read(partitions_to_rewrite), key_cols, table.partition
        )
    else:
        features = build_daily_features(readings, config, partition=table.partition)
    target.write(
        features,
        "merge",
        label,
        key_cols,
        combine,
        bool(table.partition),
        partitions_to_rewrite,
    )


def refresh_features(
    updates: DataFrame, target: FeatureTable, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Ingest and return the updates whose update_id has not been processed yet.

    Updates are recorded in the same commit as the feature changes, so a run can safely fail at
    any point, and `updates` may overlap with the input of earlier runs.
    """
    config.check(updates)
    arrival_time = (
        col("received_at") if "received_at" in updates.columns else current_timestamp()
    )
    received_at = arrival_time.cast("timestamp").alias("received_at")
    incoming_updates = updates.select("update_id", received_at, *config.columns)
    with target.atomically():
        new_updates = target.updates.append(target.updates.unseen(incoming_updates))
        if not (new_updates.isEmpty() and target.table.exists()):
            add_readings(new_updates, target, "", config)
    return new_updates


def get_as_of_date(target: FeatureTable, config: SeriesConfig = SeriesConfig()) -> date:
    """Return the latest date with a finite value, which is the default forecast origin.

    Updates dated after their arrival are treated as data errors and cannot advance this date.
    """
    candidates = target.read().filter(is_finite("y"))
    if target.updates.exists():
        updates = target.updates.read()
        key_cols = config.feature_key
        is_future_dated = (
            col(config.time_col).cast("date") > to_utc_date("received_at")
        ).eqNullSafe(True)
        future_features = build_daily_features(updates.filter(is_future_dated), config)
        valid_readings = prepare_readings(
            updates.filter(~is_future_dated), config
        ).filter(is_finite("y"))
        # Distinct dates are few enough to broadcast, and only features on those dates are shuffled.
        future_dates = broadcast(future_features.select("ds").distinct())
        valid_features = candidates.join(future_dates, "ds", "semi").join(
            future_features, [*key_cols, "y_count"], "anti"
        )
        candidates = candidates.join(future_dates, "ds", "anti").unionByName(
            valid_features
        )
        candidates = candidates.select("ds").union(valid_readings.select("ds"))
    return last_day(candidates)


def drop_features(workspace: Workspace, name: str = FEATURE_TABLE) -> None:
    """Drop a feature table and its log of processed updates, regardless of its primary key."""
    workspace.drop(workspace.table(name))


def merge_if_valid(batch: DataFrame, target: FeatureTable) -> DataFrame:
    """Merge a batch if it has no null or duplicate keys; store and return any key violations."""
    violations_table = target.workspace.table(f"{target.table.name}_refused_keys")
    violations_table.overwrite(find_key_violations(batch, target.primary_key))
    if violations_table.read().isEmpty():
        target.write(batch, "merge")
    else:
        log.warning(
            "batch refused for %s; its keys are in %s",
            target.table.name,
            violations_table.path,
        )
    return violations_table.read()


def _collect_and_log(title: str, df: DataFrame) -> list[Row]:
    """Collect and log a preview or calendar report, whose size does not grow with the series count."""
    rows = df.collect()
    lines = (
        " ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    )
    log.info("%s:\n  %s", title, "\n  ".join(lines))
    return rows
