"""Tests for query plan properties that only matter at scale."""

import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    md5,
    sha2,
    spark_partition_id,
    when,
)

from demandflow.operators import registry
from demandflow.operators.features import build_daily_features
from demandflow.operators.quality import enforce_primary_key
from demandflow.operators.scaling import (
    salted_lookup_join,
    spread,
    with_global_row_number,
)
from demandflow.operators.series import aggregate_series_weeks
from demandflow.queries import accuracy, exploration, fitting, forecasts, training
from demandflow.queries.chain import RetailDataset


@contextmanager
def configured(spark, **settings):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with configured(spark, autoBroadcastJoinThreshold=-1, maxMetadataStringLength=2000):
        yield


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(df):
    """Count shuffles in the executed plan, excluding reused exchanges."""
    return len(re.findall(r"- Exchange ", get_executed_plan(df)))


def test_yearly_trend_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(exploration.trend_yearly(spark, small_dir))
    assert "ReadSchema: struct<date:date,sales:double>" in plan


def test_primary_key_check_adds_no_shuffle_to_feature_write(spark, small_dir):
    features_df = build_daily_features(RetailDataset(spark, small_dir).history())
    assert (
        count_shuffles(enforce_primary_key(features_df, ["ds", "store", "item"])) == 1
    )


def count_history_scans(df):
    return len(re.findall(r"FileScan parquet .*demand_history", get_executed_plan(df)))


@pytest.fixture
def static_plans(spark):
    """Disable adaptive query execution so plans show exchange reuse before they run."""
    with configured(spark, adaptive_enabled=False):
        yield


@pytest.mark.parametrize(
    "query",
    [
        fitting.fit_trend,
        fitting.weekday_effects,
        fitting.trend_changepoints,
        training.cv_folds,
        training.cv_metrics,
    ],
)
def test_all_passes_share_one_scan_and_two_shuffles(
    spark, small_dir, static_plans, query
):
    result = query(spark, small_dir)
    assert (count_history_scans(result), count_shuffles(result)) == (1, 2)


def test_partial_aggregation_precedes_repartition_by_series(spark, small_dir):
    plan = get_executed_plan(
        aggregate_series_weeks(RetailDataset(spark, small_dir).history())
    )
    series_shuffle_pos, week_shuffle_pos, partial_agg_pos = (
        re.search(pattern, plan).start()
        for pattern in (r"REPARTITION_BY_NUM", r"ENSURE_REQUIREMENTS", r"partial_avg")
    )
    assert series_shuffle_pos < week_shuffle_pos < partial_agg_pos


@pytest.mark.parametrize(
    "query",
    [forecasts.forecast_totals, forecasts.forecast_with_history, forecasts.score_rows],
)
def test_run_filter_is_pushed_down_and_models_are_parsed_once(
    spark, small_dir, static_plans, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert "EqualTo(run_id," in plan
    assert plan.count("from_json(ArrayType(StructType(StructField(mode,") == 1


def test_accuracy_pushes_down_forecast_date_filter(spark, small_dir):
    assert "GreaterThanOrEqual(date,2017-" in get_executed_plan(
        accuracy.series_accuracy(spark, small_dir)
    )


def test_worst_series_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(accuracy.worst_series_per_store(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_promote_latest_uses_skew_join_for_hot_model_name(spark):
    versions_df = spark.range(1, 60_001, numPartitions=8).select(
        when(col("id") % 3 == 0, "hot").otherwise(md5(F.bin("id"))).alias("name"),
        col("id").cast("string").alias("version"),
        sha2(F.bin("id"), 512).alias("source"),
        lit("Production").alias("current_stage"),
    )
    with configured(
        spark,
        adaptive_coalescePartitions_initialPartitionNum=64,
        adaptive_advisoryPartitionSizeInBytes="256k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="256k",
    ):
        promoted_df = registry.promote_latest(versions_df)
        production_rows = [
            row for row in promoted_df.collect() if row.current_stage == "Production"
        ]
    assert "skew=true" in get_executed_plan(promoted_df)
    assert [row.version for row in production_rows if row.name == "hot"] == ["60000"]


@pytest.mark.parametrize("hot_key", ["5", "NULL"])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, static_plans, hot_key
):
    key_expr = f"int(if(id % 3 = 0, {hot_key}, id % 500)) AS k"
    skewed_df = spark.range(240_000).selectExpr(
        "id", key_expr, "map(1, 2) AS unhashable"
    )
    lookup_df = spark.range(400).selectExpr("id AS k", "2 * id AS twice")
    with configured(spark, shuffle_partitions=32):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["k"])
        is_correct = expr("twice <=> if(k < 400, 2 * k, NULL)")
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(is_correct)
        )
        _, partition_sizes, correct_counts = zip(*partition_stats_df.collect())
    assert sum(partition_sizes) == sum(correct_counts) == 240_000
    assert max(partition_sizes) < 240_000 / 10


def test_partition_count_scales_with_input_file_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr("demandflow.operators.scaling._FILE_BYTES_PER_TASK", 1000)
    plan = get_executed_plan(
        spread(RetailDataset(spark, small_dir).history(), ["store"])
    )
    assert (
        f", {os.path.getsize(f'{small_dir}/demand_history.parquet') // 1000}), REPART"
        in plan
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select(((col("id") * 7919) % 5000).alias("value"))
    with configured(spark, adaptive_coalescePartitions_enabled=False):
        numbered_df = with_global_row_number(df, [col("value")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [
        (value, value + 1) for value in range(5000)
    ]
    assert "SinglePartition" not in get_executed_plan(numbered_df)
