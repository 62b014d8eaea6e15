"""Tests for batch job outputs, failure handling and recovery after an interruption."""

import numpy as np
import pytest

from demandflow import schemas
from demandflow.config import ForecastWindow, SeriesConfig, TuningConfig
from demandflow.errors import (
    SchemaError,
)
from demandflow.operators.forecast import score_requests, forecast_series
from demandflow.plans import preparation
from demandflow.plans.fitting import check_stored_models
from demandflow.queries import fitting, training
from demandflow.queries.chain import NEXT_QUARTER
from demandflow.queries.training_sql import CV_FOLDS
from demandflow.sources.workspace import Workspace
from tests.hostile_tables import timestamp_at_hour
from tests.support import (
    POINTS_SCHEMA,
    assert_rows,
    day,
    query_single_row,
    create_df,
    readings,
    series_rows,
)

WEEKLY_TUNING_CONFIG = TuningConfig(horizon=7)


def make_noisy_series(item, num_days=60):
    return series_rows(
        item, range(num_days), np.random.default_rng(item).uniform(20, 30, num_days)
    )


def test_prepare_features_returns_report_and_overwrites_table(spark, workspace):
    target = preparation.get_feature_table(workspace)
    preparation.prepare_features(readings(spark, make_noisy_series(9)), target)
    history_df = readings(spark, series_rows(1, range(14), [2] * 14))
    report = preparation.prepare_features(history_df, target)
    assert (len(report.history_preview), len(report.feature_preview)) == (5, 10)
    assert [
        (row.report, row.year, row.month, row.weekday, row.sales)
        for row in report.trends
    ] == [
        ("yearly", 2017, None, None, 28.0),
        ("monthly", None, day(0), None, 28.0),
        *(("weekday", 2017, None, weekday, 2.0) for weekday in range(1, 8)),
    ]
    assert_rows(
        target.read(), [(day(offset), 1, 1, 2.0, 1, "1-1") for offset in range(14)]
    )


def test_dropped_table_reprocesses_updates_with_different_id_columns(spark, workspace):
    rows = [
        (1, timestamp_at_hour(0), day(0), 1, 1, 2.0),
        (2, timestamp_at_hour(0), day(0), 2, 1, 4.0),
    ]
    for id_cols, expected_means in {
        ("item",): [(3.0,)],
        ("store", "item"): [(2.0,), (4.0,)],
    }.items():
        config = SeriesConfig(id_cols=id_cols)
        target = preparation.get_feature_table(workspace, config)
        preparation.refresh_features(
            create_df(spark, schemas.UPDATES, rows), target, config
        )
        assert_rows(target.read().select("y"), expected_means)
        preparation.drop_features(workspace)


def test_batch_is_merged_only_without_key_violations(spark, workspace):
    target = preparation.get_feature_table(workspace)
    existing, valid, duplicate = [(day(0), 1, item, 1.0) for item in (1, 2, 3)]
    assert preparation.merge_if_valid(
        create_df(spark, POINTS_SCHEMA, [existing]), target
    ).isEmpty()
    violations_df = preparation.merge_if_valid(
        create_df(spark, POINTS_SCHEMA, [valid, duplicate, duplicate]), target
    )
    assert_rows(violations_df, [(day(0), 1, 3, "repeated_key", 2, 1)])
    assert_rows(target.read(), [(*existing, "1-1")])


def test_holdout_fit_overflow_is_recorded_in_failures_table(
    spark, workspace, tmp_path, monkeypatch
):
    rows = make_noisy_series(1) + series_rows(2, range(60), [1e308] * 60)
    readings(spark, rows).write.parquet(str(tmp_path / "demand_history.parquet"))
    monkeypatch.setattr(Workspace, "scratch", lambda spark: workspace)
    assert_rows(
        fitting.holdout_forecast(spark, str(tmp_path)).groupBy("item").count(),
        [(1, 90)],
    )
    (failure,) = workspace.table("holdout_fits_failures").read().collect()
    assert failure.item == 2 and "overflowed" in failure.error


def test_stored_models_are_split_into_typed_and_unusable_tables(chain, workspace):
    stored_df = chain.stored_models()
    check_stored_models(stored_df, workspace)
    typed_df, unusable_df = (
        workspace.table(name).read() for name in ("typed_models", "unusable_models")
    )
    assert_rows(
        typed_df.filter("run_id = 'old'").select("model.level"),
        [(1.0,), (2.0,), (3.0,)],
    )
    assert_rows(
        unusable_df, stored_df.join(typed_df, ["run_id", "store", "item"], "anti")
    )


def test_forecast_series_looks_up_model_by_series_id(chain):
    rows = forecast_series(chain.models(), "1-10", ForecastWindow(day(0), 3)).collect()
    assert [row.ds for row in rows] == [day(1), day(2), day(3)]
    assert forecast_series(chain.models(), "1-11", NEXT_QUARTER).isEmpty()


def test_score_requests_requires_model_input_columns(chain):
    with pytest.raises(SchemaError, match="'item' is missing"):
        score_requests(chain.updates().drop("item"), chain.models())


def test_served_forecast_beats_historical_mean_on_new_sales(spark, medium_dir):
    sql = f"""
        SELECT median(error), median(naive_error),
            (SELECT count(*) FROM result
                WHERE version = '1' AND yhat BETWEEN yhat_lower AND yhat_upper),
            (SELECT 90 * count(DISTINCT (store, item)) FROM ({CV_FOLDS}) WHERE usable)
        FROM (
            SELECT avg(abs(y - yhat)) AS error, avg(abs(y - mean_y)) AS naive_error
            FROM (SELECT * REPLACE ((ds AT TIME ZONE 'UTC')::DATE AS ds) FROM result)
            JOIN new_points USING (store, item, ds)
            JOIN (SELECT store, item, avg(y) AS mean_y FROM points GROUP BY ALL) USING (store, item)
            GROUP BY store, item)"""
    result = training.history_to_forecast(spark, medium_dir)
    median_mae, naive_median_mae, valid_count, expected_count = query_single_row(
        medium_dir, result, sql
    )
    assert result.count() == valid_count == expected_count
    assert median_mae < naive_median_mae
