"""Tests for model URI resolution, selective retraining, model serialization and forecasting."""

import numpy as np
import pytest

from demandflow import schemas
from demandflow.config import ForecastWindow
from demandflow.errors import ConfigError, UnknownModelError
from demandflow.functions.model import model_to_json
from demandflow.operators.forecast import forecast, make_future_frame, with_prediction
from demandflow.operators.models import load_usable_models
from demandflow.operators.registry import resolve_run_id
from demandflow.queries import training
from demandflow.queries.accuracy_sql import DRIFTED_SERIES
from demandflow.queries.shared_sql import (
    HISTORY_AND_UPDATES,
    PRODUCTION_MODELS,
    daily_features_sql,
)
from tests.hostile_tables import timestamp_at_hour, model_json
from tests.support import (
    POINTS_SCHEMA,
    assert_matches_sql,
    assert_rows,
    day,
    create_df,
    readings,
)


def make_constant_models(spark, levels):
    """Build constant-prediction model records from {(run_id, item): level}, each with an RMSE of 1."""
    constant_params = {"slope": 0, "changepoints": [], "weekly": [0] * 7, "yearly": []}
    rows = [
        (
            run_id,
            1,
            item,
            model_json(level=level, **constant_params),
            None,
            timestamp_at_hour(0),
            1.0,
            1.0,
        )
        for (run_id, item), level in levels.items()
    ]
    return create_df(spark, schemas.SERIES_MODELS, rows)


@pytest.mark.parametrize(
    "address, error",
    [
        ("store-demand", ConfigError),
        ("runs:/served", ConfigError),
        ("models:/store-demand/77", UnknownModelError),
        ("models:/unknown/production", UnknownModelError),
        ("models:/runless/production", UnknownModelError),
    ],
)
def test_invalid_or_unknown_model_uri_raises(chain, address, error):
    with pytest.raises(error):
        resolve_run_id(chain.versions(), address)


def test_retraining_reports_status_for_every_series(spark, hostile_dir):
    sql = f"""
        WITH sound AS (
            FROM {PRODUCTION_MODELS}
            ANTI JOIN (FROM ({DRIFTED_SERIES}) WHERE drifted) USING (store, item)
        ), series AS (
            SELECT store, item, count(*) FILTER (isfinite(y)) AS points
            FROM {daily_features_sql(HISTORY_AND_UPDATES)} GROUP BY store, item
        )
        SELECT store, item,
            CASE WHEN mode IS NOT NULL THEN 'kept' WHEN points >= 7 THEN 'trained'
                ELSE 'too_short' END AS status
        FROM sound FULL JOIN series USING (store, item)"""
    result = training.retrain_drifted_series(spark, hostile_dir)
    assert_matches_sql(result.select("store", "item", "status"), sql, hostile_dir)


def test_models_round_trip_through_json(chain):
    models_df = chain.models()
    reloaded_df = load_usable_models(
        models_df.withColumn("model_json", model_to_json()).drop("model")
    )
    assert_rows(reloaded_df.select(models_df.columns), models_df, tolerance=0)


@pytest.mark.parametrize("origin", [-500, -67, 600], ids=["before", "among", "after"])
def test_preaggregating_past_changepoints_preserves_forecast(chain, origin):
    window = ForecastWindow(day(origin), 60)
    columns = ["store", "item", "ds", "trend", "yhat"]
    expected_df = with_prediction(make_future_frame(chain.models(), window))
    assert_rows(
        forecast(chain.models(), window).select(columns), expected_df.select(columns)
    )
