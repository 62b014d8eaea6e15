"""Tests for the retraining cycle on full tables, validated against reference SQL."""

from demandflow.queries import training
from demandflow.queries.shared_sql import (
    ORDER_BY_BEST_RUN,
    HISTORY_AND_UPDATES,
    IS_CANDIDATE,
    USABLE_MODELS,
    VERSION_NUMBER,
    training_points_sql,
    predicted,
)
from tests.support import query_single_row
from tests.test_forecast_quality import VALID_INTERVAL_CONDITION

EXPECTED_CYCLE_SQL = f"""
    WITH usable AS MATERIALIZED {USABLE_MODELS}, winner AS (
        SELECT run_id FROM training_runs JOIN experiments USING (experiment_id)
        WHERE name = '/teams/planning/store demand' AND {IS_CANDIDATE}
            AND run_id IN (SELECT run_id FROM usable)
            AND val_mape < (SELECT if(min(new_mape) > 0.01, min(new_mape), 1e300) FROM result)
        {ORDER_BY_BEST_RUN} LIMIT 1
    ), days AS (
        SELECT max(date) + unnest(range(1, 91))::INTEGER AS ds FROM (
            FROM demand_history UNION ALL BY NAME
            FROM demand_updates WHERE date <= (received_at AT TIME ZONE 'UTC')::DATE)
        WHERE store IS NOT NULL AND item IS NOT NULL AND isfinite(sales)
    ), served AS (
        SELECT store, item, ds, yhat AS stored, yhat_upper AS stored_upper
        FROM {predicted("(FROM usable SEMI JOIN winner USING (run_id), days)")}
    ), trained AS (
        SELECT store, item FROM {training_points_sql(HISTORY_AND_UPDATES)}
        GROUP BY ALL HAVING list(ds ORDER BY ds)[2] <= max(ds) - 90
    ), expected AS (FROM served FULL JOIN (FROM trained, days) USING (store, item, ds))
    SELECT count(*), (SELECT count(*) FROM expected), count(*) FILTER (
            {VALID_INTERVAL_CONDITION} AND from_new = (stored IS NULL)
            AND (from_new OR abs(yhat - stored) + abs(yhat_upper - stored_upper) < 1e-8)
            AND winner_run IS NOT DISTINCT FROM (FROM winner)
            AND version::INTEGER = 1 + (
                SELECT max({VERSION_NUMBER}) FROM model_versions WHERE name = 'store-demand')),
        count(*) FILTER (from_new), count(winner_run)
    FROM result FULL JOIN expected USING (store, item, ds)"""


def test_selects_best_servable_run_and_uses_new_run_for_missing_series(spark, any_dir):
    result = training.scheduled_retraining_cycle(spark, any_dir)
    row_count, expected_count, valid_count, fallback_count, _ = query_single_row(
        any_dir, result, EXPECTED_CYCLE_SQL
    )
    assert row_count == expected_count == valid_count and fallback_count > 0
