"""Holdout evaluation of forecasts that are not tied to a specific model."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandflow.queries import accuracy, fitting, forecasts, training
from demandflow.queries.chain import LAST_QUARTER
from demandflow.queries.forecasts_sql import FORECAST_WITH_HISTORY
from demandflow.queries.shared_sql import COMPLETE_FORECASTS, PRODUCTION_MODELS
from tests.hostile_tables import write_edge_case_tables
from tests.support import assert_rows, connect_duckdb, query_single_row

SERIES_STATS_SQL = """(
    SELECT store, item, count(*) AS known, avg(y) AS mean_y,
        list_avg(list(y ORDER BY ds DESC)[:28]) AS recent_y
    FROM points WHERE ds <= DATE '2017-10-02' GROUP BY store, item)"""

VALID_INTERVAL_CONDITION = "isfinite(yhat_lower) AND isfinite(yhat_upper) AND yhat BETWEEN yhat_lower AND yhat_upper"


@pytest.mark.parametrize(
    "query, wanted, valid",
    [
        (fitting.holdout_forecast, "known >= 60", VALID_INTERVAL_CONDITION),
        (
            fitting.holiday_forecast,
            "known >= 730",
            "is_holiday = (ds IN (SELECT ds FROM holiday_calendar WHERE country = 'XA'))",
        ),
        (fitting.short_series_forecast, "known < 60", "train_points = known"),
    ],
)
def test_each_eligible_series_has_finite_90_day_forecast(
    spark, hostile_dir, query, wanted, valid
):
    sql = f"""
        SELECT count(*), count(DISTINCT (store, item, ds)) FILTER (
                {wanted} AND {valid} AND isfinite(yhat)
                AND ds BETWEEN '2017-10-03' AND '2017-12-31'),
            (SELECT 90 * count(*) FROM {SERIES_STATS_SQL} WHERE {wanted})
        FROM result LEFT JOIN {SERIES_STATS_SQL} USING (store, item)"""
    row_count, valid_count, expected_count = query_single_row(
        hostile_dir, query(spark, hostile_dir), sql
    )
    assert row_count == valid_count == expected_count > 0


@pytest.mark.parametrize(
    "query, last_known",
    [
        (fitting.holdout_forecast, LAST_QUARTER.origin),
        (fitting.holiday_forecast, LAST_QUARTER.origin),
        (fitting.short_series_forecast, LAST_QUARTER.origin),
        (accuracy.calibrated_intervals, date(2017, 11, 30)),
    ],
)
def test_no_data_leakage_from_sales_after_cutoff(
    spark, hostile_dir, tmp_path, query, last_known
):
    write_edge_case_tables(tmp_path)
    perturbed_history = connect_duckdb(hostile_dir).sql(
        f"SELECT * REPLACE (if(date > '{last_known}', 9 * sales + 1, sales) AS sales) "
        "FROM demand_history"
    )
    pq.write_table(pa.table(perturbed_history), tmp_path / "demand_history.parquet")
    assert_rows(query(spark, str(tmp_path)), query(spark, hostile_dir))


def test_holdout_forecast_beats_recent_mean_baseline(spark, medium_dir):
    sql = f"""
        SELECT count(*), avg(abs(y - yhat)) / avg(abs(y - recent_y)),
            avg((y BETWEEN yhat_lower AND yhat_upper)::INTEGER)
        FROM result JOIN points USING (store, item, ds) JOIN {SERIES_STATS_SQL} USING (store, item)"""
    pair_count, relative_mae, coverage = query_single_row(
        medium_dir, fitting.holdout_forecast(spark, medium_dir), sql
    )
    assert pair_count >= 5000
    assert relative_mae <= 0.85
    assert 0.7 <= coverage <= 0.9


def test_holiday_forecast_captures_holiday_effects(spark, medium_dir):
    sql = f"""
        SELECT list(error ORDER BY is_holiday) FROM (
            SELECT is_holiday, avg(abs(y - yhat)) / avg(abs(y - recent_y)) AS error
            FROM result JOIN points USING (store, item, ds) JOIN {SERIES_STATS_SQL} USING (store, item)
            GROUP BY is_holiday)"""
    ((non_holiday_error, holiday_error),) = query_single_row(
        medium_dir, fitting.holiday_forecast(spark, medium_dir), sql
    )
    assert non_holiday_error <= 0.8
    assert holiday_error <= 0.6


def test_short_series_forecast_beats_series_mean_baseline(spark, medium_dir):
    sql = f"""
        SELECT count(*), avg(abs(y - yhat)) / avg(abs(y - mean_y))
        FROM result JOIN points USING (store, item, ds) JOIN {SERIES_STATS_SQL} USING (store, item)"""
    pair_count, relative_mae = query_single_row(
        medium_dir, fitting.short_series_forecast(spark, medium_dir), sql
    )
    assert pair_count >= 500
    assert relative_mae <= 0.95


def test_calibrated_intervals_preserve_latest_point_forecasts(spark, any_dir):
    sql = f"""
        SELECT count(*), count(*) FILTER (issued_yhat = yhat AND {VALID_INTERVAL_CONDITION})
        FROM result FULL JOIN (
            SELECT store, item, ds, yhat AS issued_yhat FROM {COMPLETE_FORECASTS}
            WHERE yhat_lower < yhat_upper AND origin = (SELECT max(origin) FROM issued_forecasts)
        ) USING (store, item, ds)"""
    row_count, valid_count = query_single_row(
        any_dir, accuracy.calibrated_intervals(spark, any_dir), sql
    )
    assert row_count == valid_count > 0


def test_calibration_reaches_80_percent_coverage_without_worse_interval_score(
    spark, medium_dir
):
    def interval_score_sql(table):
        lower = f"{table}.yhat_lower"
        upper = f"{table}.yhat_upper"
        return f"avg({upper} - {lower} + 10 * greatest(0, {lower} - y, y - {upper}))"

    sql = f"""
        SELECT avg((y BETWEEN result.yhat_lower AND result.yhat_upper)::INTEGER),
            {interval_score_sql("result")} / {interval_score_sql("issued")}
        FROM result JOIN points USING (store, item, ds)
        JOIN {COMPLETE_FORECASTS} issued USING (store, item, ds) WHERE origin = '2017-11-30'"""
    result = accuracy.calibrated_intervals(spark, medium_dir)
    coverage, relative_score = query_single_row(medium_dir, result, sql)
    assert 0.75 <= coverage <= 0.85
    assert relative_score <= 1


def test_trend_uncertainty_widens_production_interval_with_lead_time(spark, any_dir):
    sql = f"""
        SELECT count(*), count(*) FILTER (
            abs(new.yhat - old.yhat) < 1e-9 AND new.yhat_upper >= old.yhat_upper - 1e-9
            AND (lead_days = 1 OR growth > 0 OR new.yhat_upper = 0))
        FROM (
            SELECT *, yhat_upper - yhat_lower
                - lag(yhat_upper - yhat_lower) OVER (PARTITION BY store, item ORDER BY ds) AS growth
            FROM result) new
        FULL JOIN (FROM ({FORECAST_WITH_HISTORY}) WHERE year(ds) = 2018) old
            USING (store, item, ds)"""
    row_count, valid_count = query_single_row(
        any_dir, forecasts.trend_uncertainty_intervals(spark, any_dir), sql
    )
    assert row_count == valid_count > 0


def test_complete_partial_run_preserves_existing_models_and_adds_missing_series(
    spark, any_dir
):
    sql = f"""
        WITH kept AS (FROM ({FORECAST_WITH_HISTORY}) WHERE year(ds) = 2018), missing AS (
            SELECT store, item, avg(y) AS mean_y
            FROM points ANTI JOIN {PRODUCTION_MODELS} USING (store, item)
            GROUP BY store, item HAVING count(*) >= 14
        ), added AS (FROM result JOIN missing USING (store, item) WHERE retrained AND {VALID_INTERVAL_CONDITION})
        SELECT (SELECT count(*) FROM result),
            (SELECT count(*) FROM kept) + (SELECT 90 * count(*) FROM missing),
            (SELECT count(*) FROM added) + (
                SELECT count(*) FROM result r JOIN kept k USING (store, item, ds)
                WHERE NOT retrained
                AND abs(r.yhat - k.yhat) + abs(r.yhat_upper - k.yhat_upper) < 1e-9),
            (SELECT count(*) < 500 OR avg(abs(y - yhat)) < avg(abs(y - mean_y))
                FROM added JOIN new_points USING (store, item, ds))"""
    result = training.complete_partial_run(spark, any_dir)
    row_count, expected_count, valid_count, beats_baseline = query_single_row(
        any_dir, result, sql
    )
    assert row_count == expected_count == valid_count
    assert beats_baseline
