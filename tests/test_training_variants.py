"""Tests for models with stored settings, adaptive tuning, weekly forecasts and chart tables."""

from dataclasses import replace

import numpy as np
import pytest
from demandflow.queries import training
from demandflow.queries.fitting_sql import FIT_TREND
from demandflow.queries.shared_sql import UPDATES
from demandflow.queries.training_sql import CV_FOLDS
from tests.support import day, query_single_row, readings
from tests.test_forecast_quality import VALID_INTERVAL_CONDITION

VALIDATED_SERIES_SQL = f"(SELECT DISTINCT store, item FROM ({CV_FOLDS}) WHERE usable)"
SERIES_MEANS_SQL = "(SELECT store, item, avg(y) AS mean_y, min(ds) AS first_day FROM points GROUP BY ALL)"


def build_decomposition_condition(seasonal_expr):
    return f"abs(yhat - if(mode = 'additive', trend + {seasonal_expr}, trend * (1 + {seasonal_expr}))) < 1e-6"


def build_period_means_sql(source, period="day", store="store"):
    return f"""(
        SELECT {store} AS store, item, date_trunc('{period}', date)::DATE AS ds, avg(sales) AS y
        FROM {source} WHERE date IS NOT NULL AND {store} IS NOT NULL AND item IS NOT NULL
        GROUP BY ALL HAVING isfinite(y))"""


WEEKLY_QUALITY_SQL = f"""
    WITH known AS (
        SELECT store, item, count(*) AS weeks, avg(y) AS level FROM (
            SELECT *, max(ds) OVER (PARTITION BY store, item) - ds AS age
            FROM {build_period_means_sql("demand_history", "week")})
        GROUP BY ALL HAVING count(*) FILTER (age >= 91) >= 2
    ), scored AS (
        SELECT avg(abs(y - yhat)) AS error, avg(abs(y - mean_y)) AS naive, count(*) AS pairs,
            count(*) FILTER (y BETWEEN yhat_lower AND yhat_upper) AS held
        FROM result JOIN {build_period_means_sql(UPDATES, "week")} USING (store, item, ds) GROUP BY store, item)
    SELECT (SELECT count(*) FROM result), (SELECT 13 * count(*) FROM known),
        (SELECT count(DISTINCT (store, item, ds)) FROM result JOIN known USING (store, item)
            WHERE {VALID_INTERVAL_CONDITION} AND points = weeks AND abs(mean_y - level) < 1e-6
            AND isodow(ds) = 1 AND ds BETWEEN '2018-01-01' AND '2018-03-26'),
        median(error) / median(naive), sum(held) / sum(pairs) FROM scored"""

ADAPTIVE_QUALITY_SQL = f"""
    SELECT (SELECT count(*) FROM result), (SELECT 90 * count(*) FROM {VALIDATED_SERIES_SQL}),
        (SELECT count(DISTINCT (store, item, ds)) FROM result
            WHERE {VALID_INTERVAL_CONDITION} AND coalesce(smape <= seeded_smape + 1e-9, seeded_smape IS NULL)),
        median(error) / median(naive), avg(improved)
    FROM (
        SELECT avg(abs(y - yhat)) AS error, avg(abs(y - mean_y)) AS naive,
            avg(coalesce(smape < seeded_smape, false)::INTEGER) AS improved
        FROM result JOIN new_points USING (store, item, ds) JOIN {SERIES_MEANS_SQL} USING (store, item)
        GROUP BY store, item)"""

CHART_QUALITY_SQL = f"""
    SELECT count(*),
        (SELECT sum(DATE '2018-04-01' - first_day)
            FROM {SERIES_MEANS_SQL} JOIN {VALIDATED_SERIES_SQL} USING (store, item)),
        count(*) FILTER ({VALID_INTERVAL_CONDITION} AND {build_decomposition_condition("weekly + yearly")}
            AND coalesce(abs(chart.y - points.y) < 1e-9, chart.y IS NULL AND points.y IS NULL)
            AND coalesce(abs(bend - slope_change), 0) + coalesce(abs(drift), 0) < 1e-6),
        avg(abs(chart.y - yhat)) / avg(abs(chart.y - intercept - slope * (ds - first_day))),
        avg((chart.y BETWEEN yhat_lower AND yhat_upper)::INTEGER)
    FROM (
        SELECT *, lead(trend) OVER days - 2 * trend + lag(trend) OVER days AS bend,
            weekly - lag(weekly, 7) OVER days AS drift
        FROM result WINDOW days AS (PARTITION BY store, item ORDER BY ds)) chart
    LEFT JOIN points USING (store, item, ds) LEFT JOIN ({FIT_TREND}) USING (store, item)"""


def build_named_forecast_quality_sql(model_name, store, horizon):
    return f"""
        WITH own AS (
            SELECT * REPLACE (coalesce(store, 0) AS store), name = 'holiday-demand'
                AND ds IN (SELECT ds FROM holiday_calendar WHERE country = 'XA') AS festive
            FROM result WHERE name = '{model_name}'
        ), known AS (
            SELECT store, item, avg(y) AS mean_y FROM {build_period_means_sql("demand_history", store=store)}
            GROUP BY ALL HAVING count(*) >= 2)
        SELECT (SELECT count(*) FROM own), (SELECT {horizon} * count(*) FROM known),
            (SELECT count(DISTINCT (store, item, ds)) FROM own
                WHERE {VALID_INTERVAL_CONDITION} AND {build_decomposition_condition("weekly + yearly + holidays")}
                AND (festive OR holidays = 0) AND ds - DATE '2017-12-31' BETWEEN 1 AND {horizon}),
            avg(abs(y - yhat)) / avg(abs(y - mean_y)),
            avg((y BETWEEN yhat_lower AND yhat_upper)::INTEGER),
            avg(abs(y - yhat)) FILTER (festive)
                / avg(abs(y - yhat + holidays * if(mode = 'additive', 1, trend))) FILTER (festive)
        FROM own JOIN {build_period_means_sql(UPDATES, store=store)} USING (store, item, ds)
        JOIN known USING (store, item)"""


def get_validated_quality_metrics(data_dir, result, sql):
    """Assert that the result has the expected row count and only valid rows, then return its quality metrics."""
    row_count, expected_count, valid_count, *metrics = query_single_row(
        data_dir, result, sql
    )
    assert row_count == expected_count == valid_count > 0
    return metrics


def test_weekly_forecasts_outperform_weekly_mean_baseline(spark, medium_dir):
    result = training.weekly_forecast(spark, medium_dir)
    relative_mae, coverage = get_validated_quality_metrics(
        medium_dir, result, WEEKLY_QUALITY_SQL
    )
    assert relative_mae <= 0.75 and 0.6 <= coverage <= 0.9


def test_adaptive_models_outperform_mean_baseline_and_seeded_hyperparameters(
    spark, medium_dir
):
    result = training.train_adaptive_models(spark, medium_dir)
    relative_mae, improved_fraction = get_validated_quality_metrics(
        medium_dir, result, ADAPTIVE_QUALITY_SQL
    )
    assert relative_mae <= 0.8 and improved_fraction >= 0.5


def test_chart_tables_cover_all_dates_and_outperform_linear_trend(spark, medium_dir):
    result = training.training_chart_tables(spark, medium_dir)
    relative_mae, coverage = get_validated_quality_metrics(
        medium_dir, result, CHART_QUALITY_SQL
    )
    assert relative_mae <= 0.9 and 0.7 <= coverage <= 0.95


def test_forecast_by_model_name_preserves_ids_horizon_interval_width_and_holidays(
    spark, medium_dir
):
    result = training.forecast_by_model_name(spark, medium_dir).toArrow()
    assert (
        get_validated_quality_metrics(
            medium_dir, result, build_named_forecast_quality_sql("item-demand", "0", 90)
        )[0]
        < 1
    )
    sql = build_named_forecast_quality_sql("holiday-demand", "store", 60)
    relative_mae, coverage, holiday_relative_mae = get_validated_quality_metrics(
        medium_dir, result, sql
    )
    assert (
        relative_mae < 1 and 0.83 <= coverage <= 0.99 and holiday_relative_mae <= 0.85
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (training.weekly_forecast, WEEKLY_QUALITY_SQL),
        (training.train_adaptive_models, ADAPTIVE_QUALITY_SQL),
        (training.training_chart_tables, CHART_QUALITY_SQL),
    ],
    ids=["weekly", "adaptive", "charts"],
)
def test_edge_case_series_produce_complete_and_valid_rows(
    spark, hostile_dir, query, sql
):
    get_validated_quality_metrics(hostile_dir, query(spark, hostile_dir), sql)
