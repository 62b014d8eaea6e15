"""DuckDB reference queries for the jobs and reports in `forecasts`."""

from demandflow.queries.registry_sql import SERVED_VERSIONS
from demandflow.queries.shared_sql import (
    NEXT_QUARTER,
    POINTS,
    PRODUCTION_MODELS,
    USABLE_MODELS,
    VERSION_NUMBER,
    predicted,
    staged,
)

_PRODUCTION_FORECAST = predicted(f"{PRODUCTION_MODELS}, {NEXT_QUARTER}")

FORECAST_PRODUCTION = f"""
    SELECT store, item, store || '-' || item AS ts_id, ds::TIMESTAMP AS ds, trend::FLOAT AS trend,
        week_term::FLOAT AS weekly, year_term::FLOAT AS yearly, yhat::FLOAT AS yhat,
        yhat_lower::FLOAT AS yhat_lower, yhat_upper::FLOAT AS yhat_upper
    FROM {_PRODUCTION_FORECAST}"""

FORECAST_ALL_PRODUCTION_MODELS = f"""
    SELECT name, version, store, item, ds, yhat, yhat_lower, yhat_upper
    FROM {predicted(f"{SERVED_VERSIONS} JOIN {USABLE_MODELS} USING (run_id), {NEXT_QUARTER}")}"""

FORECAST_WITH_FALLBACK = f"""
    WITH released AS (
        SELECT version, run_id, {VERSION_NUMBER} AS number FROM model_versions
        WHERE name = 'store-demand' AND current_stage IN ('Production', 'Archived')
    ), chosen AS (
        SELECT * FROM released JOIN {USABLE_MODELS} USING (run_id)
        WHERE number <= {staged("Production", "number")}
        QUALIFY number = max(number) OVER (PARTITION BY store, item)
    )
    SELECT store, item, ds, version, yhat, yhat_lower, yhat_upper
    FROM {predicted(f"chosen, {NEXT_QUARTER}")}"""

FORECAST_TOTALS = f"""
    SELECT CASE WHEN store IS NOT NULL THEN 'store' WHEN item IS NOT NULL THEN 'item'
            ELSE 'chain' END AS level,
        month, store, item, count(DISTINCT ts_id) AS series, sum(yhat) AS yhat
    FROM (
        SELECT date_trunc('month', ds)::DATE AS month, store, item, (store, item) AS ts_id, yhat
        FROM {_PRODUCTION_FORECAST})
    GROUP BY GROUPING SETS ((month, store), (month, item), (month))"""

FORECAST_WITH_HISTORY = f"""
    WITH models AS {PRODUCTION_MODELS}, points AS {POINTS}, days AS (
        SELECT store, item, ds FROM points UNION SELECT store, item, ds FROM models, {NEXT_QUARTER}
    ), chart AS (
        FROM days JOIN models USING (store, item) LEFT JOIN points USING (store, item, ds)
    )
    SELECT store, item, ds, y, trend, yhat, yhat_lower, yhat_upper FROM {predicted("chart")}"""

SEASONAL_PROFILES = f"""
    WITH models AS {PRODUCTION_MODELS},
    days AS (SELECT i::INTEGER AS day_no, DATE '2017-12-31' + day_no AS ds FROM range(1, 366) r(i))
    SELECT store, item, 'weekly' AS component, day_no, mode, weekly[day_no] AS effect
    FROM models, days WHERE day_no <= 7
    UNION ALL
    SELECT store, item, 'yearly', day_no, mode, year_term FROM {predicted("models, days")}"""

MODEL_CHANGEPOINTS = f"""
    WITH bends AS (
        SELECT store, item, slope, start_day + bend.day::INTEGER AS ds, sum(bend.delta) AS delta
        FROM (SELECT *, unnest(changepoints) AS bend FROM {PRODUCTION_MODELS})
        WHERE bend.delta <> 0 GROUP BY ALL
    )
    SELECT store, item, ds, delta, slope + sum(delta) OVER earlier - delta AS slope_before,
        slope + sum(delta) OVER earlier AS slope_after
    FROM bends WINDOW earlier AS (PARTITION BY store, item ORDER BY ds)"""

SCORE_ROWS = f"""
    WITH requests AS (SELECT DISTINCT update_id, date AS ds, store, item FROM demand_updates)
    SELECT update_id, ds, store, item,
        CASE WHEN ds IS NULL OR store IS NULL OR item IS NULL THEN 'bad_request'
            WHEN mode IS NULL THEN 'no_model' ELSE 'scored' END AS status,
        yhat, yhat_lower, yhat_upper
    FROM {predicted(f"requests LEFT JOIN {PRODUCTION_MODELS} USING (store, item)")}"""

SERIES_FORECAST_LOOKUP = f"""
    WITH chosen AS (
        SELECT *, store || '-' || item AS ts_id FROM {PRODUCTION_MODELS} ORDER BY ts_id LIMIT 1)
    SELECT ts_id, ds, trend, yhat, yhat_lower, yhat_upper
    FROM {predicted(f"chosen, {NEXT_QUARTER}")} ORDER BY ds"""
