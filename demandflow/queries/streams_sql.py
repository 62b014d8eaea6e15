"""DuckDB SQL batch queries that reproduce the final results of the jobs in `streams`."""

from demandflow.queries.shared_sql import (
    COMPLETE_FORECASTS,
    HISTORY_AND_UPDATES,
    PRODUCTION_MODELS,
    UPDATES,
    measures,
    training_points_sql,
    predicted,
)

INTERVAL_ALERTS = f"""
    WITH readings AS (SELECT *, date AS ds FROM {UPDATES} WHERE isfinite(sales))
    SELECT update_id, ds, store, item, sales, yhat, yhat_lower, yhat_upper,
        CASE WHEN sales < yhat_lower THEN 'below' ELSE 'above' END AS side
    FROM {predicted(f"readings JOIN {PRODUCTION_MODELS} USING (store, item)")}
    WHERE sales NOT BETWEEN yhat_lower AND yhat_upper"""

STORE_ACCURACY = f"""
    SELECT origin, store, pairs, mae, rmse, coverage FROM (
        SELECT origin, store, {measures()}
        FROM {COMPLETE_FORECASTS} JOIN {training_points_sql(UPDATES)} USING (ds, store, item)
        GROUP BY origin, store)"""

MONTHLY_SALES = f"""
    SELECT date_trunc('month', date)::DATE AS month, count(*) FILTER (isfinite(sales)) AS readings,
        count(*) - readings AS skipped, sum(sales) FILTER (isfinite(sales)) AS sales
    FROM {HISTORY_AND_UPDATES} GROUP BY 1"""

SERIES_TRENDS = f"""
    SELECT store, item, count(*) AS points, min(ds) AS first_day, max(ds) AS last_day,
        regr_intercept(y, t) AS intercept, regr_slope(y, t) AS slope
    FROM {training_points_sql(HISTORY_AND_UPDATES)} GROUP BY store, item HAVING count(*) >= 2"""
