"""DuckDB reference queries for the reports in `accuracy`."""

from demandflow.queries.shared_sql import (
    COMPLETE_FORECASTS,
    POINTS,
    UPDATES,
    measures,
    models_in_stage_sql,
    training_points_sql,
    predicted,
)

SCORED_PAIRS = f"(FROM {COMPLETE_FORECASTS} JOIN {POINTS} USING (ds, store, item))"

_FINITE_FORECASTS = """(
    SELECT DISTINCT origin, ds, store, item, yhat::DOUBLE AS yhat
    FROM issued_forecasts WHERE isfinite(yhat))"""

_NEW_POINTS = training_points_sql(f"(FROM {UPDATES} WHERE date > DATE '2017-12-31')")


def _scores_on_new_points(stage: str) -> str:
    return f"""(
        SELECT store, item, avg(yhat - y) AS bias, any_value(rmse)::DOUBLE AS stored, {measures()}
        FROM {predicted(f"{_NEW_POINTS} JOIN {models_in_stage_sql(stage)} USING (store, item)")}
        GROUP BY store, item)"""


FORECAST_VS_ACTUAL = f"""
    SELECT origin, store, item, ds, (ds - origin)::INTEGER AS lead_days, yhat, y,
        CASE WHEN isfinite(yhat) THEN y - yhat::DOUBLE END AS error,
        CASE WHEN isfinite(yhat_lower) AND isfinite(yhat_upper)
            THEN y BETWEEN yhat_lower::DOUBLE AND yhat_upper::DOUBLE END AS covered
    FROM (SELECT DISTINCT * FROM issued_forecasts) LEFT JOIN {POINTS} USING (ds, store, item)"""

SERIES_ACCURACY = f"""
    SELECT origin, store, item, {measures()} FROM {SCORED_PAIRS} GROUP BY origin, store, item"""

ACCURACY_BY_HORIZON = f"""
    SELECT origin, lead_days, pairs, bias, mae, rmse, smape, coverage FROM (
        SELECT origin, (ds - origin)::INTEGER AS lead_days, avg(yhat - y) AS bias, {measures()}
        FROM {SCORED_PAIRS} GROUP BY 1, 2)"""

WORST_SERIES_PER_STORE = f"""
    SELECT store,
        row_number() OVER (PARTITION BY store ORDER BY round(total_error, 6) DESC, item)::INTEGER
            AS place,
        item, pairs, total_error,
        total_error / nullif(sum(total_error) OVER (PARTITION BY store), 0) AS error_share
    FROM (
        SELECT store, item, count(*) AS pairs, sum(abs(y - yhat)) AS total_error
        FROM {SCORED_PAIRS} GROUP BY store, item)
    QUALIFY place <= 3"""

SKILL_AGAINST_NAIVE = f"""
    WITH points AS {POINTS}
    SELECT origin, store, item, count(*) AS pairs, avg(abs(actual.y - yhat)) AS mae,
        avg(abs(actual.y - naive.y)) AS naive_mae,
        CASE WHEN naive_mae >= 1e-8 THEN mae / naive_mae END AS relative_mae
    FROM {_FINITE_FORECASTS} f
    JOIN points actual USING (store, item, ds)
    JOIN points naive USING (store, item)
    WHERE naive.ds BETWEEN origin - 6 AND origin AND dayofweek(naive.ds) = dayofweek(f.ds)
    GROUP BY origin, store, item"""

FORECAST_REVISIONS = f"""
    WITH issued AS {_FINITE_FORECASTS}
    SELECT a.origin, a.store, a.item, count(*) AS days, sum(a.yhat) AS total,
        sum(b.yhat) AS previous_total, max(abs(a.yhat - b.yhat)) AS max_change
    FROM issued a ASOF JOIN issued b
        ON a.store = b.store AND a.item = b.item AND a.ds = b.ds AND a.origin > b.origin
    GROUP BY ALL"""

FORECAST_TAIL = """
    SELECT ds, store || '-' || item AS ts_id, yhat, yhat_lower, yhat_upper FROM (
        SELECT DISTINCT * FROM issued_forecasts
        WHERE origin = (SELECT max(origin) FROM issued_forecasts)
        ORDER BY ds DESC, store DESC, item DESC LIMIT 90)
    ORDER BY ds, store, item"""

CHAMPION_CHALLENGER = f"""
    SELECT store, item, a.pairs AS points, a.smape AS champion_smape, b.smape AS challenger_smape,
        CASE WHEN a.smape - b.smape > 1e-9 THEN 'challenger' ELSE 'champion' END AS winner
    FROM {_scores_on_new_points("Production")} a
    JOIN {_scores_on_new_points("Staging")} b USING (store, item)"""

DRIFTED_SERIES = f"""
    SELECT store, item, pairs AS points, bias, rmse AS new_rmse,
        CASE WHEN isfinite(stored) THEN stored END AS stored_rmse,
        CASE WHEN pairs >= 7 THEN rmse > 1.5 * stored_rmse END AS drifted
    FROM {_scores_on_new_points("Production")}"""
