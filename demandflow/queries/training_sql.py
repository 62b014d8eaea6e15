"""DuckDB SQL equivalents of the weekday model's cross-validation and tuning in `training`."""

from demandflow.queries.shared_sql import (
    NEXT_QUARTER,
    POINTS,
    INTERVAL_Z_SCORE,
    daily_features_sql,
    measures,
)

CV_FOLDS = f"""
    WITH cut AS (
        SELECT *, max(ds) OVER (PARTITION BY store, item) - back AS cutoff
        FROM {POINTS}, (VALUES (1, 90), (2, 135), (3, 180)) folds(fold, back)
    )
    SELECT store, item, fold, cutoff,
        count(*) FILTER (ds <= cutoff) AS train_points,
        count(*) FILTER (ds - cutoff BETWEEN 1 AND 90) AS test_points,
        train_points >= 2 AND test_points >= 1 AS usable
    FROM cut GROUP BY store, item, fold, cutoff"""

# Fold 0 is the final refit: it trains on all points and has no test set.
_STEPS = f"""
    WITH cut AS (
        SELECT *, dayofweek(ds) AS weekday,
            ds - (max(ds) OVER (PARTITION BY store, item) - back) AS lead
        FROM {POINTS}, (VALUES (0, 0), (1, 90), (2, 135), (3, 180)) folds(fold, back)
    ), lines AS (
        SELECT store, item, fold, min(ds) AS first_day, regr_intercept(y, t) a, regr_slope(y, t) b
        FROM cut WHERE lead <= 0 GROUP BY store, item, fold HAVING count(*) >= 2
    ), residuals AS (
        SELECT *, a + b * t AS g,
            CASE WHEN lead > 0 THEN NULL
                WHEN mode = 'additive' THEN y - g
                WHEN abs(g) >= 1e-8 THEN y / g - 1 END AS residual
        FROM cut JOIN lines USING (store, item, fold),
            (VALUES ('additive', 4), ('multiplicative', 0.25)) settings(mode, penalty)
    ), effects AS (
        SELECT store, item, fold, mode, weekday,
            coalesce(sum(residual), 0) / (count(residual) + penalty) AS s
        FROM residuals GROUP BY store, item, fold, mode, penalty, weekday
    ), fitted AS (
        SELECT store, item, mode, fold, ds, y, lead,
            CASE WHEN mode = 'additive' THEN g + s ELSE g * (1 + s) END AS yhat
        FROM residuals JOIN effects USING (store, item, fold, mode, weekday)
    ), margins AS (
        SELECT store, item, fold, mode, {INTERVAL_Z_SCORE}::DOUBLE * sqrt(avg((y - yhat) ** 2)) AS margin
        FROM fitted WHERE lead <= 0 GROUP BY store, item, fold, mode
    ), predictions AS (
        SELECT store, item, mode, fold, ds, y, yhat,
            yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
        FROM fitted JOIN margins USING (store, item, fold, mode) WHERE lead BETWEEN 1 AND 90
    ), scores AS (
        SELECT store, item, mode, {measures(1e-8)} FROM predictions GROUP BY store, item, mode
    ), metrics AS (
        SELECT *, (mode = 'multiplicative') = coalesce(
            max(smape) FILTER (mode = 'additive') OVER series
            - max(smape) FILTER (mode = 'multiplicative') OVER series > 1e-9, false) AS best
        FROM scores WINDOW series AS (PARTITION BY store, item)
    )"""

CV_PREDICTIONS = f"{_STEPS} SELECT * FROM predictions"

CV_METRICS = f"{_STEPS} SELECT * FROM metrics"

TUNED_FORECAST = f"""{_STEPS}, days AS (
        SELECT store, item, fold, mode, ds, dayofweek(ds) AS weekday, margin,
            a + b * (ds - first_day) AS trend
        FROM metrics JOIN margins USING (store, item, mode) JOIN lines USING (store, item, fold),
            {NEXT_QUARTER}
        WHERE best AND fold = 0
    )
    SELECT store, item, ds, mode, trend, coalesce(s, 0) AS weekly,
        CASE WHEN mode = 'additive' THEN trend + weekly ELSE trend * (1 + weekly) END AS yhat,
        yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
    FROM days LEFT JOIN effects USING (store, item, fold, mode, weekday)"""

TRAINING_RUN_RECORD = f"""{_STEPS}, winners AS (SELECT * FROM metrics WHERE best), entries AS (
        SELECT *, NULL::DOUBLE AS number_value FROM (VALUES
            ('tag', 'estimator_name', 'trend_weekday'), ('param', 'interval_width', '0.8'),
            ('param', 'num_folds', '3'), ('param', 'max_eval', '2'),
            ('param', 'trial_timeout', '7110')) texts(kind, name, text_value)
        UNION ALL
        SELECT 'param', 'partial_model', 'True', NULL
        WHERE EXISTS (FROM {daily_features_sql("demand_history")} ANTI JOIN winners USING (store, item))
        UNION ALL
        SELECT 'metric', 'val_' || measure, NULL, avg(value) FROM winners
        UNPIVOT INCLUDE NULLS (value FOR measure IN (mse, rmse, mae, mape, mdape, smape, coverage))
        GROUP BY measure
    )
    SELECT * FROM entries WHERE EXISTS (FROM winners)"""
