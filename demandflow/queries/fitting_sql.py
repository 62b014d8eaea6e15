"""DuckDB reference queries for the closed-form fits in `fitting`."""

from demandflow.queries.shared_sql import POINTS

_POINTS_WITH_TREND = f"""(
    SELECT *, regr_intercept(y, t) OVER series AS a, regr_slope(y, t) OVER series AS b,
        a + b * t AS g
    FROM {POINTS}
    WINDOW series AS (PARTITION BY store, item) QUALIFY count(*) OVER series >= 2)"""

FIT_TREND = f"""
    SELECT store, item, min(ds) AS first_day, count(*) AS points, min(a) AS intercept,
        min(b) AS slope, sqrt(avg((y - g) ** 2)) AS rmse
    FROM {_POINTS_WITH_TREND} GROUP BY store, item"""

WEEKDAY_EFFECTS = f"""
    WITH residuals AS (
        SELECT store, item, mode, scale, weekday::INTEGER AS weekday,
            CASE WHEN dayofweek(ds) + 1 <> weekday THEN NULL
                WHEN mode = 'additive' THEN y - g
                WHEN abs(g) >= 1e-8 THEN y / g - 1 END AS residual
        FROM {_POINTS_WITH_TREND}, range(1, 8) week(weekday),
            (VALUES ('additive', 0.5), ('multiplicative', 2.0)) settings(mode, scale)
    )
    SELECT store, item, mode, weekday, count(residual) AS points,
        coalesce(sum(residual), 0) / (count(residual) + 1 / scale ** 2) AS effect
    FROM residuals GROUP BY store, item, mode, scale, weekday"""

HOLIDAY_EFFECTS = f"""
    WITH points AS {POINTS},
    holidays AS (SELECT DISTINCT ds, holiday FROM holiday_calendar WHERE country = 'XA'),
    lines AS (
        SELECT store, item, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
        FROM points ANTI JOIN holidays USING (ds) GROUP BY store, item HAVING count(*) >= 2
    )
    SELECT store, item, holiday, count(*) AS points,
        sum(y - a - b * t) / (count(*) + 0.25) AS effect
    FROM points JOIN holidays USING (ds) JOIN lines USING (store, item)
    GROUP BY store, item, holiday"""

TREND_CHANGEPOINTS = f"""
    WITH segments AS (
        SELECT store, item, segment::INTEGER AS segment, min(ds) AS start_day, count(*) AS points,
            CASE WHEN count(*) > 1 THEN regr_slope(y, t) END AS slope
        FROM (
            SELECT *, 5 * t // (max(t) OVER (PARTITION BY store, item) + 1) AS segment
            FROM {POINTS})
        GROUP BY ALL
    )
    SELECT *, slope - lag(slope) OVER (PARTITION BY store, item ORDER BY segment) AS slope_change
    FROM segments"""
