"""DuckDB SQL fragments shared by the report queries."""

INTERVAL_Z_SCORE = 1.2815515655446004

UPDATES = "(SELECT DISTINCT * FROM demand_updates)"

HISTORY_AND_UPDATES = f"""(
    SELECT date, store, item, sales FROM demand_history
    UNION ALL SELECT date, store, item, sales FROM {UPDATES})"""

NEXT_QUARTER = "(SELECT DATE '2018-01-01' + i::INTEGER AS ds FROM range(90) days(i))"

VERSION_NUMBER = (
    "CASE WHEN regexp_full_match(version, '[1-9][0-9]{0,8}') THEN version::INTEGER END"
)

IS_CANDIDATE = "val_mape > 0.01 AND NOT isnan(val_mape)"
ORDER_BY_BEST_RUN = "ORDER BY val_mape, start_time DESC, run_id"


def daily_features_sql(readings: str, extra_columns: str = "") -> str:
    return f"""(
        SELECT date AS ds, store, item, avg(sales) AS y, store || '-' || item AS ts_id {extra_columns}
        FROM {readings}
        WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
        GROUP BY date, store, item)"""


def training_points_sql(readings: str) -> str:
    """Build a subquery of finite daily means, with `t` as days since the series' first point."""
    return f"""(
        SELECT ds, store, item, y, ds - min(ds) OVER (PARTITION BY store, item) AS t
        FROM {daily_features_sql(readings)} WHERE isfinite(y))"""


POINTS = training_points_sql("demand_history")


def measures(coverage_tolerance: float = 0.0) -> str:
    return f"""
        count(*) AS pairs,
        avg((y - yhat) ** 2) AS mse,
        sqrt(avg((y - yhat) ** 2)) AS rmse,
        avg(abs(y - yhat)) AS mae,
        CASE WHEN min(abs(y)) >= 1e-8 THEN avg(abs(y - yhat) / abs(y)) END AS mape,
        median(abs(y - yhat) / abs(y)) FILTER (abs(y) >= 1e-8) AS mdape,
        avg(2 * abs(y - yhat) / (abs(y) + abs(yhat))) FILTER (abs(y) + abs(yhat) >= 1e-8) AS smape,
        avg((y BETWEEN yhat_lower - {coverage_tolerance:e} AND yhat_upper + {coverage_tolerance:e})::INTEGER) AS coverage"""


def is_number(document: str, path: str) -> str:
    return f"coalesce(json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


def is_integer(document: str, path: str) -> str:
    return f"""coalesce(json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string({document}, '{path}') AS BIGINT) IS NOT NULL, false)"""


def _all_entries_match(path: str, predicate: str) -> str:
    return f"""json_type(doc, '{path}') = 'ARRAY'
        AND len(list_filter(json_extract(doc, '{path}[*]'), lambda entry: NOT ({predicate}))) = 0"""


_IS_CHANGEPOINT = f"{is_integer('entry', '$.day')} AND {is_number('entry', '$.delta')}"
_IS_FOURIER_TERM = f"{is_number('entry', '$.sin')} AND {is_number('entry', '$.cos')}"

CHECKED_MODELS = f"""(
    SELECT *, coalesce(
        json_extract_string(doc, '$.mode') IN ('additive', 'multiplicative')
        AND {is_number("doc", "$.level")} AND {is_number("doc", "$.slope")}
        AND {is_number("doc", "$.sigma")}
        AND TRY_CAST(json_extract_string(doc, '$.sigma') AS DOUBLE) >= 0
        AND json_array_length(doc, '$.weekly') = 7
        AND {_all_entries_match("$.weekly", is_number("entry", "$"))}
        AND {_all_entries_match("$.changepoints", _IS_CHANGEPOINT)}
        AND {_all_entries_match("$.yearly", _IS_FOURIER_TERM)}, false) AS usable
    FROM (
        SELECT *, CASE WHEN json_valid(model_json) THEN model_json END AS doc
        FROM series_models))"""

USABLE_MODELS = f"""(
    SELECT run_id, store, item, rmse, (start_time AT TIME ZONE 'UTC')::DATE AS start_day,
        unnest(json_transform(doc, '{{
            "mode": "VARCHAR", "level": "DOUBLE", "slope": "DOUBLE", "sigma": "DOUBLE",
            "weekly": ["DOUBLE"], "changepoints": [{{"day": "BIGINT", "delta": "DOUBLE"}}],
            "yearly": [{{"sin": "DOUBLE", "cos": "DOUBLE"}}]}}'))
    FROM {CHECKED_MODELS} WHERE usable)"""


def staged(stage: str, column: str = "run_id") -> str:
    """Build a scalar subquery for `column` of the latest store-demand model version in `stage`."""
    return f"""(
        SELECT {column} FROM (SELECT *, {VERSION_NUMBER} AS number FROM model_versions)
        WHERE name = 'store-demand' AND current_stage = '{stage}' AND number IS NOT NULL
        ORDER BY number DESC LIMIT 1)"""


def models_in_stage_sql(stage: str) -> str:
    return f"(SELECT * FROM {USABLE_MODELS} WHERE run_id = {staged(stage)})"


PRODUCTION_MODELS = models_in_stage_sql("Production")


def predicted(relation: str) -> str:
    """Build a subquery that adds predictions to a relation containing `ds` and the model fields."""
    angle = "2 * pi() * k * (ds - DATE '1970-01-01') / 365.25"
    return f"""(
        SELECT *,
            CASE WHEN mode = 'additive' THEN trend + week_term + year_term
                ELSE trend * (1 + week_term + year_term) END AS yhat,
            yhat - {INTERVAL_Z_SCORE}::DOUBLE * sigma AS yhat_lower,
            yhat + {INTERVAL_Z_SCORE}::DOUBLE * sigma AS yhat_upper
        FROM (
            SELECT *,
                level + slope * (ds - start_day) + coalesce(list_sum(list_transform(changepoints,
                    lambda c: c.delta * greatest(0, (ds - start_day) - c.day))), 0) AS trend,
                weekly[dayofweek(ds) + 1] AS week_term,
                coalesce(list_sum(list_transform(yearly,
                    lambda w, k: w.sin * sin({angle}) + w.cos * cos({angle}))), 0) AS year_term
            FROM {relation}))"""


COMPLETE_FORECASTS = """(
    SELECT DISTINCT origin, ds, store, item, yhat::DOUBLE AS yhat,
        yhat_lower::DOUBLE AS yhat_lower, yhat_upper::DOUBLE AS yhat_upper
    FROM issued_forecasts WHERE isfinite(yhat) AND isfinite(yhat_lower) AND isfinite(yhat_upper))"""
