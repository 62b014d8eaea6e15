"""DuckDB SQL equivalents of the reports in `registry`."""

from demandflow.queries.accuracy_sql import CHAMPION_CHALLENGER
from demandflow.queries.shared_sql import (
    ORDER_BY_BEST_RUN,
    CHECKED_MODELS,
    IS_CANDIDATE,
    VERSION_NUMBER,
    daily_features_sql,
    is_number,
    models_in_stage_sql,
    staged,
)

_EXPERIMENT_RUNS = """(
    SELECT * FROM training_runs WHERE experiment_id IN (
        SELECT experiment_id FROM experiments WHERE name = '/teams/planning/store demand'))"""

_EXPERIMENT_CANDIDATES = f"(SELECT * FROM {_EXPERIMENT_RUNS} WHERE {IS_CANDIDATE})"

_INPUT_SERIES = f"""(
    SELECT store, item, ts_id, count(*) AS days, max(ds) AS last_day
    FROM {daily_features_sql("demand_history")} GROUP BY ALL)"""

SERVED_VERSIONS = f"""(
    SELECT name, version, run_id FROM model_versions WHERE current_stage = 'Production'
    QUALIFY {VERSION_NUMBER} = max({VERSION_NUMBER}) OVER (PARTITION BY name))"""

BEST_RUNS = f"""
    SELECT experiment_id, count(*) AS candidates, first(run_id {ORDER_BY_BEST_RUN}) AS run_id,
        min(val_mape) AS val_mape
    FROM training_runs WHERE {IS_CANDIDATE} GROUP BY experiment_id"""

EXPERIMENT_RUN_ENTRIES = f"""
    WITH runs AS {_EXPERIMENT_RUNS}
    SELECT run_id, 'tag' AS kind, unnest(map_keys(tags)) AS name,
        unnest(map_values(tags)) AS text_value, NULL::DOUBLE AS number_value
    FROM runs
    UNION ALL
    SELECT run_id, 'param', unnest(map_keys(params)), unnest(map_values(params)), NULL FROM runs
    UNION ALL
    SELECT run_id, 'metric', metric, NULL, value
    FROM runs UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^val_')))"""

SEARCH_RUNS = f"""
    SELECT run_id, row_number() OVER ({ORDER_BY_BEST_RUN}) AS place, status, lifecycle_stage, val_mape,
        tags['estimator_name'] AS estimator, params['max_eval'] AS max_eval,
        coalesce(params['partial_model'] = 'True', false) AS partial_model
    FROM {_EXPERIMENT_CANDIDATES}"""

BEST_RUN_PER_EXPERIMENT = f"""
    SELECT experiment_id, name,
        (SELECT count(*) FROM training_runs r WHERE r.experiment_id = e.experiment_id) AS runs,
        coalesce(candidates, 0) AS candidates, run_id, val_mape,
        'runs:/' || run_id || '/model' AS model_uri
    FROM experiments e LEFT JOIN ({BEST_RUNS}) USING (experiment_id)"""

REGISTRY_WITH_BEST_RUN = f"""
    WITH best AS (SELECT * FROM {_EXPERIMENT_CANDIDATES} {ORDER_BY_BEST_RUN} LIMIT 1)
    SELECT name, version,
        CASE WHEN name = 'store-demand' AND current_stage = 'Production' AND EXISTS (FROM best)
            THEN 'Archived' ELSE current_stage END AS current_stage,
        run_id, source
    FROM model_versions
    UNION ALL
    SELECT 'store-demand', (
            SELECT coalesce(max({VERSION_NUMBER}), 0) + 1
            FROM model_versions WHERE name = 'store-demand')::VARCHAR,
        'Production', run_id, artifact_uri || '/model'
    FROM best"""

REGISTRY_WITH_LATEST_VERSIONS = f"""
    SELECT name, version, current_stage AS previous_stage,
        CASE WHEN newest IS NULL THEN current_stage
            WHEN {VERSION_NUMBER} = newest THEN 'Production'
            WHEN current_stage = 'Production' THEN 'Archived'
            ELSE current_stage END AS current_stage
    FROM (SELECT *, max({VERSION_NUMBER}) OVER (PARTITION BY name) AS newest FROM model_versions)"""

REGISTRY_AFTER_CHALLENGE = f"""
    WITH verdict AS (
        SELECT avg(champion_smape - challenger_smape) > 1e-9 AS wins FROM ({CHAMPION_CHALLENGER})
    ), covered AS (
        SELECT count(challenger.mode) / count(*) AS share
        FROM {models_in_stage_sql("Production")}
        LEFT JOIN {models_in_stage_sql("Staging")} challenger USING (store, item)
    )
    SELECT name, version,
        CASE WHEN (wins AND share >= 0.9 AND name = 'store-demand') IS NOT TRUE THEN current_stage
            WHEN version = {staged("Staging", "version")} THEN 'Production'
            WHEN current_stage = 'Production' THEN 'Archived'
            ELSE current_stage END AS current_stage,
        run_id, source
    FROM model_versions, verdict, covered"""

LATEST_VERSIONS = f"""
    SELECT name, current_stage, count(*) AS versions, max(number) AS latest_version,
        first(run_id ORDER BY number DESC) FILTER (number IS NOT NULL) AS run_id,
        CASE WHEN current_stage = 'Production' THEN 'models:/' || name || '/production' END
            AS model_uri
    FROM (SELECT *, {VERSION_NUMBER} AS number FROM model_versions) GROUP BY name, current_stage"""

VERSION_LINEAGE = """
    SELECT v.name, version, current_stage, v.run_id, r.run_id IS NOT NULL AS run_found,
        e.name AS experiment, val_mape, source = artifact_uri || '/model' AS source_matches,
        (SELECT count(*) FROM series_models m WHERE m.run_id = v.run_id) AS stored_models
    FROM model_versions v
    LEFT JOIN training_runs r ON r.run_id = v.run_id
    LEFT JOIN experiments e USING (experiment_id)"""

OUTDATED_PRODUCTION_MODELS = f"""
    WITH served AS (
        SELECT name, version, run_id AS served_run, experiment_id,
            CASE WHEN {IS_CANDIDATE} THEN val_mape END AS to_beat
        FROM {SERVED_VERSIONS} JOIN training_runs USING (run_id)
    )
    SELECT name, version, served_run AS run_id, count(r.run_id) AS better_runs,
        first(r.run_id ORDER BY val_mape, start_time DESC, r.run_id) AS best_run_id,
        min(val_mape) AS best_mape
    FROM served s LEFT JOIN (FROM training_runs WHERE {IS_CANDIDATE}) r
        ON r.experiment_id = s.experiment_id AND (to_beat IS NULL OR val_mape < to_beat)
    GROUP BY name, version, served_run"""

SERVED_MODELS = f"""
    SELECT store, item, store || '-' || item AS ts_id,
        (start_time AT TIME ZONE 'UTC')::DATE AS start_day, model_params,
        mse, rmse, mae, mape, mdape, smape, coverage
    FROM {CHECKED_MODELS} WHERE usable AND run_id = {staged("Production")}"""

STORED_MODEL_CHECK = f"""
    SELECT run_id, store, item, usable, model ->> '$.mode' AS mode,
        (model ->> '$.sigma')::DOUBLE AS sigma,
        json_array_length(model, '$.changepoints')::INTEGER AS changepoints,
        json_array_length(model, '$.yearly')::INTEGER AS yearly_order
    FROM (SELECT *, CASE WHEN usable THEN doc END AS model FROM {CHECKED_MODELS})"""

RUN_MEAN_METRICS = """
    SELECT run_id, 'val_' || measure AS metric,
        avg(value::DOUBLE) FILTER (NOT isnan(value)) AS mean_value,
        count(value) FILTER (NOT isnan(value)) AS series
    FROM series_models
    UNPIVOT INCLUDE NULLS (value FOR measure IN (mse, rmse, mae, mape, mdape, smape, coverage))
    GROUP BY run_id, measure"""

RUN_COMPLETENESS = f"""
    WITH series AS {_INPUT_SERIES}
    SELECT run_id, count(ts_id) AS trained,
        (SELECT count(*) FROM series) - count(ts_id) AS untrained,
        count(*) - count(ts_id) AS surplus,
        (SELECT count(*) FROM series) > count(ts_id) AS partial_model
    FROM series_models LEFT JOIN series USING (store, item) GROUP BY run_id"""

UNTRAINED_SERIES = f"""
    SELECT store, item, ts_id,
        CASE WHEN usable IS NULL THEN 'missing' ELSE 'unusable' END AS reason, days, last_day
    FROM {_INPUT_SERIES}
    LEFT JOIN (FROM {CHECKED_MODELS} WHERE run_id = {staged("Production")}) USING (store, item)
    WHERE usable IS NOT TRUE"""


def _geometric_mean(param_name: str) -> str:
    value = f"TRY_CAST(doc ->> '$.{param_name}' AS DOUBLE)"
    is_positive = f"{is_number('doc', f'$.{param_name}')} AND {value} > 0"
    return f"geomean(CASE WHEN {is_positive} THEN {value} END) AS {param_name}"


WINNING_SETTINGS = f"""
    SELECT run_id,
        CASE WHEN json_type(doc, '$.seasonality_mode') = 'VARCHAR'
            THEN doc ->> '$.seasonality_mode' END AS seasonality_mode,
        count(*) AS series,
        {_geometric_mean("changepoint_prior_scale")},
        {_geometric_mean("seasonality_prior_scale")},
        {_geometric_mean("holidays_prior_scale")},
        avg(smape::DOUBLE) FILTER (isfinite(smape)) AS mean_smape
    FROM (SELECT *, CASE WHEN json_valid(model_params) THEN model_params END doc FROM series_models)
    GROUP BY 1, 2"""
