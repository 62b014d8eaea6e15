"""Resolve registry versions to stored models for serving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.operators.models import filter_models_by_run, load_usable_models
from demandflow.operators.registry import (
    PRODUCTION,
    get_latest_version_in_stage,
    get_released_runs,
    get_production_versions,
)
from demandflow.operators.runs import RankingCriterion, rank_runs
from demandflow.operators.scaling import lookup_join, salted_lookup_join


def get_stored_models_in_stage(
    versions: DataFrame, stored_models: DataFrame, name: str, stage: str = PRODUCTION
) -> DataFrame:
    """Return the stored rows for a model's highest version in a stage, or no rows if it has none.

    The run ID is resolved first so that it is pushed down to the model scan as a literal filter.
    """
    version = get_latest_version_in_stage(versions, name, stage)
    return filter_models_by_run(stored_models, version.run_id if version else None)


def get_all_production_models(
    versions: DataFrame, stored_models: DataFrame
) -> DataFrame:
    """Return the usable models of each production version, with its `name` and `version`."""
    joined_df = salted_lookup_join(
        stored_models, get_production_versions(versions), ["run_id"]
    )
    return load_usable_models(joined_df.filter(col("name").isNotNull()))


def find_unserved_names(versions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the registered model names missing from `forecasts`, each with a `reason`."""
    reason = (
        when(col("version").isNull(), "no_production_version")
        .when(col("run_id").isNull(), "no_run")
        .otherwise("no_usable_models")
    )
    return (
        versions.select("name")
        .distinct()
        .join(forecasts.select("name").distinct(), "name", "anti")
        .join(get_production_versions(versions), "name", "left")
        .select("name", reason.alias("reason"))
    )


def rank_servable_runs(
    runs: DataFrame,
    stored_models: DataFrame,
    criterion: RankingCriterion = RankingCriterion(),
) -> DataFrame:
    """Return each candidate's rank (`place`), usable model count (`models`) and skip reason (`passed_over`)."""
    ranked_runs = rank_runs(runs, criterion).select("run_id", "place", criterion.metric)
    joined_df = salted_lookup_join(
        stored_models, ranked_runs.select("run_id", "place"), ["run_id"]
    )
    model_counts = (
        load_usable_models(joined_df.filter(col("place").isNotNull()))
        .groupBy("run_id")
        .count()
    )
    return ranked_runs.join(model_counts, "run_id", "left").select(
        *ranked_runs.columns,
        coalesce("count", lit(0)).alias("models"),
        when(col("count").isNull(), "no_usable_models").alias("passed_over"),
    )


def fill_missing_models(
    models: DataFrame,
    fallback_models: DataFrame,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Add fallback models for the series missing from `models`."""
    return models.unionByName(
        fallback_models.join(models.select(*id_cols), list(id_cols), "anti")
    )


def compute_model_coverage(
    series: DataFrame, models: DataFrame, id_cols: Sequence[str] = SERIES_ID_COLUMNS
) -> float:
    """Return the fraction of series that have a model, or 1 if there are no series."""
    coverage_df = series.select(*id_cols).join(
        models.select(*id_cols, lit(1).alias("_known")), [*id_cols], "left"
    )
    return coverage_df.agg(expr("coalesce(avg(coalesce(_known, 0)), 1D)")).first()[0]


def get_latest_released_models(
    versions: DataFrame,
    stored_models: DataFrame,
    name: str,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Return each series' latest usable model among current and former production versions."""
    models = load_usable_models(
        lookup_join(
            stored_models, get_released_runs(versions, name), ["run_id"], "inner"
        )
    )
    model_struct = struct(
        col("number").cast("string").alias("version"), "start_day", "model"
    )
    latest_models = models.groupBy(*id_cols).agg(
        max_by(model_struct, "number").alias("choice")
    )
    return latest_models.select(*id_cols, "choice.*")
