"""Model registry operations for registered models, versions and stages."""

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    max_by,
    when,
)

from demandflow.errors import ConfigError, UnknownModelError
from demandflow.operators.runs import RankingCriterion, model_artifact_path
from demandflow.operators.scaling import (
    lookup_join,
    salted_lookup_join,
    with_global_row_number,
)

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)


def parse_version_number() -> Column:
    """Parse `version` as an integer so that '10' sorts after '9'. Invalid versions become null."""
    version = col("version")
    return when(version.rlike(r"\A[1-9][0-9]{0,8}\z"), version.try_cast("int"))


def filter_versions_by_name(versions: DataFrame, name: str) -> DataFrame:
    return versions.filter(col("name") == name)


def filter_versions_by_stage(versions: DataFrame, *stages: str) -> DataFrame:
    return versions.filter(col("current_stage").isin(*stages))


def get_latest_version_in_stage(
    versions: DataFrame, name: str, stage: str = PRODUCTION
) -> Row | None:
    """Return a model's highest version in the given stage, or None if there is none."""
    valid_versions = filter_versions_by_stage(
        filter_versions_by_name(versions, name), stage
    ).filter(parse_version_number().isNotNull())
    return (
        valid_versions.orderBy(parse_version_number().desc())
        .select("version", "run_id")
        .first()
    )


def resolve_run_id(versions: DataFrame, model_uri: str) -> str:
    """Resolve a model URI to its run ID.

    Accepts `runs:/<run id>/model`, `models:/<name>/<version>` or `models:/<name>/<stage>`.
    Stages are case-insensitive and resolve to their highest version.
    """
    if run_match := re.fullmatch(r"runs:/(.+)/model", model_uri):
        return run_match[1]
    model_match = re.fullmatch(r"models:/(.+)/([^/]+)", model_uri)
    if not model_match:
        raise ConfigError(
            f"{model_uri!r} is neither runs:/<id>/model nor models:/<name>/<stage>"
        )
    name, version_or_stage = model_match.groups()
    if version_or_stage.capitalize() in STAGES:
        version_row = get_latest_version_in_stage(
            versions, name, version_or_stage.capitalize()
        )
    else:
        version_row = (
            filter_versions_by_name(versions, name)
            .filter(col("version") == version_or_stage)
            .first()
        )
    if version_row is None or version_row.run_id is None:
        raise UnknownModelError(f"no run is registered as {model_uri}")
    return version_row.run_id


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest version for each model and stage."""
    production_uri = concat(lit("models:/"), "name", lit("/production"))
    return versions.groupBy("name", "current_stage").agg(
        count("*").alias("versions"),
        F.max(parse_version_number()).alias("latest_version"),
        max_by("run_id", parse_version_number()).alias("run_id"),
        when(col("current_stage") == PRODUCTION, production_uri).alias("model_uri"),
    )


def get_production_versions(versions: DataFrame) -> DataFrame:
    """Return the name, version and run_id of each model's highest production version."""
    return (
        get_latest_versions(filter_versions_by_stage(versions, PRODUCTION))
        .filter(col("latest_version").isNotNull())
        .select("name", col("latest_version").cast("string").alias("version"), "run_id")
    )


def get_released_runs(versions: DataFrame, name: str) -> DataFrame:
    """Return a model's current and former production runs, each with its highest version `number`."""
    production_version = get_latest_version_in_stage(versions, name)
    return (
        filter_versions_by_stage(
            filter_versions_by_name(versions, name), PRODUCTION, ARCHIVED
        )
        .filter(
            parse_version_number()
            <= (int(production_version.version) if production_version else 0)
        )
        .groupBy("run_id")
        .agg(F.max(parse_version_number()).alias("number"))
    )


def get_next_version(versions: DataFrame, name: str) -> str:
    max_version = (
        filter_versions_by_name(versions, name)
        .agg(F.max(parse_version_number()))
        .first()[0]
    )
    return str((max_version or 0) + 1)


def build_version_row(run: DataFrame, name: str, version: str) -> DataFrame:
    """Build the row that registers a run as an unstaged model version."""
    return run.select(
        lit(name).alias("name"),
        lit(version).alias("version"),
        lit(UNSTAGED).alias("current_stage"),
        "run_id",
        model_artifact_path(col("artifact_uri")).alias("source"),
        current_timestamp().alias("created_at"),
    )


def move(
    versions: DataFrame, target_version: Column, stage: str = PRODUCTION
) -> DataFrame:
    """Transition `target_version` to `stage`, recording each row's prior stage in `previous_stage`.

    Promoting a version to production archives the versions it replaces. Rows where
    `target_version` is null keep their stage.
    """
    if stage not in STAGES:
        raise ConfigError(f"the stage must be one of {STAGES}, not {stage!r}")
    current_stage = col("current_stage")
    new_stage = when(col("version") == target_version, stage)
    if stage == PRODUCTION:
        new_stage = new_stage.when(
            target_version.isNotNull() & (current_stage == PRODUCTION), ARCHIVED
        )
    updates = {
        "previous_stage": current_stage,
        "current_stage": new_stage.otherwise(current_stage),
    }
    return versions.withColumns(updates)


def promote_latest(versions: DataFrame) -> DataFrame:
    """Promote the highest version of each model to production."""
    latest_versions = versions.groupBy("name").agg(
        F.max(parse_version_number()).cast("string").alias("newest")
    )
    return move(lookup_join(versions, latest_versions, ["name"]), col("newest")).drop(
        "newest"
    )


def trace_lineage(
    versions: DataFrame,
    runs: DataFrame,
    experiments: DataFrame,
    stored_models: DataFrame,
) -> DataFrame:
    """Trace each version to its run, experiment, artifact path and stored models."""
    experiment_names = experiments.select(
        "experiment_id", col("name").alias("experiment")
    )
    run_metadata = runs.select("run_id", "experiment_id", "val_mape", "artifact_uri")
    enriched_runs = salted_lookup_join(
        run_metadata, experiment_names, ["experiment_id"]
    ).select(
        "run_id", "experiment", "val_mape", "artifact_uri", lit(True).alias("run_found")
    )
    model_counts = stored_models.groupBy("run_id").agg(
        count("*").alias("stored_models")
    )
    run_lineage = enriched_runs.join(model_counts, "run_id", "full")
    return salted_lookup_join(versions, run_lineage, ["run_id"]).select(
        "name",
        "version",
        "current_stage",
        "run_id",
        col("run_found").isNotNull().alias("run_found"),
        "experiment",
        "val_mape",
        (col("source") == model_artifact_path(col("artifact_uri"))).alias(
            "source_matches"
        ),
        coalesce("stored_models", lit(0)).alias("stored_models"),
    )


def find_outdated_models(
    versions: DataFrame,
    runs: DataFrame,
    criterion: RankingCriterion = RankingCriterion(),
) -> DataFrame:
    """For each production model, count the better runs in its experiment and return the best one.

    Candidates are ranked once by experiment and error. The count is the difference between the
    experiment's first position and the first position with the production run's error, which avoids
    a pairwise join of runs. If the production run is not a candidate, all candidates count as better.
    """
    score_cols = ["experiment_id", criterion.metric]
    ranked_runs = with_global_row_number(
        runs.filter(criterion.admits()).select(*score_cols, "start_time", "run_id"),
        [col("experiment_id"), *criterion.order()],
        "position",
    )
    score_positions = ranked_runs.groupBy(score_cols).agg(
        F.min("position").alias("own_position")
    )
    experiment_stats = ranked_runs.groupBy("experiment_id").agg(
        F.min("position").alias("top_position"),
        count("*").alias("candidates"),
        criterion.best().alias("best"),
    )
    production_runs = get_production_versions(versions).join(
        runs.select("run_id", *score_cols), "run_id"
    )
    num_better_runs = coalesce(
        col("own_position") - col("top_position"), "candidates", lit(0)
    )
    best_run = when(num_better_runs > 0, col("best"))
    return lookup_join(
        lookup_join(production_runs, score_positions, score_cols),
        experiment_stats,
        ["experiment_id"],
    ).select(
        "name",
        "version",
        "run_id",
        num_better_runs.alias("better_runs"),
        best_run["run_id"].alias("best_run_id"),
        best_run[criterion.metric].alias(
            f"best_{criterion.metric.removeprefix('val_')}"
        ),
    )
