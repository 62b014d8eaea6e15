"""Search and rank training runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnan,
    lit,
    map_entries,
    struct,
    transform,
    unix_micros,
    when,
)

from demandflow.config import METRICS
from demandflow.operators.scaling import with_global_row_number


@dataclass(frozen=True)
class RankingCriterion:
    """The metric used to rank runs. Errors at or below `floor` are excluded as implausibly low."""

    metric: str = "val_mape"
    floor: float = 0.01

    def admits(self) -> Column:
        """Return the filter for candidate runs. NaN needs its own check, as Spark orders it above any floor."""
        return (col(self.metric) > self.floor) & ~isnan(self.metric)

    def order(self) -> list[Column]:
        """Return ascending sort keys: lowest error, then latest start time, then smallest run ID."""
        return [col(self.metric), -unix_micros("start_time"), col("run_id")]

    def best(self) -> Column:
        """Aggregate to a struct with the best candidate's metric and run_id, or null if there is none."""
        return F.min(when(self.admits(), struct(*self.order())))


def run_model_uri(run_id: Column) -> Column:
    return concat(lit("runs:/"), run_id, lit("/model"))


def model_artifact_path(artifact_uri: Column) -> Column:
    return concat(artifact_uri, lit("/model"))


def find_experiment(experiments: DataFrame, name: str) -> int | None:
    """Return the ID of the experiment with this exact name, or None if there is none."""
    return (
        experiments.filter(col("name") == name).agg(F.min("experiment_id")).first()[0]
    )


def filter_runs_by_experiment(runs: DataFrame, experiment_id: int | None) -> DataFrame:
    return runs.filter(col("experiment_id") == lit(experiment_id))


def explode_run_entries(runs: DataFrame) -> DataFrame:
    """Convert runs to long format, with one row per tag, parameter and metric."""

    def build_entry(
        kind: str, name: Column, text_value: Column | None, number_value: Column | None
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            name.alias("name"),
            lit(text_value).cast("string").alias("text_value"),
            lit(number_value).cast("double").alias("number_value"),
        )

    def build_text_entries(kind: str, map_col: str) -> Column:
        pairs = coalesce(map_entries(map_col), array())
        return transform(
            pairs, lambda pair: build_entry(kind, pair["key"], pair["value"], None)
        )

    metrics = [
        build_entry("metric", lit(f"val_{m}"), None, col(f"val_{m}")) for m in METRICS
    ]
    entries = concat(
        build_text_entries("tag", "tags"),
        build_text_entries("param", "params"),
        array(*metrics),
    )
    return runs.select("run_id", inline(entries))


def get_best_run(
    runs: DataFrame, criterion: RankingCriterion = RankingCriterion()
) -> DataFrame:
    """Return the best candidate run (at most one row), regardless of status or lifecycle stage."""
    return runs.filter(criterion.admits()).orderBy(*criterion.order()).limit(1)


def rank_runs(
    runs: DataFrame, criterion: RankingCriterion = RankingCriterion()
) -> DataFrame:
    """Return all candidate runs with their rank in `place` (1 is best) and their main settings."""
    candidates = runs.filter(criterion.admits()).select(
        "run_id",
        "start_time",
        "status",
        "lifecycle_stage",
        criterion.metric,
        col("tags")["estimator_name"].alias("estimator"),
        col("params")["max_eval"].alias("max_eval"),
        col("params")["partial_model"].eqNullSafe("True").alias("partial_model"),
    )
    ranked_runs = with_global_row_number(candidates, criterion.order(), "place")
    return ranked_runs.select("run_id", "place", *candidates.columns[2:])


def get_best_run_per_experiment(
    runs: DataFrame, criterion: RankingCriterion = RankingCriterion()
) -> DataFrame:
    """Return each experiment's run counts and best run, using one streaming-compatible aggregation."""
    return runs.groupBy("experiment_id").agg(
        count("*").alias("runs"),
        count_if(criterion.admits()).alias("candidates"),
        criterion.best()["run_id"].alias("run_id"),
        criterion.best()[criterion.metric].alias(criterion.metric),
    )


def summarize_experiments(
    experiments: DataFrame,
    runs: DataFrame,
    criterion: RankingCriterion = RankingCriterion(),
) -> DataFrame:
    """Return run counts and the best model URI for each experiment, including those without runs."""
    return (
        experiments.select("experiment_id", "name")
        .join(get_best_run_per_experiment(runs, criterion), "experiment_id", "left")
        .fillna(0, ["runs", "candidates"])
        .withColumn("model_uri", run_model_uri(col("run_id")))
    )
