"""Stored models: one row per run and series, with the JSON-serialized model and its metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    exp,
    expr,
    inline,
    lit,
    log,
    to_json,
    when,
)

from demandflow.config import METRICS, SERIES_ID_COLUMNS
from demandflow.functions.dates import to_utc_midnight, to_utc_date
from demandflow.functions.expressions import (
    prevent_inlining,
    finite_or_null,
    named_exprs,
)
from demandflow.functions.json_fields import (
    variant_to_double,
    parse_json_object,
    variant_to_string,
)
from demandflow.functions.model import (
    complete_model_or_null,
    model_to_json,
    parse_model,
    yearly_term,
)
from demandflow.operators.scaling import lookup_join, spread
from demandflow.operators.search import LOG_SCALE_RANGES


def stored_model_columns() -> list[Column]:
    """Return the non-ID columns stored per trained series: model, params, start time and metrics."""
    return [
        model_to_json().alias("model_json"),
        to_json("setting").alias("model_params"),
        to_utc_midnight("start_day").alias("start_time"),
        *map(col, METRICS),
    ]


def filter_models_by_run(stored_models: DataFrame, run_id: str | None) -> DataFrame:
    """Return the rows for `run_id`, or no rows if it is None."""
    return stored_models.filter(col("run_id") == lit(run_id))


def load_models(stored_models: DataFrame) -> DataFrame:
    """Add `start_day` and the parsed `model`, which is null if the JSON is invalid or incomplete."""
    parsed = stored_models.withColumn(
        "parsed", prevent_inlining(parse_model("model_json"))
    )
    model_cols = {
        "model": complete_model_or_null(),
        "start_day": to_utc_date("start_time"),
    }
    return parsed.withColumns(model_cols).drop("parsed")


def load_usable_models(stored_models: DataFrame) -> DataFrame:
    """Load the models, filter out unusable ones and drop the raw JSON column."""
    return (
        load_models(stored_models).filter(col("model").isNotNull()).drop("model_json")
    )


def mean_validation_metrics() -> list[Column]:
    """Return the run metrics val_mse to val_coverage as unweighted means, ignoring null and NaN."""
    return named_exprs(
        **{f"val_{name}": f"avg(nanvl({name}, NULL))" for name in METRICS}
    )


def compute_run_metrics(stored_models: DataFrame) -> DataFrame:
    """Return one row per run and metric, with its mean and the number of series averaged."""
    count_exprs = named_exprs(
        **{name: f"count(nanvl({name}, NULL))" for name in METRICS}
    )
    metric_structs = (
        f"struct('val_{m}' metric, val_{m} mean_value, {m} series)" for m in METRICS
    )
    wide_metrics = stored_models.groupBy("run_id").agg(
        *mean_validation_metrics(), *count_exprs
    )
    return wide_metrics.selectExpr(
        "run_id", f"inline(array({', '.join(metric_structs)}))"
    )


def find_untrained_series(
    series: DataFrame, stored_models: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Return the series whose model is missing or unusable in a single run, with the `reason`."""
    model_status = load_models(stored_models).select(
        *ids, col("model").isNotNull().alias("usable")
    )
    reason = when(col("usable").isNull(), "missing").when(~col("usable"), "unusable")
    return (
        series.join(model_status, list(ids), "left")
        .select(*series.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def compute_run_completeness(
    series: DataFrame, stored_models: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Count each run's trained and untrained input series, and its models with no input series."""
    joined = lookup_join(stored_models, series.withColumn("is_input", lit(True)), ids)
    return (
        joined.groupBy("run_id")
        .agg(count("is_input").alias("trained"), count("*").alias("models"))
        .select(
            "run_id",
            "trained",
            (series.agg(count("*")).scalar() - col("trained")).alias("untrained"),
            (col("models") - col("trained")).alias("surplus"),
        )
        .withColumn("partial_model", col("untrained") > 0)
    )


def summarize_best_params(stored_models: DataFrame) -> DataFrame:
    """Return the series count, geometric mean prior scales and mean sMAPE per run and mode."""
    params_schema = ", ".join(
        f"{name} variant" for name in ("seasonality_mode", *LOG_SCALE_RANGES)
    )
    return (
        stored_models.withColumn(
            "params", prevent_inlining(parse_json_object("model_params", params_schema))
        )
        .groupBy(
            "run_id",
            variant_to_string("params.seasonality_mode").alias("seasonality_mode"),
        )
        .agg(
            count("*").alias("series"),
            *(
                exp(avg(log(variant_to_double(f"params.{n}")))).alias(n)
                for n in LOG_SCALE_RANGES
            ),
            avg(finite_or_null("smape")).alias("mean_smape"),
        )
    )


def compute_seasonal_profiles(
    models: DataFrame, year: int, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Evaluate each model's weekly effect per weekday and yearly effect per day of `year`."""
    period_lengths_sql = (
        f"map('weekly', 7, 'yearly', dayofyear(DATE '{date(year, 12, 31)}'))"
    )
    weekly_effect = expr("get(model.weekly, day_no - 1)")
    effect = when(col("component") == "weekly", weekly_effect).otherwise(yearly_term())
    return (
        spread(models, ids)
        .select(
            *ids, "model", expr(f"explode({period_lengths_sql}) AS (component, length)")
        )
        .withColumn("day_no", expr("explode(sequence(1, length))"))
        .withColumn("ds", expr(f"date_add(DATE '{date(year, 1, 1)}', day_no - 1)"))
        .select(*ids, "component", "day_no", "model.mode", effect.alias("effect"))
    )


def changepoints(
    models: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Return each model's changepoint dates, with the trend slope before and after."""
    slope_changes = (
        models.select(*ids, "start_day", "model.slope", inline("model.changepoints"))
        .filter(col("delta") != 0)
        .groupBy(*ids, "start_day", "slope", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    preceding_window = (
        Window.partitionBy(*ids)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slope_before = col("slope") + coalesce(
        F.sum("delta").over(preceding_window), lit(0.0)
    )
    return slope_changes.select(
        *ids,
        date_add("start_day", col("day").try_cast("int")).alias("ds"),
        "delta",
        slope_before.alias("slope_before"),
        (slope_before + col("delta")).alias("slope_after"),
    )
