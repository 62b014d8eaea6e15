"""Aggregate raw readings into one row per day and series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, trunc

from demandflow.config import SeriesConfig, get_days_per_unit
from demandflow.errors import NoModelsTrainedError
from demandflow.functions.dates import period_start_sql
from demandflow.functions.expressions import any_null, is_finite, named_exprs, ts_id
from demandflow.operators.scaling import aggregate_by_key


def prepare_readings(
    readings: DataFrame, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Drop readings with a null date or ID, and select ds, the ID columns and y.

    When the unit is a week, each date is truncated to the Monday of its week.
    """
    config.check(readings)
    day, target = named_exprs(
        ds=period_start_sql(f"date(`{config.time_col}`)", config.unit),
        y=f"double(`{config.target_col}`)",
    )
    valid_readings = readings.filter(~any_null([config.time_col, *config.id_cols]))
    return valid_readings.select(day, *config.id_cols, target)


def build_daily_features(
    readings: DataFrame,
    config: SeriesConfig = SeriesConfig(),
    extra_aggregates: Sequence[Column] = (),
    partition: str | None = None,
) -> DataFrame:
    """Return one row per day and series, with the mean `y` of its `y_count` non-null values.

    y is null if there are no values and NaN if any value is NaN. Missing days are not filled in.
    `extra_aggregates` are also computed over each day's readings. If a table's `partition`
    expression is given, the output is partitioned for writing to that table.
    """
    aggregates = [*named_exprs(y="avg(y)", y_count="count(y)"), *extra_aggregates]
    # y and the most granular ID vary most between rows. Keeping them adjacent improves compression.
    prepared = prepare_readings(readings, config).select(
        "y", *reversed(config.feature_key)
    )
    return aggregate_by_key(
        prepared,
        config.feature_key,
        aggregates,
        partition,
        get_days_per_unit(config.unit),
    )


def build_daily_points(
    readings: DataFrame, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Return the days with a finite mean, for joins by day. For fitting, use `operators.series`."""
    return build_daily_features(readings, config).filter(is_finite("y")).drop("y_count")


def preview(df: DataFrame, sort_cols: Sequence[str], count: int) -> DataFrame:
    """Return the first `count` rows, sorted with nulls last so that the preview is reproducible."""
    return df.orderBy([col(name).asc_nulls_last() for name in sort_cols]).limit(count)


def build_input_example(
    readings: DataFrame, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Build a one-row model input example: the earliest reading's date and IDs, with no target."""
    columns = [config.time_col, *config.id_cols]
    return preview(readings.select(columns).filter(~any_null(columns)), columns, 1)


def last_day(features: DataFrame) -> date:
    """Return the latest date across all series."""
    max_date = features.agg(F.max("ds")).first()[0]
    if max_date is None:
        raise NoModelsTrainedError("there are no features to forecast from")
    return max_date


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same `update_id`."""
    return updates.dropDuplicates(["update_id"])


def combine_means(
    new: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    partition: str | None = None,
    keep_stored: bool = False,
) -> DataFrame:
    """Merge stored rows into each key of `new`, giving a count-weighted mean y and total y_count.

    `keep_stored` also returns unmatched stored keys unchanged. See `build_daily_features` for
    `partition`.
    """
    # Keep the two columns that vary within a series adjacent to improve shuffle compression.
    combined = new.select("y", *key, "y_count", lit(True).alias("is_wanted")).union(
        stored.select("y", *key, "y_count", lit(keep_stored))
    )
    weighted_mean_sql = (
        "if(count(y) > 1, try_divide(sum(y * y_count), sum(y_count)), max(y))"
    )
    aggregates = named_exprs(
        y=weighted_mean_sql, y_count="sum(y_count)", is_wanted="max(is_wanted)"
    )
    means = aggregate_by_key(combined, key, aggregates, partition)
    return (means if keep_stored else means.filter("is_wanted")).drop("is_wanted")


def get_input_series(
    readings: DataFrame, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Return the distinct IDs of series that have a dated reading, regardless of its value."""
    return prepare_readings(readings, config).select(*config.id_cols).distinct()


def compute_series_spans(
    readings: DataFrame, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Compute each series' date range, number of observed days and gap statistics.

    Each month's days are encoded as a bitmask, so the shuffle has one row per series and month
    rather than one per day.
    """
    ids = config.id_cols
    day_bitmask_sql = "bit_or(shiftleft(1L, dayofmonth(ds)))"
    monthly_spans = (
        prepare_readings(readings, config)
        .groupBy(*ids, trunc("ds", "month"))
        .agg(
            *named_exprs(
                first_day="min(ds)", last_day="max(ds)", present=day_bitmask_sql
            )
        )
    )
    previous_day = lag("last_day").over(Window.partitionBy(*ids).orderBy("first_day"))
    gap_within_month_sql = "length(array_max(split(btrim(bin(present), '0'), '1')))"
    gap_across_months_sql = "datediff(first_day, previous_day) - 1"
    day_count_sql = "sum(bit_count(present))"
    span_exprs = named_exprs(
        first_day="min(first_day)",
        last_day="max(last_day)",
        days=day_count_sql,
        missing_days=f"datediff(max(last_day), min(first_day)) + 1 - {day_count_sql}",
        longest_gap=f"bigint(max(greatest({gap_within_month_sql}, {gap_across_months_sql})))",
    )
    return (
        monthly_spans.withColumn("previous_day", previous_day)
        .groupBy(*ids)
        .agg(ts_id(ids), *span_exprs)
    )
