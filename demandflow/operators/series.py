"""Build daily time series, co-locating all days of each series in one partition.

The number of raw readings per series is unbounded, so shuffling them by series risks skew. They are
first averaged into one row per series and week, which allows map-side aggregation and distributes
the load across weeks. The result is bounded by the date range and is shuffled by series once:

    readings --aggregate_series_weeks--> weeks
    weeks --extract_training_points--> one row per day, for fits in SQL
    weeks --pack_series--------------> one row per series, for fits in NumPy

Multi-pass fits reuse that small shuffle and join each pass to the previous results with
`join_series_summary`, which requires no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from demandflow.config import SERIES_ID_COLUMNS, SeriesConfig
from demandflow.functions.expressions import is_finite, named_exprs
from demandflow.functions.weeks import (
    EPOCH_DAY_TEMPLATE,
    HAS_FINITE_MEAN_TEMPLATE,
    DAILY_MEAN_TEMPLATE,
    agg_by_weekday_sql,
    unroll_weekdays_sql,
    week_start_sunday,
)
from demandflow.operators.features import prepare_readings
from demandflow.operators.scaling import has_hot_key, spread
from demandflow.storage import materialize


def aggregate_series_weeks(
    readings: DataFrame,
    config: SeriesConfig = SeriesConfig(),
    *,
    one_per_day: bool = False,
    stored: bool = False,
    count_first: bool = False,
) -> DataFrame:
    """Aggregate readings to one row per series and week, with `sunday`, `first_day` and `means`.

    `first_day` is the week's first day with a reading. `means` holds the seven daily means, starting
    on Sunday, with null for days without a value.

    Set `one_per_day` for daily input, such as features, which is already bounded by the date range
    and needs only the shuffle by series. For other input, set `stored` to materialize the weekly
    rows so that multiple jobs can use them without repeating the aggregation.

    In a large history each task sees only a day or two of a week, so map-side aggregation saves
    little. `count_first` checks for skew and uses the single shuffle unless a series is a hot key.
    """
    # Later passes reuse the exchange only if their plans for it match. `first_day` is therefore
    # non-nullable, so no null filter is pushed down, and `sunday` derives from it, so it is never pruned.
    id_cols = config.id_cols
    first_day_sql = "coalesce(min(ds), DATE '1970-01-01')"
    prepared_df = prepare_readings(readings, config)
    is_bounded = one_per_day or (
        count_first and not stored and not has_hot_key(prepared_df, id_cols)
    )
    if is_bounded:
        # The shuffle compresses better when the two columns that vary within a series are adjacent.
        prepared_df = spread(
            prepared_df.select("y", "ds", *id_cols), id_cols, prepared_df.count()
        )
    weekly_df = (
        prepared_df.select("*", *named_exprs(weekday="dayofweek(ds)"))
        .groupBy(*id_cols, week_start_sunday("ds"))
        .agg(*named_exprs(first_day=first_day_sql, means=agg_by_weekday_sql("avg(y)")))
        .drop("sunday")
    )
    if not is_bounded:
        weekly_df = spread(materialize(weekly_df) if stored else weekly_df, id_cols)
    return weekly_df.select("*", week_start_sunday("first_day"))


def extract_training_points(
    weekly_df: DataFrame, id_cols: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Explode weekly rows into daily training points with `ds`, the ID columns and a finite `y`."""
    return (
        weekly_df.select(*id_cols, "sunday", posexplode("means").alias("offset", "y"))
        .filter(is_finite("y"))
        .select(*named_exprs(ds="date_from_unix_date(sunday + offset)"), *id_cols, "y")
    )


def pack_series(
    weekly_df: DataFrame,
    id_cols: Sequence[str] = SERIES_ID_COLUMNS,
    extra_aggs: Sequence[Column] = (),
    finite_only: bool = True,
) -> DataFrame:
    """Collect each series into one row with the arrays `days` (since 1970-01-01) and `values`.

    Points are in ascending date order, and 100 years of data takes under 0.5 MB. `extra_aggs` are
    additional aggregates over each series' weekly rows.
    """
    filter_sql = (
        HAS_FINITE_MEAN_TEMPLATE
        if finite_only
        else f"{DAILY_MEAN_TEMPLATE} IS NOT NULL"
    )
    days_sql, values_sql = (
        unroll_weekdays_sql(f"if({filter_sql}, array({template}), array())")
        for template in (EPOCH_DAY_TEMPLATE, DAILY_MEAN_TEMPLATE)
    )
    week_sql = (
        f"struct(sunday, concat({days_sql}) AS days, concat({values_sql}) AS values)"
    )
    return (
        weekly_df.withColumn("_week", expr(week_sql))
        .groupBy(*id_cols)
        .agg(*named_exprs(_weeks="sort_array(collect_list(_week))"), *extra_aggs)
        .select(
            "*",
            *named_exprs(days="flatten(_weeks.days)", values="flatten(_weeks.values)"),
        )
        .drop("_weeks")
    )


def unpack_series(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per point, with `ds` and `y` columns."""
    return (
        series.select("*", posexplode("days").alias("_index", "_day"))
        .select(
            "*", *named_exprs(ds="date_from_unix_date(_day)", y="get(`values`, _index)")
        )
        .drop("days", "values", "_index", "_day")
    )


def join_series_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a summary with a few rows per series, using a per-partition hash join."""
    return df.join(summary_df.hint("shuffle_hash"), list(on), how)
