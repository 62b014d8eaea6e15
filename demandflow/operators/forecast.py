"""Generate predictions from models, passed as rows with `model` and `start_day` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from demandflow.config import (
    INTERVAL_WIDTH,
    SERIES_ID_COLUMNS,
    ForecastWindow,
    SeriesConfig,
)
from demandflow.functions.dates import date_range, to_utc_midnight, period_start_sql
from demandflow.functions.expressions import any_null, named_exprs, ts_id
from demandflow.functions.model import (
    USUAL_BENDS,
    apply_seasonality,
    holiday_term,
    interval_z_score,
    slope_change_term,
    collapse_changepoints_until,
    trend_term,
    weekly_term,
    yearly_term,
)
from demandflow.operators.scaling import salted_lookup_join, spread
from demandflow.operators.series import join_series_summary, pack_series

COMPONENTS = ("trend", "weekly", "yearly", "holidays")
PREDICTIONS = ("yhat", "yhat_lower", "yhat_upper")


def with_interval_bounds(df: DataFrame, margin_sql: str) -> DataFrame:
    """Set the interval bounds to yhat plus or minus the `margin_sql` expression."""
    lower, upper = (expr(f"yhat {sign} ({margin_sql})") for sign in "-+")
    return df.withColumns({"yhat_lower": lower, "yhat_upper": upper})


def with_yhat(
    df: DataFrame,
    trend: Column,
    seasonal_terms: Mapping[str, Column],
    interval_width: float,
) -> DataFrame:
    """Add the given components, combine them into yhat by seasonality mode, and add its interval."""
    components = df.withColumns({"trend": trend, **seasonal_terms})
    predictions = components.withColumn(
        "yhat", apply_seasonality(" + ".join(seasonal_terms))
    )
    return with_interval_bounds(
        predictions, f"{interval_z_score(interval_width)}D * model.sigma"
    )


def with_prediction(
    df: DataFrame,
    interval_width: float = INTERVAL_WIDTH,
    expected_bends: int = USUAL_BENDS,
) -> DataFrame:
    """Add the components, yhat and its interval for each row's date `ds`; null without a model."""
    seasonal_terms = {
        "weekly": weekly_term(),
        "yearly": yearly_term(),
        "holidays": holiday_term(),
    }
    return with_yhat(
        df, trend_term("ds", expected_bends), seasonal_terms, interval_width
    )


def make_future_frame(series: DataFrame, window: ForecastWindow) -> DataFrame:
    """Explode each row into one row per day or week `ds` of the forecast window."""
    dates = date_range(window.first_day, window.last_day, window.step)
    return series.withColumn("ds", explode(dates))


def forecast(
    models: DataFrame,
    window: ForecastWindow,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Generate predictions over the forecast window for every model.

    Models are repartitioned and past changepoints collapsed before the explode multiplies the rows.
    """
    prepared_models = spread(models, ids).withColumn(
        "model", collapse_changepoints_until(window.first_day)
    )
    return with_prediction(
        make_future_frame(prepared_models, window), interval_width, expected_bends=0
    )


def to_forecast_table_rows(
    predictions: DataFrame,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
    full_precision: bool = False,
) -> DataFrame:
    """Convert predictions to the forecast table schema, with the run ID and all yhat components.

    Uses midnight UTC timestamps and 32-bit floats, or dates and 64-bit floats if `full_precision`.
    """
    day = col("ds") if full_precision else to_utc_midnight("ds").alias("ds")
    value_type = "double" if full_precision else "float"
    value_exprs = named_exprs(
        **{name: f"{value_type}({name})" for name in (*COMPONENTS, *PREDICTIONS)}
    )
    return predictions.select(
        *ids, ts_id(ids), day, "run_id", "model.mode", *value_exprs
    )


def forecast_with_history(
    models: DataFrame,
    points: DataFrame,
    window: ForecastWindow,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Predict each series' observed days and the forecast window, including y where observed."""
    models = spread(
        models.filter(~any_null(ids)).select(*ids, "start_day", "model"), ids
    )
    in_window = col("ds").between(window.first_day, window.last_day)
    actuals_agg = named_exprs(actuals="map_from_entries(collect_list(struct(ds, y)))")
    with_actuals = join_series_summary(
        models, points.filter(in_window).groupBy(*ids).agg(*actuals_agg), ids, "left"
    )
    future = (
        make_future_frame(with_actuals, window)
        .withColumn("y", expr("actuals[ds]"))
        .drop("actuals")
    )
    return with_prediction(
        join_series_summary(points.filter(~in_window), models, ids).unionByName(future)
    )


def forecast_for_chart(
    models: DataFrame,
    weeks: DataFrame,
    window: ForecastWindow,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Predict every day from a series' first point to the window's end, including y where observed.

    Each point is exploded into the dates up to the next point, which fills gaps without a join.
    """
    window_start, window_end = (
        f"unix_date(DATE '{day}')" for day in (window.first_day, window.last_day)
    )
    fill_start = f"coalesce(get(days, _index), {window_start})"
    fill_end = f"coalesce(get(days, _index + 1) - {window.step}, greatest({fill_start}, {window_end}))"
    model_cols = [*ids, "start_day", "model"]
    gap_filled = (
        pack_series(weeks, ids)
        .join(models.select(model_cols), list(ids), "right")
        .select(
            "*",
            *named_exprs(
                _index="explode(sequence(-1, coalesce(array_size(days), 0) - 1))"
            ),
        )
        .select(
            *model_cols,
            *named_exprs(_since=fill_start, _until=fill_end, y="get(`values`, _index)"),
        )
        .filter("_since <= _until")
        .select(
            "*", *named_exprs(_day=f"explode(sequence(_since, _until, {window.step}))")
        )
        .select(
            *model_cols,
            *named_exprs(
                ds="date_from_unix_date(_day)", y="if(_day = _since, y, NULL)"
            ),
        )
    )
    return with_prediction(gap_filled, interval_width).withColumn(
        "slope_change", slope_change_term()
    )


def score_requests(
    requests: DataFrame,
    models: DataFrame,
    config: SeriesConfig = SeriesConfig(),
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Score requests for any date and series. Unscorable rows are kept and flagged in `status`."""
    config.check(requests, with_target=False)
    status = (
        when(any_null(config.feature_key), "bad_request")
        .when(col("model").isNull(), "no_model")
        .otherwise("scored")
    )
    ids = config.id_cols
    dated_requests = requests.withColumn(
        "ds", expr(period_start_sql(f"date(`{config.time_col}`)", config.unit))
    )
    joined = salted_lookup_join(
        dated_requests, models.select(*ids, "start_day", "model"), ids
    )
    scored = with_prediction(joined, interval_width)
    return scored.withColumn("status", status).drop("start_day", "model")


def get_first_series_id(
    models: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> str | None:
    """Return the ts_id that sorts first, as a deterministic sample for inspection."""
    return models.agg(F.min(ts_id(ids))).first()[0]


def filter_series(
    df: DataFrame, series_id: str | None, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Add `ts_id` and keep the rows where it equals `series_id`."""
    return df.withColumn("ts_id", ts_id(ids)).filter(col("ts_id") == lit(series_id))


def forecast_series(
    models: DataFrame,
    series_id: str | None,
    window: ForecastWindow,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Forecast the series with the given ts_id, ordered by date. Only its model is evaluated."""
    return with_prediction(
        make_future_frame(filter_series(models, series_id, ids), window).orderBy("ds")
    )


def compute_monthly_totals(predictions: DataFrame) -> DataFrame:
    """Sum a forecast by month for every store, every item and the whole chain."""
    series_totals = predictions.groupBy(
        *SERIES_ID_COLUMNS, *named_exprs(month="trunc(ds, 'month')")
    ).agg(*named_exprs(yhat="sum(yhat)"))
    level_sql = (
        "if(grouping(store) = 0, 'store', if(grouping(item) = 0, 'item', 'chain'))"
    )
    grouping_sets = [["month", "store"], ["month", "item"], ["month"]]
    return (
        series_totals.groupingSets(grouping_sets, "month", *SERIES_ID_COLUMNS)
        .agg(*named_exprs(level=level_sql, series="count(*)", yhat="sum(yhat)"))
        .select("level", "month", *SERIES_ID_COLUMNS, "series", "yhat")
    )
