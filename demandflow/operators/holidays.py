"""Flag holiday dates and estimate their effect on sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, sort_array, unix_date

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.functions.expressions import named_exprs
from demandflow.operators.lines import with_trend_residuals, fit_lines, shrunk_mean_sql


def get_country_holidays(calendar: DataFrame, country: str) -> DataFrame:
    """Return one row per holiday date `ds` for a country, with the sorted names in `holidays`."""
    return (
        calendar.filter(col("country") == country)
        .groupBy("ds")
        .agg(sort_array(collect_set("holiday")).alias("holidays"))
    )


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_holiday`, which is true when any holiday falls on the row's date."""
    flagged = df.join(
        holidays.select("ds", *named_exprs(is_holiday="true")), "ds", "left"
    )
    return flagged.fillna(False, ["is_holiday"])


def holiday_calendar_array(holidays: DataFrame | None) -> Column:
    """Return a country's holidays as an array of structs, sorted by epoch `day` and `name`."""
    if holidays is None:
        return expr("CAST(array() AS array<struct<day int, name string>>)")
    entries = holidays.select(
        unix_date("ds").alias("day"), explode("holidays").alias("name")
    )
    return entries.selectExpr("sort_array(collect_list(struct(day, name)))").scalar()


def estimate_holiday_effects(
    points: DataFrame,
    holidays: DataFrame,
    prior_scale: float,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Estimate each holiday's effect as its shrunk mean residual from a series' non-holiday trend.

    A date with two holidays contributes its full residual to both.
    """
    baseline_trends = fit_lines(points.join(holidays, "ds", "anti"), ids)
    holiday_points = points.join(
        holidays.select("ds", explode("holidays").alias("holiday")), "ds"
    )
    effect_sql = shrunk_mean_sql("sum(residual)", "count(*)", str(prior_scale))
    return (
        with_trend_residuals(holiday_points, baseline_trends, ids)
        .groupBy(*ids, "holiday")
        .agg(*named_exprs(points="count(*)", effect=effect_sql))
    )
