"""Schema, JSON serialization and prediction terms of a per-series model.

A model is stored in the struct column `model`, with its time origin in `start_day`. All estimators
produce the same struct, so validation and production share one formula:

    trend  = level + slope * t + sum of delta * max(0, t - day) over the changepoints
    weekly = the day-of-week effect, indexed from Sunday
    yearly = a Fourier series over the days since 1970-01-01
    season = weekly + yearly + the effects of the holidays whose `days` contain the date
    yhat   = trend + season, or trend * (1 + season) if multiplicative

where t is the number of days since `start_day`, and `sigma` is the noise standard deviation.
"""

import math
from collections.abc import Callable
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_json, when

from demandflow.config import ADDITIVE, MODES
from demandflow.functions.expressions import array_sum_sql
from demandflow.functions.json_fields import parse_json_object

DAYS_PER_YEAR = 365.25

_REQUIRED_FIELDS = (
    "mode string, level double, slope double, "
    "changepoints array<struct<day bigint, delta double>>, "
    "weekly array<double>, yearly array<struct<sin double, cos double>>, sigma double"
)
_HOLIDAYS_TYPE = "array<struct<name string, effect double, days array<int>>>"
MODEL_FIELDS = f"{_REQUIRED_FIELDS}, holidays {_HOLIDAYS_TYPE}"

_IS_COMPLETE = f"""
    parsed.mode IN {MODES} AND parsed.level IS NOT NULL AND parsed.slope IS NOT NULL
    AND parsed.sigma >= 0
    AND size(parsed.weekly) = 7 AND forall(parsed.weekly, effect -> effect IS NOT NULL)
    AND forall(parsed.changepoints, bend -> bend.day IS NOT NULL AND bend.delta IS NOT NULL)
    AND forall(parsed.yearly, wave -> wave.sin IS NOT NULL AND wave.cos IS NOT NULL)"""

# Trend at `ds` for a model without changepoints.
LINEAR_TREND = "(model.level + model.slope * datediff(ds, start_day))"

# Number of changepoints and yearly Fourier terms that the seasonal estimator fits.
USUAL_BENDS, USUAL_WAVES = 25, 10


def parse_model(json_col: str) -> Column:
    """Parse model JSON into a struct, with null for fields that are missing or mistyped."""
    return parse_json_object(json_col, f"{_REQUIRED_FIELDS}, holidays string")


def complete_model_or_null() -> Column:
    """Return the model in the `parsed` column, or null if incomplete. Holidays are optional."""
    holidays = expr(
        f"coalesce(from_json(parsed.holidays, '{_HOLIDAYS_TYPE}'), array())"
    )
    model = col("parsed").withField("holidays", holidays).dropFields("_seal")
    return when(expr(_IS_COMPLETE), model)


def model_to_json() -> Column:
    """Serialize the model to JSON, including `start_day` so that it is self-contained."""
    return to_json(col("model").withField("start_day", col("start_day")))


def rebase_model_start(new_start_col: str) -> Column:
    """Shift the model's time origin to `new_start_col` without changing its predictions."""
    shift = f"datediff(start_day, {new_start_col})"
    changepoints = f"transform(model.changepoints, bend -> struct(bend.day + {shift} AS day, bend.delta))"
    level = expr(f"model.level - model.slope * {shift}")
    return (
        col("model")
        .withField("level", level)
        .withField("changepoints", expr(changepoints))
    )


def collapse_changepoints_until(cutoff: date) -> Column:
    """Merge changepoints up to `cutoff` into level and slope, preserving predictions from then."""
    is_past = f"entry.day <= datediff(DATE '{cutoff}', start_day)"
    past = f"filter(model.changepoints, entry -> {is_past})"
    return (
        col("model")
        .withField(
            "level",
            expr(f"model.level - {array_sum_sql(past, 'entry.delta * entry.day')}"),
        )
        .withField("slope", expr(f"model.slope + {array_sum_sql(past, 'entry.delta')}"))
        .withField(
            "changepoints", expr(f"filter(model.changepoints, entry -> NOT {is_past})")
        )
    )


def build_linear_model() -> Column:
    """Build a model struct from same-named columns, with no changepoints, yearly or holidays."""
    fields = "mode, level, slope, array(), weekly, array(), sigma, array()"
    return expr(f"CAST(struct({fields}) AS struct<{MODEL_FIELDS}>)")


def _unrolled_sum_sql(
    array: str, term_fn: Callable[[str, str], str], num_unrolled: int
) -> str:
    """Return SQL that sums `term_fn(element, k)` over an array, where k is the 1-based index.

    Spark interprets lambdas but generates code for plain arithmetic, which is several times faster.
    The first `num_unrolled` terms are therefore unrolled, and only the remainder uses a lambda.
    """

    def term_at(k: object) -> str:
        return term_fn(f"get({array}, {k} - 1)", str(k))

    unrolled = [f"coalesce({term_at(k)}, 0D)" for k in range(1, num_unrolled + 1)]
    remainder = array_sum_sql(
        f"sequence({num_unrolled + 1}, size({array}))", term_at("entry")
    )
    return " + ".join(
        [*unrolled, f"if(size({array}) > {num_unrolled}, {remainder}, 0D)"]
    )


def trend_term(date_expr: str = "ds", expected_bends: int = USUAL_BENDS) -> Column:
    """Return the trend on a date. `expected_bends` (changepoints to unroll) affects only speed."""
    t = f"double(datediff({date_expr}, start_day))"
    changepoint_sum = _unrolled_sum_sql(
        "model.changepoints",
        lambda cp, _: f"{cp}.delta * greatest({t} - {cp}.day, 0D)",
        expected_bends,
    )
    return expr(f"model.level + model.slope * {t} + ({changepoint_sum})")


def slope_change_term() -> Column:
    """Return the change in the trend's daily slope at `ds`."""
    return expr(
        _unrolled_sum_sql(
            "model.changepoints",
            lambda cp, _: f"if({cp}.day = datediff(ds, start_day), {cp}.delta, 0D)",
            USUAL_BENDS,
        )
    )


def weekly_term() -> Column:
    return expr("get(model.weekly, dayofweek(ds) - 1)")


def yearly_term() -> Column:
    angle = f"(unix_date(ds) * {2 * math.pi / DAYS_PER_YEAR}D)"
    fourier_sum = _unrolled_sum_sql(
        "model.yearly",
        lambda coefs, k: f"{coefs}.sin * sin({k} * {angle}) + {coefs}.cos * cos({k} * {angle})",
        USUAL_WAVES,
    )
    return expr(fourier_sum)


def holiday_term() -> Column:
    """Sum the holiday effects at `ds`. The model stores the dates of its fitted holidays."""
    effect = (
        "if(array_contains(entry.days, unix_date(ds)), coalesce(entry.effect, 0D), 0D)"
    )
    return expr(
        f"if(size(model.holidays) = 0, 0D, {array_sum_sql('model.holidays', effect)})"
    )


def apply_seasonality(season: str) -> Column:
    """Apply a seasonal effect: in sales units if additive, otherwise as a fraction of `trend`."""
    return expr(
        f"if(model.mode = '{ADDITIVE}', trend + ({season}), trend * (1 + {season}))"
    )


def interval_z_score(width: float) -> float:
    """Return the z-score of a two-sided normal interval with coverage probability `width`."""
    return NormalDist().inv_cdf(0.5 + width / 2)
