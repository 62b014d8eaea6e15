"""Prediction intervals that account for trend uncertainty or are calibrated on past errors."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lit

from demandflow.config import (
    ADDITIVE,
    INTERVAL_WIDTH,
    SERIES_ID_COLUMNS,
    ForecastWindow,
)
from demandflow.functions.expressions import (
    array_sum_sql,
    is_finite,
    named_exprs,
    safe_divide_sql,
)
from demandflow.functions.measures import ABSOLUTE_ERROR
from demandflow.functions.model import interval_z_score, trend_term
from demandflow.operators.accuracy import (
    deduplicate_forecasts,
    has_interval,
    join_forecasts_to_actuals,
)
from demandflow.operators.forecast import PREDICTIONS, forecast, with_interval_bounds
from demandflow.storage import materialize

# Weights of the pooled estimates, as pseudo-counts of a single series' days or errors.
_POOLED_DAYS = 365
_POOLED_ERRORS = 20

# The scale factor histogram uses log-spaced bins of 0.5%, from e^-20 to e^20.
_BINS_PER_LOG_UNIT = 200
_LAST_BIN = 20 * _BINS_PER_LOG_UNIT

# The mean square, over a year, of yhat's sensitivity to a change in trend.
_SEASONAL_GAIN = f"""if(model.mode = '{ADDITIVE}', 1D,
    {array_sum_sql("model.weekly", "pow(1 + entry, 2)")} / 7
    + {array_sum_sql("model.yearly", "pow(entry.sin, 2) + pow(entry.cos, 2)")} / 2)"""


def forecast_with_trend_uncertainty(
    models: DataFrame,
    window: ForecastWindow,
    interval_width: float = INTERVAL_WIDTH,
    ids: Sequence[str] = SERIES_ID_COLUMNS,
    max_relative_variance: float = 1.0,
) -> DataFrame:
    """Forecast with intervals that allow for future slope changes at the historical rate.

    The slope is treated as a random walk whose variance rate is the sum of squared slope changes
    per day of history. This gives a closed-form trend variance of rate * h(h+1)(2h+1)/6 at horizon
    h, without sampling. A trend with no changepoints is still uncertain, so each rate is shrunk
    towards the pooled rate of all models, normalized by series scale. `max_relative_variance` caps
    each model's contribution to the pool; 1 equals a slope change of the series' full scale per day.
    """
    trend_at_origin = trend_term("origin", expected_bends=0)
    model_stats = models.withColumn("origin", lit(window.origin)).withColumns(
        {
            "lifetime": expr("greatest(datediff(origin, start_day), 1)"),
            "bending": expr(array_sum_sql("model.changepoints", "pow(entry.delta, 2)")),
            "size": F.pow(greatest(F.abs(trend_at_origin), "model.sigma"), 2),
        }
    )
    pooled_rate = (
        model_stats.select(
            "lifetime", *named_exprs(relative=safe_divide_sql("bending", "size"))
        )
        .filter(is_finite("relative"))
        .agg(
            expr(
                f"coalesce(sum(least(relative, {max_relative_variance}D)) / sum(lifetime), 0D)"
            )
        )
    )
    rate_sql = (
        f"(bending + {_POOLED_DAYS} * pooled_rate * size) / (lifetime + {_POOLED_DAYS})"
    )
    models_with_rate = model_stats.withColumn(
        "pooled_rate", pooled_rate.scalar()
    ).withColumn("rate", expr(f"{rate_sql} * {_SEASONAL_GAIN}"))
    trend_sigma_sql = (
        "sqrt(rate * lead_days * (lead_days + 1) * (2 * lead_days + 1) / 6)"
    )
    predictions = (
        forecast(models_with_rate, window, ids)
        .withColumn("lead_days", datediff("ds", "origin"))
        .withColumn("trend_sigma", expr(trend_sigma_sql))
    )
    return with_interval_bounds(
        predictions,
        f"{interval_z_score(interval_width)}D * hypot(model.sigma, trend_sigma)",
    )


def _estimate_pooled_scale_factor(errors: DataFrame, target_coverage: float) -> float:
    """Estimate the half-width multiplier that would have achieved `target_coverage`.

    Uses a histogram of at most 8,001 bins, which, unlike a quantile sketch, does not depend on
    row order.
    """
    bin_position_sql = f"ln(error / half_width) * {_BINS_PER_LOG_UNIT}"
    bin_expr = expr(
        f"ceil(least(greatest({bin_position_sql}, -{_LAST_BIN}), {_LAST_BIN}))"
    )
    histogram = sorted(errors.groupBy(bin_expr).count().collect())
    target_count = target_coverage * sum(count for _, count in histogram)
    for (bin_index, _), cumulative_count in zip(
        histogram, accumulate(count for _, count in histogram)
    ):
        if cumulative_count >= target_count:
            return math.exp(bin_index / _BINS_PER_LOG_UNIT)
    return 1.0


def calibrate_intervals(
    forecasts: DataFrame, actuals: DataFrame, interval_width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Return the latest forecast with bounds calibrated to cover `interval_width` of past errors.

    Only actuals up to the latest origin are read. Each series' error quantile is blended with its
    original half-width times the pooled scale factor; the latter dominates when errors are few.
    """
    latest_origin = lit(forecasts.agg(F.max("origin")).first()[0])
    valid_forecasts = (
        forecasts.filter(has_interval())
        .withColumn("half_width", expr("(double(yhat_upper) - yhat_lower) / 2"))
        .filter("half_width > 0")
    )
    past_forecasts = valid_forecasts.filter(
        (col("origin") < latest_origin) & (col("ds") <= latest_origin)
    )
    errors = materialize(
        join_forecasts_to_actuals(past_forecasts, actuals).select(
            *SERIES_ID_COLUMNS, "half_width", *named_exprs(error=ABSOLUTE_ERROR)
        )
    )
    pooled_margin_sql = (
        f"{_estimate_pooled_scale_factor(errors, interval_width)}D * half_width"
    )
    series_quantiles = errors.groupBy(*SERIES_ID_COLUMNS).agg(
        *named_exprs(own=f"percentile(error, {interval_width})", errors="count(*)")
    )
    blended_margin_sql = f"(errors * own + {_POOLED_ERRORS} * {pooled_margin_sql}) / (errors + {_POOLED_ERRORS})"
    latest_forecasts = (
        deduplicate_forecasts(valid_forecasts.filter(col("origin") == latest_origin))
        .withColumn("yhat", col("yhat").cast("double"))
        .join(series_quantiles, list(SERIES_ID_COLUMNS), "left")
    )
    calibrated = with_interval_bounds(
        latest_forecasts, f"coalesce({blended_margin_sql}, {pooled_margin_sql})"
    )
    return calibrated.select(*SERIES_ID_COLUMNS, "ds", *PREDICTIONS)
