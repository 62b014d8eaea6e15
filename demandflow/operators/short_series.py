"""Forecast series too short to fit individually, using their item's seasonality across stores.

Each series contributes day-of-week and fortnight-of-year seasonal indexes relative to its daily
mean, with longer series weighted more heavily. The indexes are pooled per item and shrunk towards
the global (chain-wide) indexes, so only the level has to be estimated for a short series.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from demandflow.config import SERIES_ID_COLUMNS, ForecastWindow
from demandflow.functions.expressions import array_sum_sql, named_exprs, safe_divide_sql
from demandflow.operators.forecast import make_future_frame
from demandflow.operators.scaling import lookup_join
from demandflow.operators.series import pack_series, unpack_series

# A series of this length gets half weight, because its mean is still partly biased by seasonality.
_HALF_WEIGHT_POINTS = 365
# Prior weight of the global index, as an equivalent number of item-level points.
_GLOBAL_PROFILE_WEIGHT = 30


def _profile_slots(date_sql: str) -> tuple[str, str]:
    """Return SQL for a date's two profile slots: weekday (1 to 7) and fortnight (8 to 33)."""
    return (
        f"dayofweek({date_sql})",
        f"int(least((dayofyear({date_sql}) - 1) div 14, 25) + 8)",
    )


def _seasonal_factor(date_sql: str) -> str:
    """Return SQL for a date's multiplicative seasonal factor, blending the item and global profiles."""

    def build_index_sql(slot: str) -> str:
        item_stats = f"item_profile[{slot}]"
        global_index = f"coalesce(chain_profile[{slot}], 1D)"
        pooled_index = f"({item_stats}.total + {_GLOBAL_PROFILE_WEIGHT} * {global_index}) / ({item_stats}.count + {_GLOBAL_PROFILE_WEIGHT})"
        return f"coalesce({pooled_index}, {global_index})"

    return " * ".join(map(build_index_sql, _profile_slots(date_sql)))


def _compute_item_seasonal_indexes(series: DataFrame, max_index: float) -> DataFrame:
    index_sql = f"least(greatest(y / mean_y, 0D), {max_index})"
    weight_sql = f"train_points / (train_points + {_HALF_WEIGHT_POINTS})"
    slots_sql = f"explode(array({', '.join(_profile_slots('ds'))}))"
    return (
        unpack_series(series)
        .select(
            "item",
            *named_exprs(
                index=f"if(mean_y > 0, {index_sql}, NULL)",
                weight=weight_sql,
                slot=slots_sql,
            ),
        )
        .groupBy("item", "slot")
        .agg(
            *named_exprs(
                total="sum(weight * index)", count="sum(if(index IS NULL, 0, weight))"
            )
        )
    )


def forecast_short_series(
    weekly_df: DataFrame, window: ForecastWindow, max_points: int, max_index: float = 4
) -> DataFrame:
    """Forecast `window` for each series with 1 to `max_points` points.

    Daily indexes are capped at `max_index` so that data entry errors cannot distort the seasonality.
    """
    mean_y_sql = f"try_divide({array_sum_sql('`values`')}, size(days))"
    stat_cols = named_exprs(train_points="bigint(size(days))", mean_y=mean_y_sql)
    series = pack_series(weekly_df).select("*", *stat_cols)
    seasonal_indexes = _compute_item_seasonal_indexes(series, max_index)
    item_profiles = seasonal_indexes.groupBy("item").agg(
        *named_exprs(
            item_profile="map_from_entries(collect_list(struct(slot, struct(total, count))))"
        )
    )
    global_profile = (
        seasonal_indexes.groupBy("slot")
        .agg(*named_exprs(index="try_divide(sum(total), sum(count))"))
        .agg(expr("map_from_entries(collect_list(struct(slot, index)))"))
    )
    short_series = series.filter(f"train_points BETWEEN 1 AND {max_points}")
    mean_factor_sql = f"{array_sum_sql('days', _seasonal_factor('date_from_unix_date(entry)'))} / train_points"
    levels = (
        lookup_join(short_series, item_profiles, ["item"])
        .withColumn("chain_profile", global_profile.scalar())
        .withColumn("known_season", expr(mean_factor_sql))
        .withColumn(
            "level",
            expr(f"coalesce({safe_divide_sql('mean_y', 'known_season')}, mean_y)"),
        )
    )
    return make_future_frame(levels, window).select(
        *SERIES_ID_COLUMNS,
        "ds",
        "train_points",
        *named_exprs(yhat=f"level * {_seasonal_factor('ds')}"),
    )
