"""Tests that per-series layouts preserve the daily means, including for edge-case readings."""

from datetime import date

import pytest
from pyspark.sql.functions import transform

from demandflow.config import SeriesConfig
from demandflow.operators.features import build_daily_features
from demandflow.operators.series import (
    pack_series,
    extract_training_points,
    aggregate_series_weeks,
    unpack_series,
)
from demandflow.queries.chain import RetailDataset
from demandflow.queries.shared_sql import POINTS
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    create_weeks_df,
)

SUNDAY_EPOCH_DAY = (day(0) - date(1970, 1, 1)).days


def test_weeks_run_from_sunday_to_saturday(spark):
    rows = [
        (day(-1), 1, 1, 1.0),
        (day(1), 1, 1, None),
        (day(6), 1, 1, 5.0),
        (day(6), 1, 1, 8.0),
    ]
    assert_rows(
        create_weeks_df(spark, rows).select("sunday", "first_day", "means"),
        [
            (SUNDAY_EPOCH_DAY - 7, day(-1), [None] * 6 + [1.0]),
            (SUNDAY_EPOCH_DAY, day(1), [None] * 6 + [6.5]),
        ],
    )


@pytest.mark.parametrize(
    "points",
    [
        lambda df: extract_training_points(aggregate_series_weeks(df)),
        lambda df: unpack_series(pack_series(aggregate_series_weeks(df))),
        lambda df: extract_training_points(
            aggregate_series_weeks(build_daily_features(df), SeriesConfig("ds", "y"))
        ),
    ],
    ids=["unrolled", "packed", "from_features"],
)
def test_all_layouts_produce_same_points(spark, hostile_dir, points):
    result = points(RetailDataset(spark, hostile_dir).history()).select(
        "ds", "store", "item", "y"
    )
    assert_matches_sql(result, f"SELECT ds, store, item, y FROM {POINTS}", hostile_dir)


@pytest.mark.parametrize(
    "finite_only, offsets, values",
    [(True, [-20, 9], [1.0, 2.0]), (False, [-20, 0, 3, 9], [1.0, NAN, -INF, 2.0])],
)
def test_pack_series_sorts_days_ascending(spark, finite_only, offsets, values):
    sales_by_offset = {9: 2.0, 3: -INF, -20: 1.0, 0: NAN, 1: None}
    rows = [(day(offset), 1, 1, y) for offset, y in sales_by_offset.items()] + [
        (day(0), 1, 2, None)
    ]
    packed_df = pack_series(create_weeks_df(spark, rows), finite_only=finite_only)
    day_offsets = transform("days", lambda epoch_day: epoch_day - SUNDAY_EPOCH_DAY)
    assert_rows(
        packed_df.select("item", day_offsets, "values"),
        [(1, offsets, values), (2, [], [])],
    )
