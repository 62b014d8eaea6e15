"""Tests for the feature table lifecycle: rebuilds, drops, resumed jobs and merge cost."""

import re
from datetime import date, datetime

import pytest

from demandflow import schemas
from demandflow.plans import preparation
from demandflow.storage import glob_paths
from tests.support import NAN, assert_rows, day, create_df, readings
from tests.test_scale import get_executed_plan

RECEIVED_AT = datetime(2018, 1, 20, 12)


@pytest.fixture
def target(workspace):
    return preparation.get_feature_table(workspace)


@pytest.fixture
def refresh(spark, target):
    def apply_updates(*rows):
        updates = [(update_id, RECEIVED_AT, *reading) for update_id, *reading in rows]
        preparation.refresh_features(create_df(spark, schemas.UPDATES, updates), target)

    return apply_updates


def test_updates_can_be_reapplied_after_rebuild(spark, target, refresh):
    for _ in range(2):
        preparation.rebuild_features(readings(spark, [(day(0), 1, 1, 2.0)]), target)
        refresh((1, day(0), 1, 1, 4.0), (2, day(0), 1, 2, 9.0))
        assert_rows(target.read().select("item", "y"), [(1, 3.0), (2, 9.0)])


@pytest.mark.parametrize("by_name", [False, True])
def test_dropped_table_is_recreated_without_stale_data(
    spark, workspace, target, refresh, by_name
):
    refresh((1, day(0), 1, 1, 4.0))
    if by_name:
        preparation.drop_features(workspace)
    else:
        target.drop()
    assert glob_paths(spark, f"{target.table.path}/data/*") == []
    preparation.add_readings(readings(spark, [(day(0), 1, 2, 1.0)]), target, "anew")
    refresh()
    assert_rows(target.read().select("item", "y"), [(2, 1.0)])


def test_merge_reads_and_rewrites_only_affected_partitions(spark, target, refresh):
    days = [date(year, month, 1) for year in (2014, 2016, 2018) for month in (1, 7)]
    preparation.rebuild_features(
        readings(spark, [(ds, 1, 1, 2.0) for ds in days]), target
    )
    files_before = set(target.read().inputFiles())
    original_scan = target.table._scan
    scanned_files = set()

    def spy_scan(*args):
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    def get_partitions(files):
        return {re.search(r"=([\d-]+)/", path)[1] for path in files}

    target.table._scan = spy_scan
    refresh((1, date(2014, 7, 1), 1, 1, 4.0), (2, date(2018, 1, 2), 1, 1, 6.0))
    assert get_partitions(scanned_files) == {"2014-07-01", "2018-01-01"}
    assert get_partitions(files_before ^ set(target.read().inputFiles())) == {
        "2014-07-01",
        "2018-01-01",
    }
    assert "Join" not in get_executed_plan(target.read())
    assert sorted(row.y for row in target.read().collect()) == [2.0] * 5 + [3.0, 6.0]


def test_only_valid_readings_advance_as_of_date(spark, target, refresh):
    history = [(date(2017, 12, 31), 1, 1, 2.0), (date(2019, 1, 1), 1, 1, None)]
    preparation.rebuild_features(readings(spark, history), target)
    refresh((1, date(2081, 1, 5), 1, 1, 4.0), (2, date(2018, 1, 9), 1, None, 4.0))
    assert preparation.get_as_of_date(target) == date(2017, 12, 31)
    refresh((3, date(2018, 1, 3), 1, 1, 4.0), (4, date(2018, 1, 3), 1, 1, NAN))
    assert preparation.get_as_of_date(target) == date(2018, 1, 3)
