"""Tests for shuffle and I/O volume with automatic broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from demandflow import schemas
from demandflow.config import SeriesConfig
from demandflow.operators.features import build_daily_features
from demandflow.plans import preparation
from demandflow.sources.history import read_history, write_history
from demandflow.streaming import ingest, monitors
from tests.hostile_tables import timestamp_at_hour
from tests.support import NAN, assert_rows, day, create_df, readings
from tests.test_scale import configured, count_shuffles

# Ten series over the four quarters of a year.
DAYS, ITEMS = 360, 10
STORED_ROW_COUNT = DAYS * ITEMS


def shuffled_rows(result):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_records(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_records(children.apply(index)) for index in range(children.size())
        )

    result.collect()
    return count_records(result._jdf.queryExecution().executedPlan())


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(spark, autoBroadcastJoinThreshold=-1):
        yield


@pytest.fixture
def moved(monkeypatch):
    """Record the number of rows shuffled for each Parquet write."""
    original_write = DataFrameWriter.parquet
    counts = []

    def spy_write(writer, *args, **kwargs):
        counts.append(shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return counts


@pytest.fixture
def history(spark):
    return readings(
        spark, [(day(t), 1, n, 1.0 * t) for t in range(DAYS) for n in range(ITEMS)]
    )


@pytest.fixture
def late(spark):
    """Return one late-arriving reading per quarter, matching its series' linear trend."""
    rows = [
        (t, timestamp_at_hour(0), day(t), 1, 2, 1.0 * t) for t in (0, 100, 200, 300)
    ]
    return create_df(spark, schemas.UPDATES, rows)


@pytest.fixture
def target(workspace, history):
    features = preparation.get_feature_table(workspace)
    preparation.rebuild_features(history, features)
    return features


def test_refit_does_not_shuffle_existing_rows(workspace, history, late, moved):
    job = monitors.TrendRefit(workspace, history)
    moved.clear()
    job.process(late, "batch")
    assert sum(moved) < STORED_ROW_COUNT / 10
    assert_rows(job.result().select("points", "slope"), [(DAYS, 1.0)] * ITEMS)


def test_merge_handles_keys_exceeding_broadcast_limit(
    spark, history, target, monkeypatch
):
    monkeypatch.setattr("demandflow.sources.tables.KEYS_PER_PATCH", 2)
    sales = {
        0: 9.0,
        1: NAN,
        100: None,
        101: 3.0,
        300: 7.0,
        301: None,
        302: NAN,
        362: 1.0,
    }
    batch = readings(spark, [(day(t), 1, 2, y) for t, y in sales.items()])
    preparation.add_readings(batch, target, "batch")
    assert_rows(target.read().drop("ts_id"), build_daily_features(history.union(batch)))


def test_refresh_does_not_shuffle_existing_rows(history, late, target, moved):
    preparation.refresh_features(late, target)
    assert sum(moved) < STORED_ROW_COUNT / 10
    all_readings = history.union(late.select(history.columns))
    assert_rows(target.read().drop("ts_id"), build_daily_features(all_readings))


def test_partition_is_compacted_after_patch_limit(spark, target, monkeypatch):
    monkeypatch.setattr("demandflow.sources.tables.PATCHES_PER_LAYOUT", 1)
    for batch_id, expected_file_count in (("first", 5), ("second", 4)):
        preparation.add_readings(
            readings(spark, [(day(0), 1, 2, 3.0)]), target, batch_id
        )
        assert len(target.read().inputFiles()) == expected_file_count
    assert_rows(target.read().filter("y_count > 1"), [(day(0), 1, 2, 2.0, 3, "1-2")])


def test_readings_batch_is_shuffled_once(workspace, history, late, moved):
    job = ingest.ReadingsToFeatures(preparation.get_feature_table(workspace))
    job.process(history, "first")
    assert moved == [STORED_ROW_COUNT]
    job.process(late, "second")
    assert sum(moved[1:]) < STORED_ROW_COUNT / 10


def test_hot_key_is_aggregated_before_shuffle(spark, workspace, moved):
    job = ingest.ReadingsToFeatures(preparation.get_feature_table(workspace))
    job.process(readings(spark, [(day(0), 1, 1, 2.0)] * STORED_ROW_COUNT), "first")
    assert sum(moved) < STORED_ROW_COUNT / 10
    assert_rows(job.result().select("y", "y_count"), [(2.0, STORED_ROW_COUNT)])


def test_as_of_date_shuffles_only_days_with_future_dated_readings(
    spark, target, monkeypatch
):
    future_update = create_df(
        spark, schemas.UPDATES, [(1, timestamp_at_hour(0), day(9000), 1, 2, 4.0)]
    )
    preparation.refresh_features(future_update, target)
    assert preparation.get_as_of_date(target) == day(DAYS - 1)
    monkeypatch.setattr(preparation, "last_day", shuffled_rows)
    assert preparation.get_as_of_date(target) < STORED_ROW_COUNT / 10


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_exports_use_under_ten_bytes_per_row(
    spark, history, tmp_path, file_format
):
    output_dir = tmp_path / "out"
    write_history(history, str(output_dir), file_format)
    assert (
        sum(path.stat().st_size for path in output_dir.glob("part-*"))
        < 10 * STORED_ROW_COUNT
    )
    assert_rows(
        read_history(spark, str(output_dir), source_format=file_format), history, 0
    )


def test_streaming_feature_merge_does_not_shuffle_existing_rows(late, target, moved):
    updates = build_daily_features(late.withColumn("sales", late.sales + 0.5))
    ingest.FeatureMerge(target, updates.schema.toDDL()).process(updates, "batch")
    assert sum(moved) < STORED_ROW_COUNT / 10
    assert_rows(target.read().filter("y != floor(y)").drop("ts_id"), updates)
    assert target.read().count() == STORED_ROW_COUNT


def test_rebuild_and_merge_shuffle_history_once(workspace, history, late, moved):
    features = preparation.get_feature_table(workspace)
    preparation.rebuild_features(history, features)
    features.write(build_daily_features(late), "merge")
    assert sum(moved) < 1.1 * STORED_ROW_COUNT
    assert_rows(features.read().drop("ts_id"), build_daily_features(history))


def test_patch_copies_unmatched_rows_without_sorting(spark, workspace):
    df = spark.range(50).select("id", (-col("id")).alias("rank"))
    workspace.table("ranked", ["rank"], partition="id DIV 100").overwrite(df)
    table = workspace.table("ranked", ["id"])
    table.upsert(df.filter("id = 0"))
    assert [row.id for row in table.read().filter("id > 0").collect()] == [
        *range(49, 0, -1)
    ]
    assert_rows(table.read(), df)


@pytest.fixture
def many_files(spark, history, tmp_path):
    """Yield the history stored in 40 files, with the session set to scan them in one task."""
    history.repartition(40).write.parquet(str(tmp_path / "history"))
    with configured(spark, files_minPartitionNum=1, files_openCostInBytes="1k"):
        stored_df = spark.read.parquet(str(tmp_path / "history"))
        assert stored_df.select("*").rdd.getNumPartitions() == 1
        yield stored_df


@pytest.fixture
def scan_tasks(many_files, monkeypatch):
    """Record how many tasks a scan of `many_files` would use at the time of each write."""
    original_write = DataFrameWriter.parquet
    counts = []

    def spy_write(writer, *args, **kwargs):
        counts.append(many_files.select("*").rdd.getNumPartitions())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return counts


def test_rebuild_reads_small_splits_and_restores_session_config(
    spark, workspace, many_files, scan_tasks
):
    original_conf = spark.conf.getAll
    preparation.rebuild_features(many_files, preparation.get_feature_table(workspace))
    assert scan_tasks == [5]
    assert spark.conf.getAll == original_conf


def test_large_batch_merges_with_existing_partitions_in_one_shuffle(
    spark, history, target, moved, monkeypatch
):
    monkeypatch.setattr("demandflow.sources.tables.KEYS_PER_PATCH", 20)
    sales = [(1, 5.0), (1, 7.0), (2, None), (3, NAN), (ITEMS, None), (ITEMS + 1, 4.0)]
    batch = readings(spark, [(day(t), 1, n, y) for t in range(DAYS) for n, y in sales])
    job = ingest.ReadingsToFeatures(target)
    for _ in range(2):
        job.process(batch, "batch")
    assert moved == [STORED_ROW_COUNT + DAYS * len(sales)]
    assert_rows(job.result().drop("ts_id"), build_daily_features(history.union(batch)))


def test_large_upsert_shuffles_existing_rows_once(history, target, moved, monkeypatch):
    monkeypatch.setattr("demandflow.sources.tables.KEYS_PER_PATCH", 20)
    changed = history.filter("item = 2").withColumn("sales", lit(None).cast("double"))
    updates = build_daily_features(changed)
    ingest.FeatureMerge(target, updates.schema.toDDL()).process(updates, "batch")
    assert moved[1:] == [STORED_ROW_COUNT + DAYS]
    expected = build_daily_features(history.filter("item != 2").union(changed))
    assert_rows(target.read().drop("ts_id"), expected)


@pytest.mark.parametrize("keys_per_patch", [0, 100])
def test_small_and_large_upserts_handle_null_and_duplicate_keys_consistently(
    spark, workspace, monkeypatch, keys_per_patch
):
    monkeypatch.setattr("demandflow.sources.tables.KEYS_PER_PATCH", keys_per_patch)
    table = workspace.table("loose", ["a", "b"], partition="a")
    unmatched_rows = [(1, None, "old"), (1, 1, "old"), (1, 1, "old")]
    new_rows = [(1, None, "new"), (1, 2, "new"), (1, 2, "newer")]
    for rows in ([*unmatched_rows, (1, 2, "old")], new_rows):
        table.upsert(create_df(spark, "a int, b int, v string", rows))
    assert_rows(table.read(), unmatched_rows + new_rows)


def test_initial_feature_build_puts_value_column_first_in_shuffle(history, target):
    features = build_daily_features(history, partition=target.table.partition)
    node = features._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert list(node.schema().fieldNames()) == ["y", "item", "store", "ds"]
    assert_rows(features, build_daily_features(history))


@pytest.fixture
def hot_history(spark, history, monkeypatch):
    """Return the history with a hot key whose row count exceeds half of `ROWS_PER_TASK`."""
    monkeypatch.setattr("demandflow.operators.scaling.ROWS_PER_TASK", 1000)
    return history.union(readings(spark, [(day(0), 1, 1, 2.0)] * 600))


def test_weekly_features_use_one_shuffle_unless_skewed(history, hot_history, target):
    config = SeriesConfig(unit="week")
    for df, expected_shuffles in ((history, 1), (hot_history, 2)):
        features = build_daily_features(df, config, partition=target.table.partition)
        assert count_shuffles(features) == expected_shuffles
        assert_rows(features, build_daily_features(df, config))
