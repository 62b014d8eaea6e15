"""Tests for table write semantics, including atomicity of rejected or interrupted writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from demandflow.errors import MissingTableError
from demandflow.storage import OwnedPath, glob_paths, create_scratch_folder
from tests.support import assert_rows, create_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "k bigint, v string", rows)


def make_failing_df(df):
    """Return a DataFrame that raises mid-job when it evaluates a row with k = 2."""
    return df.repartition(2).withColumn(
        "v", when(col("k") == 2, raise_error("lost")).otherwise(col("v"))
    )


def test_owned_path_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedPath(spark, str(tmp_path))


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)


def test_append_is_idempotent_per_label(workspace, pairs):
    table = workspace.table("log")
    for label in ("first", "second-try.2", "first", "second-try.2"):
        table.append(pairs((1, label)), label)
    assert_rows(table.read(), [(1, "first"), (1, "second-try.2")])


def test_journal_tracks_only_latest_batch_per_source(workspace, pairs):
    table = workspace.table("log")
    for label in ("stream#0", "stream#1", "stream#1"):
        table.append(pairs((1, label)), label)
    assert (table.read().count(), table.journal.state()["labels"]) == (
        2,
        {"stream": "1"},
    )


def test_unseen_deduplicates_and_skips_existing_keys(workspace, pairs):
    table = workspace.table("ledger", ["k"])
    for batch_df in (
        pairs(),
        pairs((1, "a"), (1, "a"), (5, "e")),
        pairs((5, "x"), (3, "c")),
        pairs(),
    ):
        table.append(table.unseen(batch_df))
    assert_rows(table.read(), [(1, "a"), (3, "c"), (5, "e")])


def test_repeated_appends_are_compacted(spark, workspace):
    table = workspace.table("ledger", ["id"])
    for i in range(50):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert_rows(table.read(), spark.range(50))
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 8
    assert len(glob_paths(spark, f"{table.path}/data/*")) <= 16
    assert len(glob_paths(spark, f"{table.path}/commits/*")) <= 9


def test_failed_transaction_rolls_back_table_and_companion(workspace, pairs):
    table = workspace.table("main", ["k"])
    notes_table = table.companion("notes")
    with pytest.raises(PySparkException, match="lost"), table.atomically("job"):
        notes_table.append(pairs((1, "a")))
        table.upsert(make_failing_df(pairs((2, "b"))))
    assert not (notes_table.exists() or table.exists() or table.has("job"))


def test_concurrent_writer_cannot_overwrite_commit(workspace, pairs):
    slow_writer = workspace.table("shared")
    fast_writer = workspace.table("shared")
    with pytest.raises(FileExistsError), slow_writer.atomically():
        slow_writer.append(pairs((1, "slow")))
        fast_writer.append(pairs((2, "fast")))
    assert_rows(slow_writer.read(), [(2, "fast")])


def test_missing_table_reads_as_empty_only_with_declared_schema(workspace):
    assert workspace.table("declared", schema="k bigint").read().collect() == []
    with pytest.raises(MissingTableError):
        workspace.table("undeclared").read()
