"""Tests for the CLI, using a CSV source with custom column names."""

import numpy as np
import pytest

from demandflow import schemas
from demandflow.cli import main
from tests.support import assert_rows, day, create_df

SCHEMA = "update_id bigint, day date, shop string, units double"


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        column_args = [
            "--time-col",
            "day",
            "--target-col",
            "units",
            "--id-cols",
            "shop",
        ]
        workspace_args = [
            "--workspace",
            str(tmp_path / "workspace"),
            "--database",
            tmp_path.name,
        ]
        return main([*args, *column_args, *workspace_args])

    return run_cli


def export(path, offsets):
    """Write a CSV of two shops' sales, doubled every tenth day, and return its CLI arguments."""
    rng = np.random.default_rng(0)
    lines = [
        f"{2 * n + index},{day(n)},{shop},{rng.uniform(19, 21) * (1 + (n % 10 == 0))}"
        for n in offsets
        for index, shop in enumerate(["north", "south"])
    ]
    path.write_text("\n".join(["update_id,day,shop,units", *lines]))
    return ["--source", str(path), "--format", "csv", "--schema", SCHEMA]


def test_individual_commands_with_holidays(spark, tmp_path, run):
    holidays = [("XA", day(offset), "Fair") for offset in range(0, 100, 10)]
    create_df(spark, schemas.HOLIDAY_CALENDAR, holidays).write.parquet(
        str(tmp_path / "calendar")
    )
    train_args = [
        "--horizon",
        "7",
        "--holidays",
        str(tmp_path / "calendar"),
        "--country",
        "XA",
    ]

    assert run("prepare", *export(tmp_path / "history.csv", range(60))) == 0
    assert run("refresh", *export(tmp_path / "updates.csv", range(60, 67))) == 0
    assert run("train", "--experiment", "shops", *train_args) == 0
    assert run("promote", "--experiment", "shops", "--model", "m", "--job-id", "1") == 0
    assert run("forecast", "--model", "m") == 0

    north_df = (
        spark.table(f"{tmp_path.name}.demand_forecast")
        .filter("shop = 'north'")
        .orderBy("ds")
    )
    predictions = [row.yhat for row in north_df.collect()]
    assert predictions == pytest.approx([20, 20, 20, 40, 20, 20, 20], rel=0.1)

    (tmp_path / "requests.csv").write_text(f"day;shop\n{day(80)};south\n{day(80)};west")
    source_args = [
        "--source",
        str(tmp_path / "requests.csv"),
        "--format",
        "csv",
        "--schema",
        SCHEMA,
    ]
    model_args = ["--model-uri", "models:/m/production"]
    assert run("score", *source_args, "--option", "sep", ";", *model_args) == 0
    scored_df = spark.table(f"{tmp_path.name}.scored_requests").select(
        "shop", "status", "yhat"
    )
    assert_rows(
        scored_df, [("south", "scored", 40), ("west", "no_model", None)], tolerance=0.1
    )

    assert run("charts", *model_args) == 0
    assert len(list(tmp_path.glob("workspace/artifacts/*/charts/*"))) == 3
    assert run("move", "--model", "m", "--version", "1", "--stage", "Archived") == 0
    assert run("forecast", "--model", "m") == 1


def test_run_and_cycle_end_to_end(spark, tmp_path, run):
    job_args = (
        "--experiment shops --model m --horizon 7 --estimator trend_weekday".split()
    )
    assert (
        run(
            "run",
            *export(tmp_path / "history.csv", range(60)),
            *job_args,
            "--job-id",
            "1",
        )
        == 0
    )
    assert (
        run(
            "cycle", *export(tmp_path / "updates.csv", [60]), *job_args, "--job-id", "2"
        )
        == 0
    )
    forecast = spark.table(f"{tmp_path.name}.demand_forecast")
    summary = forecast.selectExpr("count(*)", "min(version)", "min(date(ds))")
    assert summary.first() == (14, "2", day(61))


def test_weekly_run_with_adaptive_search_and_charts(spark, tmp_path, run):
    job_args = "--experiment shops --model m --job-id 1 --unit week --period year --horizon 3".split()
    search_args = "--trials 4 --adaptive-trials 2 --seed 1 --charts".split()
    assert (
        run(
            "run",
            *export(tmp_path / "history.csv", range(1, 138)),
            *job_args,
            *search_args,
        )
        == 0
    )
    forecast = spark.table(f"{tmp_path.name}.demand_forecast").filter("shop = 'north'")
    assert_rows(
        forecast.selectExpr("date(ds)"), [(day(141),), (day(148),), (day(155),)]
    )
    assert len(list(tmp_path.glob("workspace/artifacts/*/charts/*"))) == 3


def test_streamed_table_can_be_read_and_dropped(spark, tmp_path, run):
    input_dir = tmp_path / "inbox"
    view = f"{tmp_path.name}.demand_features"
    input_dir.mkdir()
    source_args = ["--source", str(input_dir), "--format", "csv", "--schema", SCHEMA]
    for name in ("monday.csv", "tuesday.csv"):
        export(input_dir / name, [0])
        assert run("stream", *source_args, "--option", "header", "true") == 0
    assert_rows(
        spark.table(view).select("shop", "y_count"), [("north", 2), ("south", 2)]
    )
    assert run("drop") == 0
    assert not spark.catalog.tableExists(view)


def test_ingest_applies_messages_exactly_once(spark, tmp_path):
    # Synthetic messages, one of them truncated.
    payload = '{"date":"2017-01-01","store":1,"item":2,"sales":%d}'
    workspace_args = [
        "--workspace",
        str(tmp_path / "workspace"),
        "--database",
        tmp_path.name,
    ]
    for batch in (
        [(1, None, payload % 4), (2, None, payload[:9])],
        [(1, None, payload % 4)],
    ):
        create_df(spark, schemas.MESSAGES, batch).write.mode("append").parquet(
            str(tmp_path / "queue")
        )
        assert (
            main(["ingest", "--source", str(tmp_path / "queue"), *workspace_args]) == 0
        )
    assert_rows(
        spark.table(f"{tmp_path.name}.demand_features"), [(day(0), 1, 2, 4.0, 1, "1-2")]
    )


def test_expected_error_prints_message_and_returns_exit_code_one(run, capsys):
    assert run("forecast", "--model", "m", "--origin", "2017-12-31") == 1
    assert "demandflow: 'm' has no production version" in capsys.readouterr().err
