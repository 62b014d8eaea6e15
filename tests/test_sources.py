"""Tests for config validation and the file, database, export and message readers."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from demandflow import schemas
from demandflow.config import ForecastWindow, SeriesConfig, TuningConfig
from demandflow.errors import ConfigError, SchemaError
from demandflow.operators.features import build_daily_features
from demandflow.plans.ingestion import load_exports, rebuild_from_all_sources
from demandflow.plans.preparation import get_feature_table
from demandflow.sources.history import (
    read_database_history,
    read_history,
    write_history,
)
from demandflow.sources.messages import from_kafka, parse_messages
from tests.support import INF, NAN, assert_rows, day, create_df, readings

EDGE_CASE_READINGS = [
    (day(0), 1, 2**63 - 1, 0.1 + 0.2),
    (day(0), 1, 2**63 - 1, 0.1 + 0.2),
    (date(1969, 12, 31), -1, 0, 1e-300),
    (day(1), 1, 1, NAN),
    (day(1), 1, 2, INF),
    (day(1), 1, 3, -INF),
    (None, None, None, None),
]


@pytest.mark.parametrize(
    "build",
    [
        lambda: SeriesConfig(unit="hour"),
        lambda: SeriesConfig(id_cols=()),
        lambda: SeriesConfig(id_cols="store"),
        lambda: SeriesConfig(id_cols=("date",)),
        lambda: SeriesConfig(id_cols=("brand", "Model")),
        lambda: TuningConfig(horizon=0),
        lambda: TuningConfig(metric="coverage"),
        lambda: TuningConfig(interval_width=80),
        lambda: ForecastWindow(day(0), 0),
    ],
)
def test_invalid_config_raises(build):
    with pytest.raises(ConfigError):
        build()


def test_schema_error_reports_all_invalid_columns(spark):
    df = create_df(spark, "date string, store array<int>, sales string", [])
    error_pattern = "'date' must.*'store' must.*'item' is missing.*'sales' must"
    with pytest.raises(SchemaError, match=error_pattern):
        SeriesConfig().check(df)


def test_supports_custom_column_mapping_and_string_ids(spark, workspace):
    df = create_df(
        spark,
        "sold_at timestamp_ntz, region string, sku string, units int",
        [
            (datetime(2017, 1, 1, 9), "a-b", "c", 5),
            (datetime(2017, 1, 1, 23), "a-b", "c", 8),
            (datetime(2017, 1, 1, 9), "a", "b-c", 1),
        ],
    )
    config = SeriesConfig("sold_at", "units", ("region", "sku"))
    target = get_feature_table(workspace, config)
    target.write(build_daily_features(df, config))
    expected = [
        (day(0), "a-b", "c", 6.5, 2, "a-b-c"),
        (day(0), "a", "b-c", 1.0, 1, "a-b-c"),
    ]
    assert_rows(target.read(), expected)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_READINGS, EDGE_CASE_READINGS[-1:], []],
    ids=["odd", "null", "none"],
)
@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_files_round_trip_exactly(spark, tmp_path, file_format, rows):
    write_history(readings(spark, rows), str(tmp_path / "out"), file_format)
    assert_rows(
        read_history(spark, str(tmp_path / "out"), source_format=file_format), rows, 0
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path, file_format):
    write_history(
        readings(spark, EDGE_CASE_READINGS).drop("item"),
        str(tmp_path / "out"),
        file_format,
    )
    with pytest.raises(SchemaError, match="'item' is missing"):
        read_history(
            spark, str(tmp_path / "out"), SeriesConfig(), file_format, schemas.READINGS
        )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "sales;note;item;store;date\n2.5;hello;7;3;2017-01-01\n"
    )
    history_df = read_history(spark, str(tmp_path), source_format="csv", sep=";")
    assert_rows(history_df.select(SeriesConfig().columns), [(day(0), 3, 7, 2.5)])


def test_malformed_csv_value_fails_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,store,item,sales\n2017-01-01,1,1,many\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_history(spark, str(tmp_path), source_format="csv").collect()


def test_reads_history_from_catalog_table(spark):
    readings(spark, EDGE_CASE_READINGS).createOrReplaceTempView("sales_history")
    assert_rows(
        read_history(spark, "sales_history", source_format="table"), EDGE_CASE_READINGS
    )


@pytest.mark.parametrize("days, connections", [(40, 4), (1, 1), (0, 1)])
def test_jdbc_read_partitions_by_date_and_returns_all_rows(
    spark, tmp_path, days, connections
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:history{days}"
    rows = [(day(n), 1, n, n / 4) for n in range(days)] + [(None, None, 1, None)]
    readings(spark, rows).write.jdbc(f"{url};create=true", "history")
    history_df = read_database_history(spark, url, "history", connections=4)
    assert history_df.rdd.getNumPartitions() == connections
    assert_rows(history_df, rows)
    with pytest.raises(SchemaError, match="'day' is missing"):
        read_database_history(spark, url, "history", SeriesConfig(time_col="day"))


def test_load_exports_is_idempotent(spark, workspace):
    # Synthetic export files, each with one malformed line.
    lines = ["date,store,item,sales", "2017-01-01,1,2,3", "2017-01-01,1,x,3"]
    export_a, export_b = (
        [(name, n, line) for n, line in enumerate(lines, 1)] for name in ("a", "b")
    )
    for batch in (export_a, export_a, export_a + export_b):
        tables = load_exports(create_df(spark, schemas.EXPORT_LINES, batch), workspace)
    assert tables.readings.read().dtypes == readings(spark, []).dtypes
    assert_rows(tables.readings.read(), [(day(0), 1, 2, 3.0)] * 2)
    assert_rows(
        tables.quarantine.read(), [(name, 3, "bad_id", lines[2]) for name in "ab"]
    )


def test_only_standard_json_is_accepted(spark):
    # Synthetic payloads that lenient JSON parsers accept.
    prefix = '{"date":"2017-01-01","store":1,"item":2'
    status_by_payload = {
        prefix + ',"sales":NaN}': "bad_json",
        prefix + ",}": "bad_json",
        prefix + ',"sales":01}': "bad_json",
        prefix + "} // note": "bad_json",
        prefix + ',"note":"tab\there"}': "bad_json",
        prefix + '},{"_seal":1}]': "bad_json",
        prefix + ',"note":{"a":1,"a":2}}': "ok",
        prefix + ',"_seal":"mine"}': "ok",
    }
    messages_df = create_df(
        spark,
        schemas.MESSAGES,
        [(n, None, text) for n, text in enumerate(status_by_payload)],
    )
    parsed_df = parse_messages(messages_df)
    assert_rows(
        parsed_df.select("message_id", "status"), enumerate(status_by_payload.values())
    )


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    # Synthetic records using the schema of Spark's Kafka source.
    payload = b'{"date":"2017-01-01","store":1,"item":2,"sales":3}'
    kafka_df = create_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [
            (b"7", payload, 0, 5),
            (None, payload, 0, 0),
            (b"-1", b"\xff", 1, 0),
            (b"\xff", None, 0, 1),
        ],
    )
    assert from_kafka(kafka_df).dtypes == create_df(spark, schemas.MESSAGES, []).dtypes
    assert_rows(
        parse_messages(from_kafka(kafka_df)).select("message_id", "status"),
        [(7, "ok"), (-1, "ok"), (-1 - 2**48, "bad_json"), (-2, "bad_json")],
    )


def test_rejected_records_from_all_sources_are_quarantined(spark, workspace):
    # A synthetic export line and message, neither of which parses as a reading.
    quarantine_df = rebuild_from_all_sources(
        readings(spark, []),
        create_df(spark, schemas.UPDATES, []),
        create_df(spark, schemas.EXPORT_LINES, [("a.csv", 2, "# remark")] * 2),
        create_df(spark, schemas.MESSAGES, [(7, None, "heartbeat")] * 2),
        get_feature_table(workspace),
    )
    lineage_cols = ["source", "file_name", "line_no", "message_id"]
    assert_rows(
        quarantine_df.select(*lineage_cols, "reason", "rejected_text"),
        [
            ("export", "a.csv", 2, None, "bad_fields", "# remark"),
            ("message", None, None, 7, "bad_json", "heartbeat"),
        ],
    )
