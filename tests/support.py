"""Shared test helpers for building small DataFrames and comparing results."""

import inspect
import math
import pkgutil
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandflow import queries, schemas
from demandflow.operators.series import aggregate_series_weeks
from demandflow.queries import shared_sql

NAN, INF = float("nan"), float("inf")
SUNDAY = date(2017, 1, 1)
POINTS_SCHEMA = "ds date, store bigint, item bigint, y double"


def discover_reports():
    """Return all public functions in `demandflow.queries` that take (spark, data_dir)."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    ]


def day(offset):
    """Return the date `offset` days after the reference date `SUNDAY`."""
    return SUNDAY + timedelta(days=int(offset))


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def readings(spark, rows):
    return create_df(spark, schemas.READINGS, rows)


def create_weeks_df(spark, rows):
    return aggregate_series_weeks(readings(spark, rows))


def series_rows(item, offsets, values, store=1):
    return [(day(t), store, item, float(y)) for t, y in zip(offsets, values)]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def load_series_points(data_dir):
    """Load all series as {(store, item): (epoch days, values)} without using Spark."""
    rows = connect_duckdb(data_dir).sql(
        f"""SELECT store, item, list(ds - DATE '1970-01-01' ORDER BY ds), list(y ORDER BY ds)
            FROM {shared_sql.POINTS} GROUP BY store, item"""
    )
    return {
        (s, i): (np.array(days), np.array(values))
        for s, i, days, values in rows.fetchall()
    }


def query_single_row(data_dir, result, sql):
    """Run a single-row DuckDB query over the tables, `points`, `new_points` and `result`."""
    connection = connect_duckdb(data_dir)
    connection.register(
        "result", result.toArrow() if isinstance(result, DataFrame) else result
    )
    connection.sql(f"CREATE VIEW points AS FROM {shared_sql.POINTS}")
    connection.sql(
        f"CREATE VIEW new_points AS FROM {shared_sql.training_points_sql(shared_sql.UPDATES)}"
    )
    return connection.sql(sql).fetchall()[0]


def _plain(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_key = [(v is None, str(v)) for v in row if not isinstance(v, float)]
    return non_float_key, [f"{v:.4e}" for v in row if isinstance(v, float)]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_plain, row)) for row in result), key=_sort_key)


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, with NaNs equal and floats within `tolerance`."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's output for `sql`."""

    def get_dtypes(table):
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual = result.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert get_dtypes(actual) == get_dtypes(expected)
    has_single_precision = pa.float32() in actual.schema.types
    assert_rows(actual, expected, 2e-7 if has_single_precision else 1e-8)
