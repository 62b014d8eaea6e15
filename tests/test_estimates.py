"""Tests that sketch-based estimates stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import col, lit

from demandflow.operators.quality import estimate_active_series
from demandflow.queries import accuracy, exploration
from demandflow.queries.accuracy_sql import SCORED_PAIRS
from tests.support import assert_matches_sql, day, query_single_row, to_sorted_rows


def max_rank_error(data_dir, result, values_sql, join_condition, percentiles):
    error_exprs = ", ".join(
        f"avg((value < p{p:02d} - 1e-9)::INTEGER) - {p / 100}, "
        f"{p / 100} - avg((value <= p{p:02d} + 1e-9)::INTEGER)"
        for p in percentiles
    )
    sql = f"""
        SELECT max(error) FROM (
            SELECT greatest({error_exprs}) AS error
            FROM result r JOIN {values_sql} v ON {join_condition} GROUP BY r)"""
    return query_single_row(data_dir, result, sql)[0]


def test_sales_quantiles(spark, any_dir):
    values_sql = """(
        SELECT store, sales AS value FROM demand_history
        WHERE isfinite(sales) AND store NOT NULL)"""
    result = exploration.approx_sales_quantiles(spark, any_dir)
    exact_sql = f"""
        SELECT store, count(*) AS readings, min(value) AS min_sales, max(value) AS max_sales
        FROM {values_sql} GROUP BY store"""
    assert_matches_sql(result.drop("p05", "p50", "p95"), exact_sql, any_dir)
    assert (
        max_rank_error(any_dir, result, values_sql, "r.store = v.store", [5, 50, 95])
        <= 0.01
    )


def test_error_quantiles(spark, any_dir):
    values_sql = f"(SELECT *, abs(y - yhat) / abs(y) AS value FROM {SCORED_PAIRS} WHERE abs(y) >= 1e-8)"
    result = accuracy.approx_error_quantiles(spark, any_dir)
    exact_sql = f"SELECT origin, store, count(*) AS pairs FROM {values_sql} GROUP BY origin, ROLLUP (store)"
    assert_matches_sql(result.drop("p50", "p90", "p95"), exact_sql, any_dir)
    join_condition = "r.origin = v.origin AND coalesce(r.store = v.store, true)"
    assert (
        max_rank_error(any_dir, result, values_sql, join_condition, [50, 90, 95])
        <= 0.01
    )


def test_active_series_counts_are_exact_at_low_cardinality(spark, any_dir):
    exact_sql = """
        SELECT period, date_trunc(period, date)::DATE AS period_start, count(*) AS row_count,
            count(DISTINCT (store, item)) AS series, count(DISTINCT store) AS store_count,
            count(DISTINCT item) AS item_count
        FROM demand_history, (VALUES ('month'), ('year')) periods(period)
        WHERE date NOT NULL AND store NOT NULL AND item NOT NULL GROUP BY 1, 2"""
    assert_matches_sql(
        exploration.approx_active_series(spark, any_dir), exact_sql, any_dir
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    history = spark.range(300_000, numPartitions=1).select(
        lit(day(0)).alias("date"),
        (col("id") % 50_000).alias("store"),
        (col("id") % 70_001).alias("item"),
        lit(1.0).alias("sales"),
    )
    count_cols = ["series", "store_count", "item_count"]
    estimates = to_sorted_rows(estimate_active_series(history).select(count_cols))
    assert estimates[0] == pytest.approx((300_000, 50_000, 70_001), rel=0.03)
    assert (
        to_sorted_rows(
            estimate_active_series(history.union(history).repartition(5)).select(
                count_cols
            )
        )
        == estimates
    )
