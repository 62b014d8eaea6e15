"""Data quality checks and profiling for raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count,
    count_distinct,
    count_if,
    first,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from demandflow.config import SERIES_ID_COLUMNS
from demandflow.functions.expressions import (
    any_null,
    finite_or_null,
    is_finite,
    named_exprs,
)
from demandflow.functions.sketches import (
    distinct_sketch,
    estimate_union_cardinality,
    quantile_estimates,
)
from demandflow.functions.weeks import unroll_weekdays_sql, week_start_sunday
from demandflow.operators.features import prepare_readings

KEY_VIOLATION_MESSAGE = "null or repeated primary key"


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], value_col: str = "y"
) -> DataFrame:
    """Return the null or duplicate keys that would fail a write, with row and distinct value counts."""
    violation_type = when(any_null(key_cols), "null_key").when(
        count("*") > 1, "repeated_key"
    )
    return (
        df.groupBy(*key_cols)
        .agg(
            violation_type.alias("problem"),
            count("*").alias("row_count"),
            count_distinct(value_col).alias("distinct_values"),
        )
        .filter(col("problem").isNotNull())
    )


def enforce_primary_key(
    df: DataFrame, key_cols: Sequence[str], grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Return the input rows with an assertion that fails on a null or duplicate key.

    The check is evaluated lazily as part of the downstream write. If the input is already
    aggregated and `grouped_by` is a subset of the key, keys are unique and duplicates are not counted.
    """
    if grouped_by and set(grouped_by) <= set(key_cols):
        counted_df = df.withColumn("_copies", lit(1))
    else:
        value_aggs = [
            first(name).alias(name) for name in df.columns if name not in key_cols
        ]
        counted_df = df.groupBy(*key_cols).agg(count("*").alias("_copies"), *value_aggs)
    is_valid = (col("_copies") == 1) & ~any_null(key_cols)
    return counted_df.filter(
        assert_true(is_valid, KEY_VIOLATION_MESSAGE).isNull()
    ).select(df.columns)


def count_quality_issues_by_store(history: DataFrame) -> DataFrame:
    """Count missing, invalid and duplicate readings per store.

    Counts are pre-aggregated by row and by key before being summed by store, so no single task
    holds all readings of a large store or a hot key. Key counts use one row per week, which cuts
    their shuffle to a seventh of the size.
    """
    issue_conditions = {
        "null_dates": "date IS NULL",
        "null_items": "item IS NULL",
        "null_sales": "sales IS NULL",
        "non_finite_sales": "abs(sales) >= double('inf')",
        "negative_sales": "sales < 0 AND sales > double('-inf')",
        "zero_sales": "sales = 0",
    }
    count_exprs = {
        "row_count": "sum(copies)",
        **{
            name: f"sum(if({condition}, copies, 0))"
            for name, condition in issue_conditions.items()
        },
        "repeated_rows": "sum(copies - 1)",
    }
    row_issue_counts = (
        history.groupBy("store", "date", "item", "sales")
        .agg(*named_exprs(copies="count(*)"))
        .groupBy("store")
        .agg(*named_exprs(**count_exprs))
    )
    duplicate_key_counts = (
        history.filter(~any_null(["date", "item"]))
        .groupBy("store", "item", week_start_sunday("date"))
        .agg(
            *named_exprs(
                repeated=unroll_weekdays_sql(
                    "int(count_if(dayofweek(date) = # + 1) > 1)", " + "
                )
            )
        )
        .groupBy("store")
        .agg(*named_exprs(repeated_keys="sum(repeated)"))
    )
    totals = named_exprs(
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in [*count_exprs, "repeated_keys"]
        }
    )
    return (
        row_issue_counts.unionByName(duplicate_key_counts, allowMissingColumns=True)
        .groupBy("store")
        .agg(*totals)
    )


def compute_monthly_profile(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly counts and totals for reconciling two copies of a sales history."""
    return history.groupBy(*by, trunc("date", "month").alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct(*SERIES_ID_COLUMNS).alias("series"),
        count_if(any_null(SERIES_ID_COLUMNS)).alias("null_ids"),
        count_if(col("sales").isNull()).alias("null_sales"),
        count_if(~is_finite("sales")).alias("non_finite_sales"),
        F.sum(finite_or_null("sales")).alias("sales"),
    )


def estimate_active_series(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct active series, stores and items per month and year.

    Sketches are built once per month and then merged to produce the yearly estimates.
    """
    sketch_cols = {
        "series": SERIES_ID_COLUMNS,
        "store_count": ["store"],
        "item_count": ["item"],
    }
    monthly_sketches = (
        prepare_readings(history)
        .groupBy(trunc("ds", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                distinct_sketch(columns).alias(name)
                for name, columns in sketch_cols.items()
            ),
        )
    )
    periods = [
        struct(lit(unit).alias("period"), trunc("month", unit).alias("period_start"))
        for unit in ("month", "year")
    ]
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(estimate_union_cardinality(name).alias(name) for name in sketch_cols),
        )
    )


def compute_sales_distribution(history: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of raw, finite sales per store."""
    return (
        history.filter(col("store").isNotNull() & is_finite("sales"))
        .groupBy("store")
        .agg(
            count("*").alias("readings"),
            F.min("sales").alias("min_sales"),
            F.max("sales").alias("max_sales"),
            *quantile_estimates("sales", [5, 50, 95]),
        )
    )
