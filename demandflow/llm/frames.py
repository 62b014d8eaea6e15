"""Skew-resistant DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from demandflow.operators.scaling import get_shuffle_partitions
from demandflow.storage import materialize


def with_exclusive_cumsum(
    df: DataFrame, keys: Sequence[str], sort_key: Column, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over preceding rows with the same `keys`, which must be non-null.

    `sort_key` is a 64-bit hash. Its leading bits split each group into slices, which are summed
    independently and then offset by the totals of the preceding slices, so no task processes an
    entire group. The result does not depend on the number of slices.
    """
    slice_bits = get_shuffle_partitions(df).bit_length()
    sliced = df.withColumn("_slice", shiftright(sort_key, 64 - slice_bits))
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_shift"))
        .withColumn("_shift", F.sum("_shift").over(slice_window) - col("_shift"))
    )
    row_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsum = col("_shift") + F.sum(value).over(row_window) - value
    return sliced.join(slice_offsets, [*keys, "_slice"]).select(
        *df.columns, cumsum.alias(output_col)
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def lookup_rows_by_key(
    docs: DataFrame, key: Column, lookup_keys: DataFrame
) -> DataFrame:
    """For each row of `lookup_keys`, return one row of `docs` that matches its `key` column."""
    # Match the join key types exactly: even a nullability mismatch would cause a second shuffle.
    key = key.cast(lookup_keys.schema["key"].dataType)
    is_first = row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    return (
        docs.select(key.alias("key"), struct("*").alias("row"))
        .withColumn("first", is_first)
        .filter("first")
        .join(lookup_keys.select("key"), "key")
        .select("row.*")
    )


def filter_rows_by_key(
    docs: DataFrame, key: Column, all_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row per key like `lookup_rows_by_key`, optimized for keeping most rows.

    `keys_to_keep` must be distinct, and `all_keys` must hold the key of every row in `docs`.
    Rows are anti-joined against the excluded keys. If Spark can broadcast those keys, the retained
    rows are not shuffled; otherwise they are shuffled once.
    """
    dropped_or_duplicate_keys = materialize(
        all_keys.select("key", lit(False).alias("stays"))
        .union(keys_to_keep.select("key", lit(True)))
        .groupBy("key")
        .agg(count_if(~col("stays")).alias("copies"), bool_or("stays").alias("stays"))
        .filter("copies > 1 OR NOT stays")
    )
    keyed_rows = docs.select(key.alias("key"), struct("*").alias("row"))
    unique_rows = keyed_rows.join(dropped_or_duplicate_keys, "key", "anti").select(
        "row.*"
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = keyed_rows.join(duplicate_keys, "key", "semi").select("row.*")
    return unique_rows.union(lookup_rows_by_key(duplicate_rows, key, duplicate_keys))
