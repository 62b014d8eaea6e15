"""Skew-tolerant joins, ranking and partitioning, for data where one key may hold a third of the rows."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from demandflow.storage import materialize

# Limit the salted keys to bound the broadcast size. Any other key has under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 2000
_FILE_BYTES_PER_TASK = 64 * 2**20
# Number of narrow rows that one task can group and sort in memory.
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 50_000
_HASH_BUCKETS = 4096
# A reading takes 2-3 bytes in Parquet and 20 times that in memory. Spark's default 128 MB split
# holds more readings than a task can group or shuffle without spilling.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for jobs run inside the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    changed_keys = [
        name for name in settings if original_settings[name] != settings[name]
    ]
    try:
        for name in changed_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in changed_keys:
            if original_settings[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_settings[name])


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small. Otherwise it splits
    skewed partitions, but only when both sides come directly from a shuffle. A lookup table just
    aggregated by the join key does not, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table, salting hot keys at the cost of an extra pass to count keys.

    `lookup_join` relies on AQE, which measures skew in compressed bytes and so misses hot keys whose
    rows compress well. Here each hot key, including null, gets a salt count that grows with its row
    count. Its rows are hashed across the salts, and its lookup row is replicated for each salt.
    """
    salts_per_key = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(get_shuffle_partitions(df))
    )
    hot_keys = (
        df.groupBy(*on)
        .count()
        .filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), *on)
        .limit(_MAX_HOT_KEYS)
        .select(struct(*on).alias("_hot"), salts_per_key.alias("_salts"))
    )
    is_hot_key = [col(name).eqNullSafe(col("_hot")[name]) for name in on]

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.join(broadcast(hot_keys), is_hot_key, "left").select(
            input_df["*"], salt.alias("_salt")
        )

    num_salts = coalesce("_salts", lit(1))
    hashable_cols = [
        f"`{f.name}`" for f in df.schema if isinstance(f.dataType, AtomicType)
    ]
    salted_df = add_salt(df, pmod(xxhash64(*hashable_cols), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )


def spread(df: DataFrame, key_cols: Sequence[str], num_rows: int = 0) -> DataFrame:
    """Repartition by `key_cols` across all cores before compute-intensive work.

    AQE sizes tasks by bytes and would coalesce these partitions unless their count is explicit.
    The count scales with input file size to keep tasks small. It also scales with `num_rows`,
    because narrow rows take very little space on disk.
    """
    partitions_by_size = max(
        _largest_input_bytes(df) // _FILE_BYTES_PER_TASK, 1 + num_rows // ROWS_PER_TASK
    )
    return df.repartition(
        max(get_shuffle_partitions(df), partitions_by_size), *key_cols
    )


def has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Check whether one key may exceed half of `ROWS_PER_TASK`, shuffling only hash bucket counts."""
    bucket_counts = df.groupBy(pmod(xxhash64(*key_cols), lit(_HASH_BUCKETS))).count()
    excess_rows = bucket_counts.agg(
        F.max("count") - F.sum("count") / _HASH_BUCKETS
    ).first()[0]
    return (excess_rows or 0) > ROWS_PER_TASK / 2


def aggregate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column],
    partition_expr: str | None = None,
    scattered_rows_per_key: int = 1,
) -> DataFrame:
    """Aggregate to one row per key, range-partitioned for writing if `partition_expr` is given.

    Each task then holds a range of one table partition or of adjacent ones, ordered by the key
    columns after the first. When keys are mostly unique, the aggregation reuses the range shuffle.
    Otherwise rows are aggregated first, which also mitigates skew. Up to `scattered_rows_per_key`
    rows per key are assumed to be too far apart for map-side aggregation, such as the days of a
    week in a large history.
    """
    aggregated_df = df.groupBy(*key_cols).agg(*aggregates)
    if not partition_expr:
        return aggregated_df
    num_rows, num_keys = df.agg(
        F.count("*"), approx_count_distinct(xxhash64(*key_cols))
    ).first()
    partition_col = expr(partition_expr)
    if num_keys < 0.75 * num_rows and (
        num_keys * scattered_rows_per_key < 0.75 * num_rows or has_hot_key(df, key_cols)
    ):
        return range_partition(aggregated_df, num_keys, partition_col, key_cols)
    partitioned_df = range_partition(df, num_rows, partition_col, key_cols)
    return (
        partitioned_df.groupBy(partition_col.alias("_part"), *key_cols)
        .agg(*aggregates)
        .drop("_part")
    )


def range_partition(
    df: DataFrame, num_rows: int, partition_col: Column, key_cols: Sequence[str]
) -> DataFrame:
    """Split about `num_rows` rows into small ranges by `partition_col`, then the key (first column last)."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1 + num_rows // ROWS_PER_TASK, min(num_cores, num_rows // _MIN_ROWS_PER_TASK)
    )
    return df.repartitionByRange(
        num_partitions, partition_col, *key_cols[1:], key_cols[0]
    )


def _largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest file-based source in the query plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        s.relation().sizeInBytes() for s in sources if s.nodeName() == "LogicalRelation"
    )
    # Sources of unknown size, such as databases, report Long.MaxValue.
    return max((size for size in sizes if size < 2**63 - 1), default=0)


def with_global_row_number(
    df: DataFrame, sort_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given total order, without shuffling to a single partition.

    Rows are range-partitioned and numbered within each partition; only one count per partition is
    collected and broadcast. The intermediate result is materialized because recomputing it would
    sample different range boundaries.
    """
    numbered_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered_df.groupBy("_part").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_rows = accumulate((count for _, count, _ in partition_stats), initial=1)
    offsets = pa.table(
        {
            "_part": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [start - stats[2] for start, stats in zip(start_rows, partition_stats)],
                pa.int64(),
            ),
        }
    )
    return numbered_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_part"
    ).select(*df.columns, (col("_serial") + col("_shift")).alias(output_col))
