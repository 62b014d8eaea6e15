"""Backfill helpers that replay a stored table in batches through a scheduled or streaming job."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from demandflow.operators.scaling import SMALL_SPLIT_CONF, session_settings
from demandflow.streaming.job import StreamJob


def split_by_time(df: DataFrame, column: str, num_batches: int = 3) -> list[DataFrame]:
    """Split `df` into batches of roughly equal size by a date or timestamp column.

    Nulls go in the first batch. Each batch uses a simple range filter to enable file skipping.
    """
    time_col = col(column)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(time_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df, *[df.limit(0)] * (num_batches - 1)]
    return [
        df.filter(time_col.isNull() | (time_col <= boundaries[0])),
        *(
            df.filter((time_col > low) & (time_col <= high))
            for low, high in pairwise(boundaries)
        ),
        df.filter(time_col > boundaries[-1]),
    ]


def split_by_arrival_order(
    parquet_df: DataFrame, num_batches: int = 3
) -> list[DataFrame]:
    """Split a Parquet-backed DataFrame into batches by row index (write order) within each file."""
    indexed_df = parquet_df.withColumn("_arrival", col("_metadata.row_index"))
    return [
        batch.drop("_arrival")
        for batch in split_by_time(indexed_df, "_arrival", num_batches)
    ]


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Append each batch to the job's input directory, run the job, and return its final result.

    The job stops after every batch and resumes from its checkpoint, as in scheduled runs.
    """
    input_dir = job.workspace.folder("inbox", job.name)
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
        with session_settings(job.workspace.spark, SMALL_SPLIT_CONF):
            job.start(job.watch(input_dir)).awaitTermination()
    return job.result()
