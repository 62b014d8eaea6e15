"""Store token ids as length-delimited records, with an offset index for shuffled reads.

A dataset is a directory with record files in `shards` and a Parquet table in `index`. Each task
attempt writes its own files, and only those listed in the index, which is written last, are
committed. A retried or lost task therefore cannot corrupt the dataset. Tasks access the directory
through PyArrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from demandflow.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    iter_row_ranges,
    iter_text_batches,
)
from demandflow.llm.columns import text_or_empty
from demandflow.llm.record_format import CorruptRecordError, frame, decode_records
from demandflow.llm.tokens import ID_TYPE, TokenEncoder
from demandflow.storage import glob_paths, materialize, qualify_path

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, position long, n_bytes long"
)
_RECORDS_SCHEMA = "doc_id long, start long, ids binary"
_READ_BYTES = 8 * 2**20


def write_records(
    docs: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize documents into a new dataset, one record each, in ascending id order.

    A null or empty text is encoded as just the end token. Null ids sort first, ties are ordered by
    text, and duplicate rows are preserved. Other columns are ignored. Empty input produces an
    empty dataset. Raises `FileExistsError` if `folder` already contains a dataset.
    """
    folder = qualify_path(docs.sparkSession, folder)
    if glob_paths(docs.sparkSession, f"{folder}/index"):
        raise FileExistsError(f"{folder}/index")
    index = materialize(
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_shard(batches, encoder, folder), _INDEX_SCHEMA
        )
    )
    # One row per partition. Shard names start with the partition id, so they sort in that order.
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    (
        index.join(
            broadcast(shard_totals.select("shard", shard_offset.alias("before"))),
            "shard",
        )
        .withColumn("start", col("start") + col("before"))
        .select(*index.columns)
        .write.parquet(f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset), `n_tokens` and file location."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify all records, returning `doc_id`, `start` and `ids` (little-endian uint32).

    With `shuffle_seed`, records come in a reproducible random order; only the index is shuffled.
    """
    folder = qualify_path(spark, folder)
    index = read_index(spark, folder).select("start", "shard", "position", "n_bytes")
    if shuffle_seed is not None:
        index = index.orderBy(xxhash64(lit(shuffle_seed), "start"))
    return index.mapInArrow(
        lambda batches: _read_entries(batches, folder), _RECORDS_SCHEMA
    )


def _resolve_shards_dir(folder: str) -> tuple[FileSystem, str]:
    scheme, _, location = folder.partition(":")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}/shards")


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index entries, with a shard-relative `start`."""
    batches = iter_text_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_system, path = _resolve_shards_dir(folder)
    file_system.create_dir(path)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    tokens_written = 0
    with file_system.open_output_stream(f"{path}/{name}") as shard:
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            records = list(
                map(frame, batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
            )
            sizes = np.fromiter(map(len, records), np.int64)
            positions = shard.tell() + sizes_to_offsets(sizes)[:-1]
            shard.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "shard": pa.repeat(name, len(records)),
                    "position": positions,
                    "n_bytes": sizes,
                }
            )
            tokens_written += len(ids)


def _read_entries(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_shards_dir(folder)
    for batch in batches:
        for row_range in iter_row_ranges(
            sizes_to_offsets(batch["n_bytes"].to_numpy()), _READ_BYTES
        ):
            entries, records = batch[row_range], []
            for name, position, size in _coalesce_read_ranges(entries):
                with file_system.open_input_file(f"{path}/{name}") as shard:
                    if position + size > shard.size():
                        raise CorruptRecordError(
                            f"{name} is shorter than the index says"
                        )
                    records += decode_records(shard.read_at(size, position))
            doc_ids, ids = zip(*records)
            offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": build_binary_array(
                        np.concatenate(ids, dtype=ID_TYPE), offsets
                    ),
                }
            )


def _coalesce_read_ranges(entries: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    """Yield (shard, position, size) byte ranges, merging contiguous records into one read."""
    shards = entries["shard"].to_numpy(zero_copy_only=False)
    starts = entries["position"].to_numpy()
    ends = starts + entries["n_bytes"].to_numpy()
    split_points = 1 + np.flatnonzero(
        (shards[1:] != shards[:-1]) | (starts[1:] != ends[:-1])
    )
    for start_idx, end_idx in pairwise([0, *split_points, len(shards)]):
        yield shards[start_idx], int(starts[start_idx]), int(
            ends[end_idx - 1] - starts[start_idx]
        )
