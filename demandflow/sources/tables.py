"""Parquet tables with atomic writes.

Reads are plain scans, and upserts rewrite only the affected partitions. A write whose label is
already committed is skipped, which makes job reruns idempotent. For labels of the form
`source#step`, such as those of streaming batches, only the latest step per source is retained.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from demandflow.errors import ConfigError, MissingTableError, SchemaError
from demandflow.functions.expressions import any_null
from demandflow.operators.scaling import (
    ROWS_PER_TASK,
    SMALL_SPLIT_CONF,
    range_partition,
    session_settings,
)
from demandflow.schemas import empty_df
from demandflow.sources.journal import Journal
from demandflow.storage import glob_paths

# Fan-in for tiered compaction: this many append folders are compacted into one at each level.
APPENDS_PER_FOLDER = 8
# Maximum keys broadcast per patch (a small upsert that does not shuffle unmatched existing rows).
KEYS_PER_PATCH = 500_000
# A batch needing multiple patches is patched only up to this fraction of its partitions' row count.
MAX_PATCH_SHARE = 0.1
# Each patch adds a file to its partitions. After this many, a full merge compacts the partition.
PATCHES_PER_LAYOUT = 8
# Concurrent writers keep a file open per output partition, so Spark skips the sort before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_PARTITION_COLUMN = "table_part"

# Maps each partition value to its folders. An unpartitioned table uses the single key "".
PartitionPaths = dict[str, list[str]]

# Takes (new rows, existing rows, key, partition expression or None) and returns one row per key in
# either input. Given an expression, the output is partitioned as by `operators.scaling.aggregate_by_key`.
CombineFn = Callable[[DataFrame, DataFrame, Sequence[str], str | None], DataFrame]


def build_label(*names: str) -> str:
    """Hash a combination of names, such as a job ID and a model name, into a commit label."""
    return hashlib.sha256("\0".join(names).encode()).hexdigest()[:32]


def _partition_sizes(df: DataFrame, partition: str) -> list[tuple[str, int]]:
    """Return (partition value, row count) pairs in ascending order of row count."""
    sizes_df = df.groupBy(expr(partition).alias(_PARTITION_COLUMN)).count()
    return sorted(
        sizes_df.selectExpr(f"string({_PARTITION_COLUMN})", "count").collect(),
        key=lambda row: row[1],
    )


def _upsert_rows(
    new_df: DataFrame, existing_df: DataFrame, key: Sequence[str], partition: str
) -> DataFrame:
    """Return the new rows and unmatched existing rows, merged and partitioned in one shuffle."""
    is_new = col("_is_new")
    partition_col = col(_PARTITION_COLUMN)
    combined_df = (
        new_df.withColumn("_is_new", lit(True))
        .unionByName(existing_df.withColumn("_is_new", lit(False)))
        .withColumn(_PARTITION_COLUMN, expr(partition))
    )
    has_new = F.max(is_new).over(Window.partitionBy(partition_col, *key[1:], key[0]))
    return (
        range_partition(combined_df, combined_df.count(), partition_col, key)
        .withColumn("_stays", is_new | ~has_new | any_null(key))
        .filter("_stays")
        .drop("_is_new", "_stays", _PARTITION_COLUMN)
    )


class Table:
    """A Parquet table at `path`. With a declared `schema`, it reads as empty until first written.

    `partition` is a SQL expression that yields dates, numbers or simple strings. If the table has a
    key, the expression may reference only key columns. It takes effect on create or overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.journal = Journal(spark, path)
        self.path = self.journal.path
        self.name = self.path.rsplit("/", 1)[-1]
        self.key = list(key)
        self._declared, self.partition = schema, partition

    def companion(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition: str | None = None,
    ) -> "Table":
        """Return a companion table that can share a commit with this one and is dropped with it."""
        table = Table(self.spark, self.path, key, schema, partition)
        table.journal, table.name = self.journal, f"{self.name}.{name}"
        return table

    @contextmanager
    def atomically(self, label: str = "") -> Iterator[None]:
        """Atomically commit the block's writes to this table and its companions under `label`."""
        with self.journal.change() as state:
            yield
            if label:
                source, _, step = label.partition("#")
                state["labels"][source] = step

    def step_of(self, source: str) -> str | None:
        """Return the latest committed step for `source`, if any."""
        return self.journal.state()["labels"].get(source)

    def has(self, label: str) -> bool:
        source, _, step = label.partition("#")
        return bool(label) and self.step_of(source) == step

    def exists(self) -> bool:
        return self.name in self.journal.state()["tables"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Subsequent writes do not affect it."""
        if self._declared and not self.exists():
            return empty_df(self.spark, self._declared)
        metadata = self._entry()
        return self._scan(metadata, metadata["parts"], partitions)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `df` maps to."""
        if not (partition := self._entry()["partition"]):
            return self.read()
        partitions_df = df.selectExpr(f"string({partition})").distinct()
        return self.read(part for (part,) in partitions_df.collect())

    def crowded_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions where `df` has too many rows to patch efficiently."""
        if not (self.exists() and (metadata := self._entry())["partition"]):
            return set()
        sizes = _partition_sizes(df, metadata["partition"])
        affected_sizes = {
            part: count for part, count in sizes if part in metadata["parts"]
        }
        total_rows = sum(affected_sizes.values())
        if (
            total_rows > KEYS_PER_PATCH
            and total_rows > MAX_PATCH_SHARE * self.read(affected_sizes).count()
        ):
            return set(affected_sizes)
        return {
            part for part, count in affected_sizes.items() if count > KEYS_PER_PATCH
        }

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key and drop existing keys, scanning only the key range of `df`."""
        deduplicated_df = df.dropDuplicates(self.key)
        leading_key = self.key[0]
        if not self.exists():
            return deduplicated_df
        in_range = col(leading_key).between(
            *df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
        return deduplicated_df.join(self.read().filter(in_range), self.key, "anti")

    def as_sql(self) -> str:
        """Return a SELECT statement over the current snapshot, for use in a catalog view."""
        metadata = self._entry()
        if folders := [
            folder
            for part_folders in metadata["parts"].values()
            for folder in part_folders
        ]:
            return f"SELECT * FROM parquet.`{self.path}/{{{','.join(folders)}}}`"
        fields = StructType.fromJson(metadata["schema"])
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Replace all rows with `df`, which may have a different schema."""
        if not self.has(label):
            with self.atomically(label):
                self.journal.state()["tables"].pop(self.name, None)
                metadata, new_paths = self._write(df)
                metadata["parts"] = new_paths

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df`, whose keys must be new, and return the added rows read back from storage."""
        if self.has(label):
            return self.read([])
        with self.atomically(label):
            metadata, new_paths = self._write(df)
            appended_df = self._scan(metadata, new_paths)
            if not metadata["parts"] or not appended_df.isEmpty():
                self._join_appends(metadata)
                for part, folders in new_paths.items():
                    metadata["parts"].setdefault(part, []).extend(folders)
                metadata["appends"] += 1
        return appended_df

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        combine: CombineFn | None = None,
        arranged: bool = False,
        overwrite_partitions: Iterable[str] = (),
    ) -> None:
        """Upsert by key: replace or `combine` with matching rows, and insert the rest.

        Set `arranged` if `df` is already clustered by partition, to avoid an extra shuffle.
        `overwrite_partitions` are replaced without merging, so `df` must hold all of their rows.
        """
        if not self.key:
            raise ConfigError(f"table {self.name} has no key to upsert by")
        if self.has(label):
            return
        with self.atomically(label):
            # Stage the batch first so it is computed once and its partitions and size are known.
            metadata, new_paths = self._write(df, arranged)
            pending_parts = (new_paths.keys() & metadata["parts"].keys()) - set(
                overwrite_partitions
            )
            patch_counts = metadata.setdefault("patches", {})
            patch_candidates = {
                part
                for part in pending_parts
                if patch_counts.get(part, 0) < PATCHES_PER_LAYOUT
            }
            for parts in self._patchable(metadata, new_paths, patch_candidates):
                new_paths |= self._patch(
                    metadata, self._scan(metadata, new_paths, parts), parts, combine
                )
                patch_counts |= {part: patch_counts.get(part, 0) + 1 for part in parts}
                pending_parts -= parts
            if pending_parts:
                new_paths |= self._merge(
                    metadata,
                    self._scan(metadata, new_paths, pending_parts),
                    pending_parts,
                    combine,
                )
                patch_counts |= dict.fromkeys(pending_parts, 0)
            metadata["parts"] |= new_paths

    def drop(self) -> None:
        """Drop the table, its companions and labels, and delete the files this process wrote.

        Files from earlier applications are orphaned and left to the storage retention policy.
        """
        with self.journal.change() as state:
            state.update(tables={}, labels={})

    def _entry(self) -> dict:
        if metadata := self.journal.state()["tables"].get(self.name):
            return metadata
        raise MissingTableError(
            f"nothing has been written to {self.name} in {self.path}"
        )

    def _patchable(
        self, metadata: dict, new_paths: PartitionPaths, parts: set[str]
    ) -> list[set[str]]:
        """Group the partitions with few new rows so that each group's keys fit in one broadcast."""
        if not (parts and metadata["partition"]):
            return []
        groups, remaining_capacity = [], 0
        for part, count in _partition_sizes(
            self._scan(metadata, new_paths, parts), metadata["partition"]
        ):
            if part in parts and count <= KEYS_PER_PATCH:
                if count > remaining_capacity:
                    groups.append(set())
                    remaining_capacity = KEYS_PER_PATCH
                groups[-1].add(part)
                remaining_capacity -= count
        return groups

    def _patch(
        self,
        metadata: dict,
        new_df: DataFrame,
        parts: set[str],
        combine: CombineFn | None,
    ) -> PartitionPaths:
        """Upsert a small batch with a broadcast join, copying unmatched rows without a shuffle."""
        existing_df = self.read(parts)
        keys_df = broadcast(new_df.select(self.key))
        if combine:
            new_df = combine(
                new_df, existing_df.join(keys_df, self.key, "semi"), self.key, None
            )
        changed_df = new_df.repartition(expr(metadata["partition"]))
        return self._write(
            changed_df,
            arranged=True,
            copied=existing_df.join(keys_df, self.key, "anti"),
        )[1]

    def _merge(
        self,
        metadata: dict,
        new_df: DataFrame,
        parts: set[str],
        combine: CombineFn | None,
    ) -> PartitionPaths:
        """Upsert a batch of any size by shuffling it with the partitions' existing rows."""
        existing_df = self.read(parts)
        if combine:
            return self._write(
                combine(new_df, existing_df, self.key, metadata["partition"]),
                arranged=True,
            )[1]
        if not metadata["partition"]:
            return self._write(
                existing_df.join(new_df, self.key, "anti").unionByName(new_df)
            )[1]
        return self._write(
            _upsert_rows(new_df, existing_df, self.key, metadata["partition"]),
            arranged=True,
        )[1]

    def _scan(
        self, metadata: dict, paths: PartitionPaths, parts: Iterable[str] | None = None
    ) -> DataFrame:
        selected_parts = paths if parts is None else paths.keys() & set(parts)
        folders = [
            f"{self.path}/{folder}"
            for part in sorted(selected_parts)
            for folder in paths[part]
        ]
        schema = StructType.fromJson(metadata["schema"])
        if not folders:
            return empty_df(self.spark, schema.toDDL())
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(
        self, df: DataFrame, arranged: bool = False, copied: DataFrame | None = None
    ) -> tuple[dict, PartitionPaths]:
        """Write `df` in the table's layout, and return the table metadata and the new folders.

        Rows `copied` from existing partitions are written alongside it, preserving their order.
        """
        initial_metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition": self.partition,
        }
        tables = self.journal.state()["tables"]
        metadata = tables.setdefault(
            self.name, initial_metadata | {"parts": {}, "appends": 0}
        )
        expected_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(metadata["schema"])
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaError(
                f"{self.name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        df = df.select([f"`{name}`" for name in expected_dtypes])
        folder = self.journal.new_folder()
        path = f"{self.path}/{folder}"
        if not metadata["partition"]:
            df = df.sortWithinPartitions(self.key[0]) if self.key else df
            df.write.parquet(path, compression="zstd")
            return metadata, {"": [folder]}
        partition = expr(metadata["partition"])
        settings = SMALL_SPLIT_CONF
        df = df.withColumn(_PARTITION_COLUMN, partition)
        df = df if arranged else df.hint("rebalance", _PARTITION_COLUMN)
        # Partitioning already covers the leading key column, so sort by the other key columns first.
        df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.key[1:], *self.key[:1])
        if copied is not None:
            df = df.unionByName(copied.withColumn(_PARTITION_COLUMN, partition))
            settings = settings | _UNSORTED_WRITE_CONF
        with session_settings(self.spark, settings):
            writer = df.write.option("maxRecordsPerFile", 2 * ROWS_PER_TASK)
            writer.parquet(path, partitionBy=_PARTITION_COLUMN, compression="zstd")
        parts = (
            part_path.rsplit("=", 1)[-1]
            for part_path in glob_paths(self.spark, f"{path}/{_PARTITION_COLUMN}=*")
        )
        return metadata, {
            part: [f"{folder}/{_PARTITION_COLUMN}={part}"] for part in parts
        }

    def _join_appends(self, metadata: dict) -> None:
        """Compact appends in tiers to limit the folder count with low write amplification."""
        append_count = metadata["appends"]
        folder_count = 1
        while append_count and append_count % APPENDS_PER_FOLDER == 0:
            append_count = append_count // APPENDS_PER_FOLDER
            folder_count = folder_count + APPENDS_PER_FOLDER - 1
        if folder_count > 1 and (folders := metadata["parts"].get("")):
            folders[-folder_count:] = self._write(
                self._scan(metadata, {"": folders[-folder_count:]})
            )[1][""]
