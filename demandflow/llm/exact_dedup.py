"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
the filters are then merged by shard. A text whose fingerprint occurs once is unique. Only the
remaining candidates are compared, so a fingerprint collision adds work but never drops a document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    dense_rank,
    lit,
    pmod,
    rank,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import text_or_empty
from demandflow.llm.quotient_filter import QuotientFilter
from demandflow.operators.scaling import salted_lookup_join, get_shuffle_partitions
from demandflow.storage import materialize

_FINGERPRINTS_PER_TASK = 1_000_000
_MAX_BITS = 60
# Matches whitespace runs other than a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = 48,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are compared after `normalize_whitespace`, so null equals empty. Exactly one row per
    group is kept, even among identical rows: one with the smallest id, with nulls ordered last.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    digests, candidates = _find_duplicate_candidates(texts, fingerprint_bits)
    unique = _join_candidates(digests, candidates, "anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verified = _verify_duplicates(_join_candidates(texts, candidates, "semi"))
    return unique.unionByName(verified).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = 48,
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all columns unchanged."""
    wrapped = docs.select(col(id_col).alias("doc_id"), struct("*").alias("row"))
    text = col("row")[text_col]
    _, candidates = _find_duplicate_candidates(
        wrapped.withColumn("text", text), fingerprint_bits
    )
    verified = _verify_duplicates(
        _join_candidates(wrapped, candidates, "semi").withColumn("text", text)
    )
    unique = _join_candidates(wrapped, candidates, "anti")
    return unique.select("row.*").union(verified.filter("kept").select("row.*"))


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its count as `copies`.

    The shard count limits each merge to about a million fingerprints. Skew is not a problem: even
    a fingerprint shared by a third of all rows takes a single entry in each filter.
    """
    num_shards = max(
        get_shuffle_partitions(fingerprints),
        fingerprints.count() // _FINGERPRINTS_PER_TASK,
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _coalesce_batches(batches):
            values = values[np.argsort(values % num_shards)]
            shard_ids, offsets = np.unique(values % num_shards, return_index=True)
            filters = [
                QuotientFilter.of(chunk, bits)
                for chunk in np.split(values, offsets[1:])
            ]
            yield pa.record_batch(
                {"shard": shard_ids, "filter": [f.to_bytes() for f in filters]}
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter.from_bytes(data) for data in shard["filter"].to_pylist()
        ]
        values, counts = QuotientFilter.merge(filters).entries()
        return pa.table(
            {"fingerprint": values[counts > 1], "copies": counts[counts > 1]}
        )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(build_filters, "shard long, filter binary")
        .groupBy("shard")
        .applyInArrow(merge_filters, "fingerprint long, copies long")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_TASK:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _find_duplicate_candidates(df: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Return the digest of every row and the ids of rows with a duplicate fingerprint."""
    if not 1 <= bits <= _MAX_BITS:
        raise ConfigError(f"a fingerprint has 1 to {_MAX_BITS} bits")
    digest = sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    digests = materialize(df.select("doc_id", digest))
    digest_prefix = conv(substring("text_sha256", 1, _MAX_BITS // 4), 16, 10).cast(
        "long"
    )
    fingerprints = digests.select(
        "doc_id", shiftright(digest_prefix, _MAX_BITS - bits).alias("fingerprint")
    )
    with_counts = salted_lookup_join(
        fingerprints, find_duplicate_fingerprints(fingerprints, bits), ["fingerprint"]
    )
    candidates = (
        with_counts.filter("copies > 1")
        .select(col("doc_id").alias("suspect"))
        .distinct()
    )
    return digests, materialize(candidates)


def _join_candidates(df: DataFrame, candidates: DataFrame, how: str) -> DataFrame:
    return df.join(candidates, col("doc_id").eqNullSafe(col("suspect")), how)


def _verify_duplicates(df: DataFrame) -> DataFrame:
    """Group rows by exact normalized text, preserving any `row` column on the kept rows.

    Duplicates are salted and first compared within each salt bucket. One representative per
    distinct text and bucket is then compared across buckets, so no task processes an entire group.
    """
    id_order = asc_nulls_last("doc_id")
    subgroup_keys = ["text_sha256", "salt", "variant"]
    salt_window = Window.partitionBy("text_sha256", "salt").orderBy("text")
    is_representative = row_number().over(
        salt_window.orderBy("text", id_order)
    ) == rank().over(salt_window)
    payload_cols = [name for name in df.columns if name != "doc_id"]
    salted = materialize(
        df.withColumn("text", normalize_whitespace("text"))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("salt", pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df))))
        .withColumns(
            {"variant": dense_rank().over(salt_window), "leads": is_representative}
        )
        .withColumns({name: when(col("leads"), col(name)) for name in payload_cols})
    )
    subgroup_sizes = salted.groupBy(*subgroup_keys).count()
    group_window = Window.partitionBy("text_sha256", "text").orderBy(id_order, "salt")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subgroup_results = (
        salted.filter("leads")
        .join(subgroup_sizes, subgroup_keys)
        .select(
            *subgroup_keys,
            F.min("doc_id").over(unbounded_window).alias("keep_id"),
            F.sum("count").over(unbounded_window).alias("group_size"),
            (row_number().over(group_window) == 1).alias("kept"),
        )
    )
    return (
        salted.drop("text")
        .join(subgroup_results, subgroup_keys)
        .withColumn("kept", col("kept") & col("leads"))
        .drop("salt", "variant", "leads")
    )
