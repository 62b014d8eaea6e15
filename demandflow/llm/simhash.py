"""Near-duplicate detection using SimHash, a binary trie self-join and connected components.

When fingerprints are split into blocks, two within Hamming distance d differ in at most d blocks.
One trie is built per combination of matching blocks, with those blocks as its prefix, so only
subtrees under a single prefix need to be self-joined. Spark distributes the subtrees and
`hamming_trie` traverses them. The search is exact: no match within the distance is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from demandflow.errors import ConfigError
from demandflow.functions.expressions import named_exprs
from demandflow.llm.arrays import (
    configure_arrow_batch_size,
    sizes_to_offsets,
    iter_row_ranges,
)
from demandflow.llm.columns import text_or_empty
from demandflow.llm.components import connected_components
from demandflow.llm.frames import filter_rows_by_key, row_key
from demandflow.llm.hamming_trie import cluster_keys
from demandflow.operators.scaling import (
    salted_lookup_join,
    spread,
    with_global_row_number,
)
from demandflow.storage import materialize

_FINGERPRINT_BITS = 64
_SHINGLES_PER_STEP = 2**15
_KEYS_PER_WALK = 2**15
_WANTED_SUBTREE = 256
_MAX_TRIES = 128
_SUBTREE_KEY = ["trie", "prefix"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings.

    `subtree_keys` only limits memory use: larger subtrees are joined in sections of that size.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    subtree_keys: int = 10_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.subtree_keys) < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
        ):
            raise ConfigError(
                "shingles and subtrees need a size, and the distance is 0 to 63"
            )


def fingerprint(text: str | Column, settings: SimHash = SimHash()) -> Column:
    """Return the SimHash as a long: the bits set in over half the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count
    once per occurrence. Text shorter than the shingle size forms a single shingle. Null text and
    text without words have a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_compute_simhash(value.as_py(), settings) for value in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's smallest id) for each row.

    Matches are transitive. Texts without words are matched like any others, using their zero
    fingerprint. Duplicate rows are preserved. A row with a null id still connects its neighbours
    but is ignored when choosing the component id. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints, components, representatives = _cluster_documents(
        docs, settings, id_col, text_col
    )
    groups = salted_lookup_join(
        components.drop("keeper"), representatives, ["component"]
    )
    return salted_lookup_join(fingerprints.drop("key"), groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("keeper.key.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per `find_near_duplicate_groups` group."""
    fingerprints, _, representatives = _cluster_documents(
        docs, settings, id_col, text_col
    )
    return filter_rows_by_key(
        docs,
        row_key(id_col, text_col),
        fingerprints,
        representatives.select("keeper.key"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return (`source`, `target`) edges spanning each connected component of distinct fingerprints.

    A subtree emits fewer edges than it has keys, regardless of how many pairs match. Oversized
    subtrees are split into sections, which are self-joined first. This connects most of a dense
    cluster, after which only the section pairs that could still add a connection are joined.
    """
    masks = _build_prefix_masks(fingerprints.count(), settings.max_distance)
    members = fingerprints.select(
        "fingerprint", posexplode(masks).alias("trie", "mask")
    ).select("fingerprint", "trie", expr("fingerprint & mask").alias("prefix"))
    oversized_subtrees = materialize(
        members.groupBy(*_SUBTREE_KEY)
        .count()
        .filter(col("count") > settings.subtree_keys)
    )
    if oversized_subtrees.isEmpty():
        return _self_join(members, settings)
    flagged = salted_lookup_join(members, oversized_subtrees, _SUBTREE_KEY)
    oversized_members = materialize(flagged.filter(isnotnull("count")).drop("count"))
    local_edges = materialize(
        _self_join(flagged.filter(isnull("count")), settings).union(
            _self_join(
                _split_into_sections(oversized_members, settings), settings, "section"
            )
        )
    )
    regrouped = _split_into_sections(
        _with_component(oversized_members, local_edges), settings, "component"
    )
    return local_edges.union(
        _self_join(_expand_section_pairs(regrouped, settings), settings, "low", "high")
    )


def _compute_simhash(text: bytes, settings: SimHash) -> bytes:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(settings.seed)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _cluster_documents(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, each fingerprint's component and each component's representative."""
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("key"),
            fingerprint(text_col, settings).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )
    components = materialize(
        _with_component(distinct, find_spanning_edges(distinct, settings))
    )
    return (
        fingerprints,
        components,
        components.groupBy("component").agg(F.min("keeper").alias("keeper")),
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(
        connected_components(edges), col("fingerprint") == col("node"), "left"
    )
    return joined.select(
        *df.columns, coalesce("component", "fingerprint").alias("component")
    )


def _build_prefix_masks(num_keys: int, max_distance: int) -> Column:
    """Build one prefix bitmask per trie. More keys need longer prefixes, and hence more tries."""
    num_blocks = max_distance + 1
    while (
        num_keys >> (_FINGERPRINT_BITS * (num_blocks - max_distance) // num_blocks)
        > _WANTED_SUBTREE
        and comb(num_blocks + 1, max_distance) <= _MAX_TRIES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_into_sections(
    members: DataFrame, settings: SimHash, *sort_cols: str
) -> DataFrame:
    """Split subtrees into sections of adjacent leaves, sorted by `sort_cols`, then fingerprint."""
    order = [col(name) for name in (*_SUBTREE_KEY, *sort_cols, "fingerprint")]
    numbered = with_global_row_number(members, order, "position")
    return numbered.withColumn("section", expr(f"position DIV {settings.subtree_keys}"))


def _expand_section_pairs(members: DataFrame, settings: SimHash) -> DataFrame:
    """Replicate each key for every section pair (`low`, `high`) in which it must be joined.

    This runs the first step of the trie traversal in Spark. A pair is pruned if the bits that are
    constant within each section already differ in more than `max_distance` positions, or if all
    its keys are already connected.
    """
    aggregations = named_exprs(
        ones="bit_and(fingerprint)",
        zeros="~bit_or(fingerprint)",
        united="if(min(component) = max(component), min(component), NULL)",
    )
    sections = members.groupBy(*_SUBTREE_KEY, "section").agg(*aggregations)
    pairs = (
        sections.join(
            sections.select(*_SUBTREE_KEY, struct("*").alias("other")), _SUBTREE_KEY
        )
        .filter(
            f"bit_count(ones & other.zeros | zeros & other.ones) <= {settings.max_distance}"
        )
        .filter("(united = other.united) IS NOT TRUE")
        .select(*_SUBTREE_KEY, "section", col("other.section").alias("other"))
    )
    return members.join(pairs, [*_SUBTREE_KEY, "section"]).withColumns(
        {"low": least("section", "other"), "high": greatest("section", "other")}
    )


def _self_join(members: DataFrame, settings: SimHash, *subgroup_cols: str) -> DataFrame:
    """Return the spanning edges of each subtree or subgroup. Group sizes must be bounded."""

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["keys"].value_lengths().to_numpy()
            for rows in iter_row_ranges(sizes_to_offsets(sizes), _KEYS_PER_WALK):
                keys = batch["keys"][rows].flatten().to_numpy()
                roots = keys[
                    cluster_keys(
                        keys, sizes_to_offsets(sizes[rows]), settings.max_distance
                    )
                ]
                non_root = keys != roots
                yield pa.record_batch(
                    {"source": keys[non_root], "target": roots[non_root]}
                )

    group_cols = [*_SUBTREE_KEY, *subgroup_cols]
    return (
        spread(members.select(*group_cols, "fingerprint"), group_cols)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("fingerprint")).alias("keys"))
        .filter(size("keys") > 1)
        .select("keys")
        .mapInArrow(iter_edge_batches, "source long, target long")
    )
