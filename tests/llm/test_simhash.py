"""Tests for SimHash clustering against a brute-force pairwise reference."""

import re

import numpy as np
import pytest
import xxhash

from demandflow.llm import queries
from demandflow.llm.hamming_trie import cluster_keys
from demandflow.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    reference_connected_components,
    read_document_texts,
)
from tests.support import assert_rows, create_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(keys, max_distance):
    """Return the smallest index in each key's connected component."""
    keys = keys.view(np.uint64)
    edges = np.argwhere(np.triu(np.bitwise_count(keys[:, None] ^ keys) <= max_distance))
    return list(
        reference_connected_components(range(len(keys)), edges.tolist()).values()
    )


def clustered_keys(seed, count, num_clusters, max_bit_flips=5):
    rng = np.random.default_rng(seed)
    keys = rng.choice(rng.integers(-(2**63), 2**63, num_clusters), count)
    for _ in range(max_bit_flips):
        keys ^= rng.integers(0, 2, count) << rng.integers(0, 64, count)
    return np.unique(keys)


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_clustering_matches_brute_force(budget):
    groups = [
        clustered_keys(0, 700, 2, 8),
        clustered_keys(1, 1, 1),
        clustered_keys(2, 900, 300),
    ]
    bounds = np.cumsum([0, *map(len, groups)])
    expected = [
        offset + i
        for keys, offset in zip(groups, bounds)
        for i in reference_components(keys, budget)
    ]
    assert cluster_keys(np.concatenate(groups), bounds, budget).tolist() == expected


@pytest.mark.parametrize(
    "subtree_keys, wanted", [(10_000, 256), (16, 256), (10_000, -1)]
)
def test_subtree_partitioning_preserves_connectivity(
    spark, monkeypatch, subtree_keys, wanted
):
    monkeypatch.setattr("demandflow.llm.simhash._WANTED_SUBTREE", wanted)
    keys = np.union1d(clustered_keys(3, 300, 1, 9), clustered_keys(4, 400, 150))
    fingerprints = create_df(
        spark, "fingerprint bigint", [(key,) for key in keys.tolist()]
    )
    edges = find_spanning_edges(
        fingerprints, SimHash(subtree_keys=subtree_keys)
    ).collect()
    components = reference_connected_components(keys.tolist(), edges)
    assert list(components.values()) == keys[reference_components(keys, 4)].tolist()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_document_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, texts = zip(*sorted(read_document_texts(spark, data_dir).items()))
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_components(np.array(fingerprints, np.uint64), 4)
    expected = [
        (doc_id, f"{bits:016x}", ids[group])
        for doc_id, bits, group in zip(ids, fingerprints, groups)
    ]
    assert_rows(queries.find_near_duplicates(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows + [(50, generate_text(5, 40_000) + " one more")])
    expected_rows = [row for i, row in enumerate(rows) if i not in (2, 3, 6, 10)]
    assert_rows(drop_near_duplicates(docs), documents(spark, expected_rows))
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    components = [1, 2, 2, 2, 5, 6, 6, 7, 7, None, 1, -(2**63)]
    assert_rows(groups, [*zip((row[0] for row in rows), components), (50, 5)])
