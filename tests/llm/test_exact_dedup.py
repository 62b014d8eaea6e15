"""Test quotient filters against exact counts and duplicate groups against reference SQL."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandflow.llm import queries, queries_sql
from demandflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_duplicate_fingerprints,
)
from demandflow.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_matches_sql, assert_rows


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.data(), st.sampled_from([1, 3, 9, 48, 60]))
def test_filter_serialization_and_merge_are_lossless(data, bits):
    entries = st.tuples(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 257, 5000])
    )
    partitions = data.draw(
        st.lists(st.lists(entries, min_size=1, max_size=30), min_size=1, max_size=4)
    )
    partitions = [np.repeat(*zip(*partition)) for partition in partitions]
    filters = [
        QuotientFilter.from_bytes(QuotientFilter.of(p, bits).to_bytes())
        for p in partitions
    ]
    expected = sorted(Counter(np.concatenate(partitions).tolist()).items())
    assert list(zip(*QuotientFilter.merge(filters).entries())) == expected


def test_counts_are_summed_across_partitions(spark):
    fingerprints = (
        spark.range(3000)
        .repartition(7)
        .selectExpr("if(id % 3 = 0, 0, id % 2998) fingerprint")
    )
    assert_rows(find_duplicate_fingerprints(fingerprints, 16), [(0, 1001), (1, 2)])


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_duplicate_groups_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = queries.find_exact_duplicates(spark, data_dir)
    assert_matches_sql(groups, queries_sql.EXACT_DUPLICATES, data_dir)


def test_duplicate_groups_handle_fingerprint_collisions_and_skew(spark, corpus_of):
    text_variants = [
        "a b",
        "a  b",
        "a\t\r\n\x0b\x0cb",
        " a b",
        "a b",
        "A b",
        "a b ",
        "a b\n",
    ]
    data_dir = corpus_of(
        text_variants + [f"text {n % 500}" if n % 3 else "hot" for n in range(9000)]
    )
    groups = find_duplicate_groups(
        queries.read_table(spark, data_dir), fingerprint_bits=3
    )
    assert_matches_sql(groups, queries_sql.EXACT_DUPLICATES, data_dir)


def test_deduplication_keeps_one_row_and_ranks_null_ids_last(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    duplicate_indices = (2, 6, 10)
    expected_rows = [
        row for index, row in enumerate(rows) if index not in duplicate_indices
    ]
    assert_rows(drop_exact_duplicates(docs), documents(spark, expected_rows))
    groups = find_duplicate_groups(docs)
    assert groups.count() == len(rows)
    dropped = groups.filter("NOT kept").select("doc_id", "keep_id", "group_size")
    assert_rows(dropped, [(3, 2, 2), (6, 6, 2), (None, 1, 2)])
