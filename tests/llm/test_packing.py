"""Test that sequence packing includes every token exactly once and needs little padding."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandflow.errors import ConfigError
from demandflow.llm import queries
from demandflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from tests.llm.corpus import (
    checksum,
    documents,
    edge_case_documents,
    read_document_texts,
    token_ids,
    unpack_token_ids,
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 25)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_sizes or pack_sizes[0] + length > 16:
            pack_sizes.insert(0, 0)
        pack_sizes = sorted([pack_sizes[0] + length, *pack_sizes[1:]])
    patterns = shortest_pack_first(histogram, 16)
    assert (
        sorted(sum(p.lengths) for p in patterns for _ in range(p.packs)) == pack_sizes
    )
    assert (
        Counter(length for p in patterns for length in p.lengths * p.packs) == histogram
    )


def test_pattern_count_is_bounded_for_large_piece_counts():
    patterns = shortest_pack_first(
        {length: 10**9 + length**3 for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 3 * 1024


def test_packing_generated_documents_is_lossless_and_efficient(spark, medium_dir):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.build_packed_sequences(spark, medium_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in read_document_texts(spark, medium_dir).items():
        ids, start = [*token_ids(text), 0], 0
        for piece in sorted(by_document[doc_id]):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == checksum(ids[start : start + piece.length])
            start += piece.length
        assert start == len(ids)
    total_tokens = 0
    for sequence_id in range(len(by_sequence)):
        offsets, lengths = zip(*sorted(by_sequence[sequence_id]))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 1024
        )
        total_tokens += sum(lengths)
    assert total_tokens / (1024 * len(by_sequence)) > 0.97


def test_edge_case_documents_round_trip_through_sequences(spark, encoder):
    rows = edge_case_documents()
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), encoder, 100), 100
    )
    sequences = {
        row[0]: row for row in assemble_sequences(packed_df, 100, pad_id=7).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.start,
            *unpack_token_ids(sequences[p.sequence_id].ids)[
                p.offset : p.offset + p.length
            ],
        )
        for p in packed_df.collect()
    )
    encoded = [(row[0], [*token_ids(row[1]), 0]) for row in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    for _, ids, lengths in sequences.values():
        assert unpack_token_ids(ids)[sum(lengths) :] == [7] * (100 - sum(lengths))


def test_packs_equal_length_pieces_together_and_rejects_oversized_pieces(spark):
    pieces = spark.range(3001).selectExpr(
        "id doc_id", "0 start", "3L length", "'old' `offset`"
    )
    positions = pack_pieces(pieces, 10).select("sequence_id", "offset").collect()
    assert sorted(positions) == [(index // 3, index % 3 * 3) for index in range(3001)]
    with pytest.raises(ConfigError):
        pack_pieces(pieces, 2)
