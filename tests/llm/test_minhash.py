"""Test MinHash similarity estimates against the exact Jaccard similarity of shingles."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from demandflow.errors import ConfigError
from demandflow.llm.minhash import MinHash, fingerprint_to_hex, fingerprint_documents
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    uses_python_workers,
)
from tests.support import create_df


def jaccard(left, right):
    a, b = (
        {*zip(*(text.split()[offset:] for offset in range(5)))}
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("words, bits", [(8, 4), (40, 4), (1500, 4), (40, 1)])
def test_similarity_is_unbiased_for_sparse_and_full_bins(spark, words, bits):
    minhash = MinHash(bits=bits)
    pairs = [
        [
            f"{generate_text(n, words)} {generate_text(f'{n}{suffix}', words // 4)}"
            for suffix in "ab"
        ]
        for n in range(150)
    ]
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    df = (
        create_df(spark, "a string, b string", pairs)
        .repartition(4)
        .select("a", "b", similarity)
    )
    errors = np.array([estimate - jaccard(a, b) for a, b, estimate in df.collect()])
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.05 if bits == 4 else 0.07)


def test_edge_case_fingerprints_depend_only_on_normalized_words(spark):
    rows = edge_case_documents() + [
        (8, "\n" + generate_text(1).upper().replace(" ", "\t "))
    ]
    docs = documents(spark, rows).repartition(2)
    result = fingerprint_documents(docs)
    assert result.columns == docs.columns and not uses_python_workers(result)
    actual = result.select("text", fingerprint_to_hex("fingerprint")).collect()
    fingerprints = {
        (tuple((text or "").lower().split()), hex_digest) for text, hex_digest in actual
    }
    assert len(actual) == len(rows)
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert {len(hex_digest) for _, hex_digest in fingerprints} == {256}


def test_similarity_ranges_from_zero_to_one(spark):
    minhash = MinHash()
    reference, other = (
        minhash.fingerprint(lit(generate_text(seed))) for seed in (1, 2)
    )
    candidates = (reference, other, lit(None).cast("array<bigint>"))
    similarities = [minhash.likeness(reference, candidate) for candidate in candidates]
    identical_score, unrelated_score, null_score = (
        spark.range(1).select(similarities).first()
    )
    assert (identical_score, null_score) == (1, None) and 0 <= unrelated_score < 0.06


@pytest.mark.parametrize("settings", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ConfigError):
        MinHash(**settings)
