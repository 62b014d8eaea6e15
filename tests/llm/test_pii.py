"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from demandflow.llm import queries
from demandflow.llm.pii import BootstrapConfig, detect_pii, redact_pii
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    uses_python_workers,
    read_document_texts,
)
from tests.support import assert_rows


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(text)[::-1])
    )
    return 13 <= len(digits(text)) <= 19 and luhn % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def assert_seeds_match_reference_rules(spark, data_dir):
    texts = read_document_texts(spark, data_dir)
    rows = queries.build_pii_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = []
        for kind, (pattern, is_valid) in RULES.items():
            matches = [
                m for m in re.finditer(pattern, texts[row.doc_id]) if is_valid(m[0])
            ]
            assert row[f"n_{kind}"] == len(matches)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    return rows


def test_generated_documents_have_only_seed_spans(spark, medium_dir):
    rows = assert_seeds_match_reference_rules(spark, medium_dir)
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in rows
    )


def test_seed_spans_match_reference_on_random_fragments(spark, corpus_of):
    parts = "a@b.c|x_y|@|.|-|+|1| |😀|10.0.0.1|256|0007|4111 1111 1111 1111|+1 (555) 010-0199|\n"
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts.split("|"), k=14)) for _ in range(600)]
    assert_seeds_match_reference_rules(
        spark, corpus_of([*texts, "a@b.c_d@e.f", None, ""])
    )


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
        "1.2.3.4 " * 20_000,
    ]
    spans_df = detect_pii(documents(spark, list(enumerate(texts)))).spans
    assert_rows(
        spans_df.selectExpr("doc_id", "size(spans)"),
        [(0, 0), (1, 0), (2, 1), (3, 20_000)],
    )


@pytest.mark.parametrize("iterations, reaches_pager", [(1, False), (4, True)])
def test_bootstrapping_learns_patterns_from_seeds(spark, iterations, reaches_pager):
    local_numbers = [f"030 5550 10{n}" for n in range(6)]
    lines = [f"Hotline: +49 30 5550 2{n:02d}" for n in range(30)]
    lines += [
        f"{word} {number}" for number in local_numbers for word in ("hotline", "pager")
    ]
    lines += [f"the user{n}@mail.example" for n in range(20)] + ["the end " * 200]
    lines += ["pager 555-0142-77", "the 20170101", "invoice 555-0142-99"]
    texts = [
        f"{generate_text(n, 3)} {line} {generate_text(-n - 1, 3)}"
        for n, line in enumerate(lines)
    ]
    result = detect_pii(
        documents(spark, list(enumerate(texts))), BootstrapConfig(iterations)
    )

    discovered = {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in result.spans.collect()
        for span in spans
        if not span.seed
    }
    assert discovered == {
        ("phone", number) for number in local_numbers + ["555-0142-77"] * reaches_pager
    }
    expected_patterns = [
        (pattern, "phone") for pattern in ["hotline _"] + ["pager _"] * reaches_pager
    ]
    assert_rows(result.patterns.select("pattern", "kind"), expected_patterns)


def test_preserves_edge_case_rows_and_does_not_learn_from_duplicates(spark):
    rows = (
        edge_case_documents()
        + [(8, "reach me@mail.example")] * 9
        + [(9, "reach 5550142770")]
    )
    span_counts = detect_pii(documents(spark, rows)).spans.selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(span_counts, [(row[0], int(row[0] == 8)) for row in rows])


def test_redaction_replaces_only_pii_spans(spark):
    texts = {
        "😀 me@mail.example or +1 (555) 010-0199.": "😀 [email] or [phone].",
        "root@10.0.0.1": "[email]",
        "é 1.2.3.4 " * 20_000: "é [ip] " * 20_000,
    }
    input_df, expected_df = (
        documents(
            spark,
            edge_case_documents()
            + [(doc_id, text) for text in corpus for doc_id in (1, 1, None)],
        )
        for corpus in (texts, texts.values())
    )
    redacted_df = redact_pii(input_df)
    assert redacted_df.dtypes == input_df.dtypes and not uses_python_workers(
        redacted_df
    )
    assert_rows(redacted_df, expected_df)
