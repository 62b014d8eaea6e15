"""Test spans, cumulative sums, connected components and token IDs against reference results."""

import random
import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from demandflow.llm.arrays import configure_arrow_batch_size
from demandflow.llm.components import connected_components
from demandflow.llm.frames import (
    lookup_rows_by_key,
    filter_rows_by_key,
    row_key,
    with_exclusive_cumsum,
)
from demandflow.llm.spans import find_spans, redact
from demandflow.llm.tokens import WordCache
from demandflow.storage import materialize
from tests.llm.corpus import new_tokenizer, reference_connected_components, token_ids
from tests.support import assert_rows, create_df
from tests.test_scale import configured, count_shuffles

TEXT_FRAGMENTS = [*"aZs1'.,!_ \n\t\r×÷éÖßİΣ中😀\u0085  　̸́\x1c", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=24).map("".join), max_size=6
)


def test_span_offsets_use_code_points(spark):
    texts = ["", "ab", "😀ab😀 abab\nb", "x" + "ab é" * 3000]
    df = create_df(spark, "text string", [(text,) for text in texts])
    for text, spans in df.select("text", find_spans(col("text"), "(?:ab)+")).collect():
        expected = [(*match.span(), match[0]) for match in re.finditer("(ab)+", text)]
        assert [span[:3] for span in spans] == expected


def test_redaction_merges_overlapping_spans(spark):
    rng = random.Random(0)
    rows = [(None, []), ("as is", None)]
    expected = [None, "as is"]
    for _ in range(300):
        text = "".join(rng.choices("ab é😀\n", k=20))
        spans = sorted((*sorted(rng.sample(range(21), 2)), kind) for kind in "xyz")
        chars = [
            char * all(not a <= pos < b for a, b, _ in spans)
            for pos, char in enumerate(text)
        ]
        for index, (start, _, kind) in enumerate(spans):
            if all(end <= start for _, end, _ in spans[:index]):
                chars[start] = f"[{kind}]"
        rows.append((text, spans))
        expected.append("".join(chars))
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    redacted = spark.createDataFrame(rows, schema).select(
        redact(col("text"), col("spans"))
    )
    assert [text for (text,) in redacted.collect()] == expected


def test_hot_key_cumsum_is_correct_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) k", "id", "xxhash64(id) h"
    )
    cumsum_df = with_exclusive_cumsum(df, ["k"], col("h"), col("id"), "before")
    hot_key_rows = sorted(
        (row.h, row.id, row.before) for row in cumsum_df.collect() if row.k == 0
    )
    assert [row[2] for row in hot_key_rows] == list(
        accumulate((row[1] for row in hot_key_rows), initial=0)
    )[:-1]


def test_lookup_by_key_shuffles_each_side_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    key = row_key("doc_id", "text")
    with configured(spark, autoBroadcastJoinThreshold=-1):
        assert (
            count_shuffles(
                lookup_rows_by_key(
                    docs, key, materialize(docs.select(key.alias("key")))
                )
            )
            == 2
        )


@pytest.mark.parametrize("threshold, expected_shuffles", [("1m", 0), (-1, 2)])
def test_filter_by_key_shuffles_only_without_broadcast(
    spark, small_dir, threshold, expected_shuffles
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    key = row_key("doc_id", "text")
    keys = docs.select(key.alias("key"))
    with configured(spark, autoBroadcastJoinThreshold=threshold):
        filtered_df = filter_rows_by_key(docs, key, keys, keys.filter("key.id % 9 > 0"))
        assert count_shuffles(filtered_df) == expected_shuffles
    assert_rows(filtered_df, docs.filter("doc_id % 9 > 0"))


@pytest.mark.parametrize("own_size, most_rows", [(None, 32), ("1m", 11)])
def test_arrow_batch_size_uses_small_default_or_session_override(
    spark, own_size, most_rows
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.num_rows]}) for batch in batches)

    with configured(spark, execution_arrow_maxBytesPerBatch=own_size or "64m"):
        if not own_size:
            spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        configure_arrow_batch_size(spark)
        texts = spark.range(0, 100, 1, 1).selectExpr("rpad(id, 100000, 'x') AS text")
        sizes = [
            size for (size,) in texts.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert sum(sizes) == 100 and max(sizes) == most_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(5000, leaf) for leaf in range(1000, 5000)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    valid_edges = [edge for edge in edges if edge[0] != edge[1]]
    ignored_edges = [(70, 70), (None, 71), (None, None), edges[0]]
    actual = connected_components(
        create_df(spark, "source bigint, target bigint", edges + ignored_edges)
    )
    assert_rows(
        actual,
        reference_connected_components(
            {node for edge in valid_edges for node in edge}, valid_edges
        ).items(),
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_matches_full_text_tokenization(name):
    cache = WordCache(new_tokenizer(name), capacity=50)
    assert cache.cuts_words and cache.spells_words

    @settings(deadline=None, derandomize=True, database=None, max_examples=600)
    @given(edge_case_texts)
    def assert_token_ids_match(texts):
        ids, offsets = cache.encode(pa.array(["skipped", *texts]).slice(1))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [token_ids(text, name) for text in texts]

    assert_token_ids_match()


def test_word_cache_falls_back_to_full_text_for_context_dependent_tokenizer():
    tokenizer = new_tokenizer()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    cache = WordCache(tokenizer)
    text = "One, two.\nThree"
    assert not cache.cuts_words
    assert cache.encode(pa.array([text, ""]))[0].tolist() == tokenizer.encode(text).ids
