"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import os
import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    """key row first count fingerprint component_id keep_id kept salt text_sha256 tokens
    domain budget length start ids offset sequence_id score spans serial blob place findings rules
    epoch host path rule verdict id lot size label _slice _salt""".split()
)


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus ö é ba sho vin de ra".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def edge_case_documents():
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, generate_text(1), "en", "src0"),
        (2, None, "en", "src0"),
        (3, "", None, "src1"),
        (4, " \t\n", "de", None),
        (5, generate_text(5, 40_000), "de", "src9"),
        (6, generate_text(6), "fr", "src18"),
        (6, generate_text(6), "fr", "src18"),
        (7, generate_text(7), "fr", "src18"),
        (7, generate_text(8), "es", "elsewhere"),
        (None, generate_text(9), "en", "src0"),
        (None, generate_text(1), "en", "src0"),
        (-(2**63), "😀 中文 é \x00<|endoftext|>", "zh", "src3"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(spark, rows):
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def read_document_texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    return {row.doc_id: row.text or "" for row in rows}


def new_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


shared_tokenizer = cache(new_tokenizer)


def token_ids(text, name="byte_bpe_50k.json"):
    return shared_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", plan))
