"""Run each operator with its production settings on a directory of corpus tables.

The directory holds `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `pages`
(page_id, url, html) as Parquet. Tokenizer files are read from TOKENIZER_DIR. Results contain
digests instead of large outputs, so that runs are cheap to compare.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from demandflow.errors import ConfigError
from demandflow.llm import (
    exact_dedup,
    mixing,
    packing,
    pii,
    records,
    secret_scan,
    simhash,
    toxicity,
)
from demandflow.llm.spans import format_spans
from demandflow.llm.tokens import ID_TYPE, TokenEncoder
from demandflow.llm.toxicity_model import ToxicityModel
from demandflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_pages,
    build_rule_table,
)
from demandflow.storage import create_scratch_folder

SEQUENCE_TOKENS = 1024
SIMHASH = simhash.SimHash(shingle_words=4, max_distance=4, seed=42)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_SOURCE_NUMBERS = {
    "web": range(8),
    "news": range(8, 13),
    "books": range(13, 18),
    "science": range(18, 20),
}
MIXTURE = mixing.MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    domain_weights={"web": 40, "news": 20, "books": 25, "science": 15},
    language_weights={"en": 50, "de": 18, "fr": 17, "es": 15},
    corpus_share=0.7,
    max_epochs=2,
    seed=42,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_encoder(
    spark: SparkSession,
    name: str = "byte_bpe_50k.json",
    end_id: int = 0,
    folder: str | None = None,
) -> TokenEncoder:
    """Load a token encoder, defaulting to the tokenizer used for training sequences."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return TokenEncoder(spark, os.path.join(folder, name), end_id)


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the seed rule matches."""
    kinds = [rule.kind for rule in pii.SEED_RULES]
    doc_spans = pii.detect_pii(read_table(spark, data_dir)).spans
    spans = _sort_spans(
        col("spans"), lambda span: [_span_kind_rank(span, kinds), span["start"]]
    )
    return _build_span_report(
        doc_spans.withColumn("spans", spans), kinds, lambda span: span["seed"]
    )


def sample_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents into the production mixture, returning one row per draw."""
    return mixing.sample_mixture(
        read_table(spark, data_dir), load_encoder(spark), MIXTURE
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir), labels)


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    score = toxicity.toxicity_score("text", train_toxicity_model(spark, data_dir))
    return (
        read_table(spark, data_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir))


def build_secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    ledger = secret_scan.BlobLedger(spark, f"{create_scratch_folder(spark)}/ledger")
    scan_results = ledger.scan(read_table(spark, data_dir), ["doc_id"])
    kinds = [rule.kind for rule in secret_scan.DEFAULT_RULES]
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    spans = _sort_spans(
        col("findings"), lambda span: [span["start"], _span_kind_rank(span, kinds)]
    )
    doc_spans = scan_results.withColumn("spans", spans)
    return _build_span_report(
        doc_spans, base_kinds, lambda span: span["kind"].isin(base_kinds)
    )


def build_packed_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum.

    `with_ids` adds the chunk's token `ids`, which `packing.assemble_sequences` needs as input.
    """
    chunks = packing.tokenize_and_split(
        docs, load_encoder(docs.sparkSession), SEQUENCE_TOKENS
    )
    extra_cols = ["ids"] if with_ids else []
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *extra_cols,
    )
    packed = packing.pack_pieces(checksummed, SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, *extra_cols)


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packed_layout` on all documents."""
    return build_packed_layout(read_table(spark, data_dir))


def round_trip_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    folder = f"{create_scratch_folder(spark)}/records"
    encoder = load_encoder(spark, "word_bpe_49k.json", end_id=2)
    records.write_records(read_table(spark, data_dir), encoder, folder)
    return records.read_records(spark, folder).select(
        "doc_id",
        "start",
        expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the reason."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir), SIMHASH)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _span_kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    return array_position(lit(kinds), span["kind"])


def _sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = transform(spans, lambda span: struct(*key(span), span.alias("span")))
    return sort_array(keyed_spans)["span"]


def _build_span_report(
    doc_spans: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    base_spans = F.filter("spans", is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return doc_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
