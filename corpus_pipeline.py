"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, then removes exact and near duplicates. The remaining documents are
resampled to the target mixture weights, which repeats some of them, and packed. Each stage
consumes the full output of the previous one.

Every stage treats null text as empty, processes text without truncation, and returns an empty
table for empty input. All stages except the last leave rows unmodified, including extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from demandflow.llm import exact_dedup, mixing, queries, simhash, toxicity
from demandflow.storage import RollingMaterializer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in `sf_dir`; keep empty ones."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per epoch that samples it. A null language or source counts as unknown."""
    return mixing.mix_documents(docs, queries.load_encoder(spark), queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position and token ids, including duplicate and null-id rows."""
    return queries.build_packed_layout(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Each output is deleted once the next is written, so at most two exist at a time.
    """
    docs = queries.read_table(spark, sf_dir)
    materializer = RollingMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
