"""Toxicity scoring with a recurrent network trained on a bounded sample of labelled texts."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from demandflow.llm.arrays import configure_arrow_batch_size, iter_text_chunks
from demandflow.llm.columns import text_or_empty
from demandflow.llm.toxicity_model import NetworkConfig, ToxicityModel
from demandflow.storage import materialize

THRESHOLD = 0.7


@dataclass(frozen=True)
class SampleConfig:
    """Per-label limits on the training sample's text count and bytes. Texts are never truncated."""

    texts_per_label: int = 2000
    bytes_per_label: int = 8 * 2**20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    sample_config: SampleConfig = SampleConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels`, using only their text as input.

    Sampling is by text hash, so it is independent of partitioning. Identical texts are deduplicated
    and take the majority label, or 1 on a tie. Null ids and other labels are excluded, and null
    text is treated as empty. If either class is missing, every text with words scores 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_col)
    texts = docs.select(
        col(id_col).alias("id"),
        text.alias("text"),
        xxhash64(lit(network.seed), text).alias("lot"),
        octet_length(text).alias("size"),
    )
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labelled = materialize(
        texts.drop("text")
        .join(doc_labels.filter(col("label").isin(0, 1)).distinct(), "id")
        .groupBy("lot", "size")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
    )
    sampled = pa.concat_tables(
        _sample_training_texts(labelled, label, sample_config) for label in (0, 1)
    )
    examples = (
        texts.join(
            broadcast(docs.sparkSession.createDataFrame(sampled)), ["lot", "size"]
        )
        .select("lot", "text", "label")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    positive_rate = labelled.select(avg("label")).first()[0]
    return ToxicityModel.fit(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        network,
        positive_rate,
    )


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Return the maximum score, from 0 to 1, over all overlapping windows of a text of any length.

    Null text and text without words score 0. Each text is scored independently, so duplicate rows
    get the same score and no shuffle is needed.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(model.score(chunk)) for chunk in iter_text_chunks(texts)]
        )

    return score(text_or_empty(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Empty input returns no rows."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(toxicity_score(text_col, model) < threshold)


def _sample_training_texts(
    labelled: DataFrame, label: int, sample_config: SampleConfig
) -> pa.Table:
    candidates_df = (
        labelled.filter(col("label") == label)
        .orderBy("lot")
        .limit(sample_config.texts_per_label)
    )
    candidates = candidates_df.toArrow()
    remaining_bytes = sample_config.bytes_per_label
    is_selected = []
    for size in candidates["size"].to_pylist():
        is_selected.append(size <= remaining_bytes)
        remaining_bytes -= size * is_selected[-1]
    return candidates.filter(pa.array(is_selected, pa.bool_()))
