"""Sample a corpus to match target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down in proportion to the weights. If a node has too few tokens
for its share, the shortfall is redistributed to its siblings; only what they cannot cover together
goes to the parent's siblings. Each leaf then samples its documents epoch by epoch, in a seeded
order, until its budget is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import text_or_empty
from demandflow.llm.frames import lookup_rows_by_key, row_key, with_exclusive_cumsum
from demandflow.llm.tokens import TokenEncoder
from demandflow.operators.scaling import salted_lookup_join
from demandflow.storage import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

_MAX_BROADCAST_BYTES = 32 * 2**20
# Estimated size of a broadcast cutoff row, excluding its domain, language and source strings.
_BYTES_PER_CUTOFF = 128


@dataclass(frozen=True)
class MixtureConfig:
    """Target data mixture. Weights are relative among siblings, and zero excludes a branch.

    `domains` maps each source to its domain. Names without a weight use `default_weight`. The
    budget is `tokens`, or `corpus_share` times the corpus token count if `tokens` is None. No
    document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.default_weight, self.tokens or 0, self.corpus_share]
        values += [weight for level in self.weights for weight in level.values()]
        if self.max_epochs < 1 or not all(
            0 <= value < float("inf") for value in values
        ):
            raise ConfigError(
                "weights and budget must be finite and not negative, epochs positive"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def allocate_leaf_budgets(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Allocate a token `budget` to each leaf, given its `domain`, `lang`, `source` and `supply`.

    Zero-weight branches are excluded. If the budget exceeds the capacity of the whole tree, every
    remaining leaf is allocated `max_epochs` full epochs.
    """
    weights = [
        _lookup_or_default(col(level), level_weights, float(mixture.default_weight))
        for level, level_weights in zip(LEVELS, mixture.weights)
    ]
    eligible_leaves = leaves.filter(least(*weights) > 0)
    total_budget = lit(mixture.tokens)
    if mixture.tokens is None:
        total_budget = leaves.select(F.sum("supply") * mixture.corpus_share).scalar()
    budgets = None
    for depth, weight in enumerate(weights):
        parent_cols = list(LEVELS[:depth])
        node_cols = LEVELS[: depth + 1]
        nodes = eligible_leaves.groupBy(*node_cols).agg(F.sum("supply").alias("supply"))
        if parent_cols:
            nodes = nodes.join(budgets.drop("supply"), parent_cols)
        else:
            nodes = nodes.withColumn("budget", total_budget)
        child_budget = _allocate_child_budget(
            parent_cols, weight, col("supply") * mixture.max_epochs, LEVELS[depth]
        )
        budgets = nodes.withColumn("budget", child_budget)
    return budgets.withColumn("budget", F.round("budget").cast("long"))


def sample_mixture(
    docs: DataFrame, encoder: TokenEncoder, mixture: MixtureConfig
) -> DataFrame:
    """Return one row for each time a document is sampled.

    Requires `doc_id`, `text`, `lang` and `source`; other columns are ignored. Returns `doc_id`, the
    leaf columns, a zero-based `epoch`, `draw_order` (the sort key within an epoch), `tokens` and
    the leaf's `budget`. Documents are never truncated, and the last one is included if at least
    half of it fits, so each leaf is within half a document of its budget.

    Null languages, null sources and the domains of unmapped sources default to "unknown". Null or
    empty text counts as one token, the end-of-text token. Duplicate rows are separate documents,
    null ids are preserved, and empty input returns no rows. Sampling is independent of partitioning.
    """
    sample_count = col("epochs") + col("in_prefix").cast("long")
    return (
        _plan_partial_epoch(docs, encoder, mixture)
        .filter(sample_count > 0)
        .withColumn("epoch", explode(sequence(lit(0), sample_count - 1)))
        .withColumn("draw_order", _epoch_sort_key("epoch", mixture))
        .select(
            col("key.id").alias("doc_id"),
            *LEVELS,
            "epoch",
            "draw_order",
            "tokens",
            "budget"
        )
    )


def mix_documents(
    docs: DataFrame, encoder: TokenEncoder, mixture: MixtureConfig
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `sample_mixture` samples it.

    Each leaf samples its full epochs plus the next epoch up to a cutoff. Each row can derive its
    sample count from those two values, so the text is not shuffled as long as they are broadcast.
    """
    epoch_plan = _plan_partial_epoch(docs, encoder, mixture)
    cutoffs = materialize(
        epoch_plan.groupBy(*LEVELS, "epochs").agg(
            F.max(when(col("in_prefix"), col("place"))).alias("last_drawn"),
            F.min(when(~col("in_prefix"), col("place"))).alias("cut"),
        )
    )
    keyed_rows = docs.select(
        struct("*").alias("row"), _document_key().alias("key"), *_leaf_columns(mixture)
    )
    with_cutoffs = _join_cutoffs(keyed_rows, cutoffs).withColumn(
        "place", _epoch_sort_key("epochs", mixture)
    )
    repeats = expr("array_repeat(0, int(epochs) + int(cut IS NULL OR place < cut))")
    sampled = with_cutoffs.select("row", explode(repeats)).select("row.*")
    # Duplicate rows share a sort key, so a cutoff can fall between tied rows.
    tied_cutoffs = cutoffs.filter("cut = last_drawn").drop("epochs")
    if tied_cutoffs.isEmpty():
        return sampled
    tied_samples = _join_cutoffs(epoch_plan, tied_cutoffs).filter(
        "in_prefix AND place = cut"
    )
    return sampled.union(
        lookup_rows_by_key(
            with_cutoffs.filter("place = cut").select("row.*"),
            _document_key(),
            tied_samples,
        )
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _leaf_columns(mixture: MixtureConfig) -> list[Column]:
    source = coalesce("source", lit(UNKNOWN))
    columns = (
        _lookup_or_default(source, mixture.domains, UNKNOWN),
        coalesce("lang", lit(UNKNOWN)),
        source,
    )
    return [column.alias(level) for column, level in zip(columns, LEVELS)]


def _epoch_sort_key(epoch_col: str, mixture: MixtureConfig) -> Column:
    return xxhash64(lit(mixture.seed), epoch_col, "key")


def _plan_partial_epoch(
    docs: DataFrame, encoder: TokenEncoder, mixture: MixtureConfig
) -> DataFrame:
    """Return each document's number of full `epochs` and its sort key (`place`) in the next one.

    Leaves without a budget are excluded. Full epochs include every document, so only the final,
    partial epoch needs a cumulative sum. `in_prefix` marks the documents it includes.
    """
    tokens = encoder.count(text_or_empty("text")).alias("tokens")
    token_counts = materialize(
        docs.select(_document_key().alias("key"), *_leaf_columns(mixture), tokens)
    )
    leaves = materialize(
        token_counts.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply"))
    )
    budgets = materialize(allocate_leaf_budgets(leaves, mixture))
    eligible_docs = (
        salted_lookup_join(token_counts, budgets, LEVELS)
        .filter("budget > 0")
        .withColumn("epochs", expr("budget DIV supply"))
        .withColumn("place", _epoch_sort_key("epochs", mixture))
    )
    with_cumsum = with_exclusive_cumsum(
        eligible_docs, LEVELS, col("place"), col("tokens"), "before"
    )
    return with_cumsum.withColumn(
        "in_prefix", expr("2 * before + tokens <= 2 * (budget % supply)")
    )


def _join_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Inner join `cutoffs` by leaf, broadcasting it if small enough and salting otherwise."""
    estimated_bytes = cutoffs.select(
        F.sum(octet_length(concat(*LEVELS)) + _BYTES_PER_CUTOFF)
    ).first()[0]
    if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES:
        return df.join(broadcast(cutoffs), list(LEVELS))
    with_key_hash = df.withColumn("spread", xxhash64("key"))
    return salted_lookup_join(
        with_key_hash, cutoffs.withColumn("found", lit(True)), LEVELS
    ).filter("found")


def _allocate_child_budget(
    parent_cols: list[str], weight: Column, capacity: Column, level_col: str
) -> Column:
    """Return a node's share of its parent's `budget`: a common rate times weight, capped at capacity.

    This is weighted water-filling: siblings saturate in order of capacity / weight. Assuming that
    all preceding siblings are saturated gives a lower bound on the rate, which is exact for the
    first unsaturated sibling.
    """
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        capacity / weight, level_col
    )
    saturated_capacity = (
        F.sum(capacity).over(sibling_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy((capacity / weight).desc(), desc(level_col))
    )
    rate = F.max((col("budget") - saturated_capacity) / remaining_weight).over(
        Window.partitionBy(*parent_cols)
    )
    return least(capacity, rate * weight)


def _lookup_or_default(
    lookup_key: Column, mapping: Mapping[str, object], default: str | float
) -> Column:
    entries = [
        lit(item)
        for key, value in mapping.items()
        for item in (key, type(default)(value))
    ]
    if not entries:
        return lit(default)
    return coalesce(try_element_at(create_map(*entries), lookup_key), lit(default))
