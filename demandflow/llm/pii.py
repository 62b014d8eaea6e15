"""Detect PII in text with seed rules and learned context patterns, in pure Spark SQL.

Seed rules match well-formed identifiers. The surrounding words form context patterns, such as
"write to _". Scores propagate through a bipartite graph of patterns and candidate identifiers, as
in Agichtein and Gravano, "Snowball" (2000): a pattern is accepted if most of its instances are
known to be of one kind, and the instances of an accepted pattern are then labeled with that kind.
This detects identifiers in formats that no rule covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import bind, prefix_scan, text_or_empty
from demandflow.llm.frames import row_key
from demandflow.llm.spans import find_spans, redact_rows
from demandflow.operators.scaling import salted_lookup_join
from demandflow.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_CONTEXT_CHARS = 48
# A phrase has at most 48 characters, so this caps the broadcast at about 20 MB.
_MAX_BROADCAST_PHRASES = 100_000

# Candidate identifiers: seven or more digits with optional separators, an obfuscated email address
# ("[at]", "[dot]"), a handle or address with an @, or a code of letters and at least four digits.
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9._%+-])(?:{})".format(
    "|".join(
        [
            r"[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+(?![A-Za-z@])",
            r"[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]++)++",
            r"[\w.%+-]*+@[\w-]{2,}+(?:\.[\w-]++)*+",
            r"[A-Z]{1,4}+-?[0-9]{4,}+(?:-?[A-Z0-9]++)*+(?![a-z])",
        ]
    )
)


class SeedRule(NamedTuple):
    """A regex `pattern` and its validator, `valid`. Matches must pass the `sign` regex prefilter."""

    kind: str | None
    sign: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = split(reverse(_extract_digits(value)), "")
    luhn_sum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
SEED_RULES = (
    SeedRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    SeedRule(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ip
    ),
    SeedRule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card),
    SeedRule("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone),
)
_CANDIDATE_RULE = SeedRule(
    None, r"[0-9@\[(]", _CANDIDATE_PATTERN, lambda value: lit(True)
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a pattern, and the maximum number of bootstrap `iterations`.

    A pattern must occur next to at least `min_support` distinct known identifiers of one kind.
    Their total score divided by (distinct instances + 1) must reach `min_confidence`. At least
    `min_focus` of its phrase's corpus occurrences must be next to an instance, excluding "the _".
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.6
    min_focus: float = 0.2

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ConfigError("bootstrapping takes at least one iteration")


class PiiDetectionResult(NamedTuple):
    """Per-document `spans` and the accepted `patterns` with their kind, support and confidence."""

    spans: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    rules: Sequence[SeedRule] = SEED_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PiiDetectionResult:
    """Detect PII in the full text of each document.

    The `spans` result has `doc_id` and `spans` for each input row. Spans are sorted by their fields:
    `start` and `end` (code points, end exclusive), `kind`, `seed` (whether a seed rule matched) and
    `confidence`. Seed spans of different kinds may overlap; a discovered span never overlaps
    another. Ties between kinds for a discovered span resolve to the alphabetically last kind.

    Null and empty texts have no spans. Duplicate rows are preserved but add no support. Null ids
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    scanned = materialize(
        texts.select(
            monotonically_increasing_id().alias("serial"),
            "doc_id",
            _extract_mentions(col("text"), rules).alias("mentions"),
        )
    )
    mentions = scanned.select("serial", inline("mentions"))
    seeds = materialize(
        mentions.filter(isnotnull("kind"))
        .select("instance", "kind", lit(1.0).alias("confidence"))
        .distinct()
    )
    graph = materialize(
        mentions.select("instance", explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance")
        .agg(F.count("*").alias("mentions"))
    )
    patterns, known_instances = _bootstrap_patterns(graph, seeds, config)
    if not patterns.isEmpty():
        # Removing patterns never raises a score, so only accepted ones need corpus-wide counts.
        specificity = _check_pattern_specificity(
            patterns, graph, texts, config.min_focus
        )
        pruned_graph = (
            salted_lookup_join(graph, specificity, ["pattern"])
            .filter("focused")
            .drop("focused")
        )
        patterns, known_instances = _bootstrap_patterns(
            materialize(pruned_graph), seeds, config
        )
    return PiiDetectionResult(
        _build_document_spans(scanned, mentions, known_instances), patterns
    )


def redact_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    rules: Sequence[SeedRule] = SEED_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder such as "[email]".

    Overlapping spans share one placeholder. Null, empty and PII-free texts and all other columns
    are unchanged. Duplicate rows and rows with null ids are redacted; empty input returns no rows.
    """
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("doc_id"), col(text_col).alias("text"))
    doc_spans = detect_pii(texts, config, rules).spans
    return redact_rows(
        docs, key, doc_spans.withColumnRenamed("doc_id", "key"), text_col
    )


def _extract_mentions(text: Column, rules: Sequence[SeedRule]) -> Column:
    """Return the seed matches and the candidates (null kind) that do not overlap a seed."""
    matches = concat(
        *(_find_rule_matches(text, rule) for rule in (*rules, _CANDIDATE_RULE))
    )

    def drop_overlapping_candidates(mentions: Column) -> Column:
        def get_seed_offsets(field: str) -> Column:
            return transform(mentions, lambda m: when(m["kind"].isNotNull(), m[field]))

        latest_end = prefix_scan(get_seed_offsets("end"), greatest)
        earliest_start = reverse(prefix_scan(reverse(get_seed_offsets("start")), least))
        seed_bounds = zip_with(
            latest_end,
            earliest_start,
            lambda a, b: struct(a.alias("left"), b.alias("right")),
        )

        def should_keep(mention: Column, bound: Column) -> Column:
            overlaps_seed = (mention["start"] < bound["left"]) | (
                mention["end"] > bound["right"]
            )
            return mention["kind"].isNotNull() | ~overlaps_seed.eqNullSafe(True)

        return bind(
            seed_bounds,
            lambda bounds: F.filter(mentions, lambda m, i: should_keep(m, bounds[i])),
        )

    return bind(sort_array(matches), drop_overlapping_candidates)


def _find_rule_matches(text: Column, rule: SeedRule) -> Column:
    spans = find_spans(when(text.rlike(rule.sign), text).otherwise(""), rule.pattern)
    return transform(
        F.filter(spans, lambda span: rule.valid(span["value"])),
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(rule.kind).cast("string").alias("kind"),
            xxhash64(lower(span["value"])).alias("instance"),
            _extract_context_patterns(span["before"], span["after"]).alias("patterns"),
        ),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, previous bigram and next bigram, where present."""

    def build_patterns(context: Column) -> Column:
        left = context[0]
        right = context[1]
        placeholder = lit("_")
        space = lit(" ")
        patterns = array(
            concat(get(left, 0), space, placeholder),
            concat(get(left, 1), space, get(left, 0), space, placeholder),
            concat(placeholder, space, get(right, 0), space, get(right, 1)),
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    context_chars = lit(_CONTEXT_CHARS)
    reversed_left_words = reverse(_words(F.right(before, context_chars)))
    return bind(
        array(reversed_left_words, _words(F.left(after, context_chars))), build_patterns
    )


def _bootstrap_patterns(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and known instances, each with a `kind` and a `confidence`."""
    instance_counts = graph.groupBy("pattern").agg(F.count("*").alias("instances"))
    known_instances, count = seeds, seeds.count()
    for _ in range(config.iterations):
        patterns = materialize(
            salted_lookup_join(graph, known_instances, ["instance"])
            .filter(isnotnull("kind"))
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("total"))
            .filter(col("support") >= config.min_support)
            .join(instance_counts, "pattern")
            .withColumn("confidence", F.round(col("total") / (col("instances") + 1), 9))
            .filter(col("confidence") >= config.min_confidence)
            .select("pattern", "kind", "support", "confidence")
        )
        matched = salted_lookup_join(graph, patterns, ["pattern"]).filter(
            isnotnull("kind")
        )
        known_instances = materialize(
            matched.select(*seeds.columns)
            .union(seeds)
            .groupBy("instance", "kind")
            .agg(F.max("confidence").alias("confidence"))
        )
        count, previous_count = known_instances.count(), count
        if count == previous_count:
            break
    return patterns, known_instances


def _check_pattern_specificity(
    patterns: DataFrame, graph: DataFrame, texts: DataFrame, min_focus: float
) -> DataFrame:
    """Flag patterns whose phrase is next to an instance in at least `min_focus` of occurrences."""
    phrases = patterns.select(
        "pattern", btrim("pattern", lit("_ ")).alias("phrase")
    ).distinct()

    def build_unigrams_and_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, bigrams)

    ngrams = texts.select(
        explode(bind(_words(col("text")), build_unigrams_and_bigrams)).alias("phrase")
    )
    if patterns.count() <= _MAX_BROADCAST_PHRASES:
        ngrams = ngrams.join(broadcast(phrases.select("phrase")), "phrase", "semi")
    return (
        graph.groupBy("pattern")
        .agg(F.sum("mentions").alias("mentions"))
        .join(phrases, "pattern")
        .join(ngrams.groupBy("phrase").count(), "phrase")
        .select(
            "pattern", (col("mentions") >= min_focus * col("count")).alias("focused")
        )
    )


def _build_document_spans(
    scanned: DataFrame, mentions: DataFrame, known_instances: DataFrame
) -> DataFrame:
    best_labels = known_instances.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    candidates = mentions.filter(isnull("kind")).select(
        "serial", "start", "end", "instance"
    )
    span = struct(
        "start", "end", "best.kind", lit(False).alias("seed"), "best.confidence"
    )
    discovered = (
        salted_lookup_join(candidates, best_labels, ["instance"])
        .filter(isnotnull("best"))
        .groupBy("serial")
        .agg(collect_list(span).alias("discovered"))
    )
    seed_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("instance", "patterns")
        .withField("seed", lit(True))
        .withField("confidence", lit(1.0)),
    )
    spans = sort_array(concat(seed_spans, coalesce("discovered", array())))
    return scanned.join(discovered, "serial", "left").select(
        "doc_id", spans.alias("spans")
    )
