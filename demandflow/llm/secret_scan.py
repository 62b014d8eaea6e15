"""Incremental secret scanning of all file versions in Spark SQL, once per unique content and rule.

File contents, called blobs, are addressed by their SHA-256. A ledger records which rule versions
have been run on each blob, along with their findings. A scan runs only the (blob, rule) pairs
missing from the ledger, so its cost scales with new content and added or changed rules.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import bind, text_or_empty
from demandflow.llm.spans import find_spans, redact_rows
from demandflow.operators.scaling import salted_lookup_join
from demandflow.storage import glob_paths, materialize

_LEDGER_COLUMN_TYPES = {
    "blob": "string",
    "rules": "array<string>",
    "findings": "array<struct<start: int, end: int, kind: string, rule: string>>",
}


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports matches of the Java regex `pattern` that also contain an `accept` match.

    `needles` is an optional substring prefilter: matches must contain one; other texts are skipped.
    """

    kind: str
    pattern: str
    accept: str = ""
    needles: tuple[str, ...] = ("",)

    @property
    def version(self) -> str:
        """A version hashed from the rule's fields, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        accept=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
        needles=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", needles=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Adds PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
        needles=("-----BEGIN",),
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needles=(".eyJ",)
    ),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]++:[^\s:/@]{3,}+(?=@)", needles=("://",)
    ),
)


class BlobLedger:
    """A Parquet table of scanned blobs. It stores match offsets, never the secrets themselves.

    The table is append-only and each row is independently valid, so interrupted or concurrent
    scans cause at most some repeated work.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the `rules` that ran and their `findings`."""
        if not glob_paths(self._spark, f"{self._folder}/*.parquet"):
            columns = (
                lit(None).cast(dtype).alias(name)
                for name, dtype in _LEDGER_COLUMN_TYPES.items()
            )
            return self._spark.range(0).select(*columns)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _LEDGER_COLUMN_TYPES.items()
        )
        return self._spark.read.schema(schema).parquet(self._folder)

    def scan(
        self,
        versions: DataFrame,
        key_cols: Sequence[str] = ("path", "version"),
        text_col: str = "text",
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Update the ledger and return the key columns, `blob` and `findings` for each input row.

        Findings are sorted by their fields: `start` and `end` (code points, end exclusive), `kind`
        and `rule`. Each rule's matches are leftmost and non-overlapping; only the requested rules
        are reported. Null text is treated as empty and has no findings. Duplicate rows and rows
        with null keys are preserved, other columns are ignored, and empty input returns no rows.
        """
        if not rules:
            raise ConfigError("a scan needs at least one rule")
        contents = versions.select(
            struct(*key_cols).alias("place"),
            sha2(text_or_empty(text_col), 256).alias("blob"),
            text_or_empty(text_col).alias("content"),
        )
        blob_refs = materialize(contents.drop("content"))
        rule_versions = lit([rule.version for rule in rules])
        pending = materialize(
            blob_refs.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(_merge_arrays_by_blob(self.entries(), "rules"), "blob", "left")
            .withColumn(
                "rules", array_except(rule_versions, coalesce("rules", array()))
            )
            .filter(size("rules") > 0)
        )
        if not pending.isEmpty():
            findings = concat(*(_find_rule_matches(rule) for rule in rules))
            (
                contents.join(pending, ["blob", "place"])
                .select("blob", "rules", findings.alias("findings"))
                .distinct()
                .write.mode("append")
                .parquet(self._folder)
            )
        active_findings = F.filter(
            "findings", lambda finding: array_contains(rule_versions, finding["rule"])
        )
        hits = (
            self.entries()
            .withColumn("findings", active_findings)
            .filter(size("findings") > 0)
        )
        salted_refs = blob_refs.withColumn("spread", xxhash64("place"))
        return salted_lookup_join(
            salted_refs, _merge_arrays_by_blob(hits, "findings"), ["blob"]
        ).select("place.*", "blob", coalesce("findings", array()).alias("findings"))

    def redact(
        self,
        versions: DataFrame,
        key_cols: Sequence[str] = ("path", "version"),
        text_col: str = "text",
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Replace each secret found by `scan` with a placeholder such as "[access]".

        Overlapping findings share one placeholder. Null, empty and secret-free texts and all other
        columns are unchanged. Duplicate rows and rows with null keys are redacted; empty input
        returns no rows.
        """
        key = struct(
            struct(*key_cols).alias("place"), xxhash64(text_col).alias("content")
        )
        texts = versions.select(key.alias("key"), col(text_col).alias("text"))
        scan_results = self.scan(texts, ["key"], rules=rules)
        return redact_rows(
            versions, key, scan_results.withColumnRenamed("findings", "spans"), text_col
        )


def _merge_arrays_by_blob(entries: DataFrame, array_col: str) -> DataFrame:
    """Merge, sort and deduplicate an array column per blob. Each blob has only a few entries."""

    def deduplicate_sorted(items: Column) -> Column:
        # Avoid `array_distinct`, which takes quadratic time on structs.
        return F.filter(items, lambda item, i: ~item.eqNullSafe(get(items, i - 1)))

    merged = sort_array(flatten(collect_list(array_col)))
    return entries.groupBy("blob").agg(
        bind(merged, deduplicate_sorted).alias(array_col)
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in `content` if it is one of the blob's pending `rules`."""
    content = col("content")
    should_scan = array_contains("rules", rule.version) & reduce(
        or_, map(content.contains, rule.needles)
    )
    spans = find_spans(when(should_scan, content).otherwise(""), rule.pattern)
    return transform(
        F.filter(spans, lambda span: span["value"].rlike(rule.accept)),
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(rule.kind).alias("kind"),
            lit(rule.version).alias("rule"),
        ),
    )
