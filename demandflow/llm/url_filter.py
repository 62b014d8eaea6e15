"""URL allow and block rules, with blocks propagated through redirects and canonical links.

URLs that redirect to each other or declare the same canonical page serve the same content. They
form the connected components of a graph, and blocking one member blocks the others transitively,
even through URLs that were never fetched. A URL explicitly allowed by a rule stays allowed.
Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    when,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import ascii_lower, text_or_empty
from demandflow.llm.components import connected_components
from demandflow.llm.urls import extract_url_aliases, host_of, path_of, resource_of
from demandflow.operators.scaling import salted_lookup_join
from demandflow.storage import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def build_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that `classify_pages` expects."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_by` for each page.

    `pages` needs `url` and `html` columns, `rules` needs `verdict`, `host` and `path`, and the
    optional crawl `redirects` need `source` and `target`. Any input may be large. A rule matches
    its host and all subdomains when its path is a prefix of the page's path. The longest match
    takes precedence, with ties resolved to allow. An unmatched page is blocked if a rule blocks any
    of its aliases, and allowed otherwise. `blocked_by` is the first blocked alias in sort order.

    A URL that is null or lacks `://` has an empty host and path, no aliases and no rule. Null HTML
    declares no aliases. A null rule path is treated as empty, and a rule without a host or a valid
    verdict raises `ConfigError`. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty `pages` returns no rows.
    """
    url = col("url")
    parsed = materialize(
        pages.select(
            col(id_col).alias("page_id"),
            *_parse_url_columns(url),
            url,
            extract_url_aliases(url, col("html")).alias("aliases"),
        )
    )
    links = parsed.select(url.alias("source"), explode("aliases").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    link_urls = links.select(explode(array("source", "target")).alias("url"))
    page_urls = parsed.select("page_id", "host", "path", "resource")
    all_urls = (
        page_urls.drop("page_id")
        .union(link_urls.select(*_parse_url_columns(url)))
        .distinct()
    )
    rule_matches = materialize(_match_rules(all_urls, rules))
    components = connected_components(
        links.select(*(resource_of(col(name)).alias(name) for name in links.columns))
    )
    with_rules = salted_lookup_join(
        page_urls, rule_matches, ["host", "path", "resource"]
    )
    with_blocks = salted_lookup_join(
        with_rules, _find_inherited_blocks(components, rule_matches), ["resource"]
    )
    blocked_by = when(isnull("rule"), col("blocked_by"))
    verdict = coalesce("verdict", when(blocked_by.isNull(), ALLOW).otherwise(BLOCK))
    return with_blocks.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def _parse_url_columns(url: Column) -> list[Column]:
    extractors = {"host": host_of, "path": path_of, "resource": resource_of}
    return [extract(url).alias(name) for name, extract in extractors.items()]


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each URL that matches a rule."""
    rules = rules.select(
        "verdict",
        ascii_lower(text_or_empty("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    max_labels, invalid_count = rules.select(
        F.max(_count_host_labels("domain")), count_if(~is_valid.eqNullSafe(True))
    ).first()
    if invalid_count:
        raise ConfigError(
            f"{invalid_count} rules lack a host, or a verdict of {ALLOW} or {BLOCK}"
        )
    domains = transform(
        sequence(lit(1), least(_count_host_labels("host"), lit(max_labels or 1))),
        lambda num_labels: call_function(
            "substring_index", col("host"), lit("."), -num_labels
        ),
    )
    rule_name = concat("domain", "prefix")
    precedence = struct(
        length(rule_name), col("verdict") == ALLOW, rule_name.alias("rule"), "verdict"
    )
    return (
        salted_lookup_join(
            urls.withColumn("domain", explode(domains)), rules, ["domain"]
        )
        .filter(startswith("path", "prefix"))
        .groupBy(*urls.columns)
        .agg(F.max(precedence).alias("winner"))
        .select(*urls.columns, "winner.rule", "winner.verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _find_inherited_blocks(components: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Map each linked `resource` to the smallest resource in its component blocked by a rule."""
    members = components.withColumnRenamed("node", "resource")
    blocked = (
        members.join(rule_matches.filter(col("verdict") == BLOCK), "resource", "semi")
        .groupBy("component")
        .agg(F.min("resource").alias("blocked_by"))
    )
    return salted_lookup_join(members, blocked, ["component"]).drop("component")
