"""Tests for URL rules, aliases and block propagation. All URLs are synthetic."""

from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from demandflow.errors import ConfigError
from demandflow.llm import queries, queries_sql
from demandflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_pages,
    build_rule_table,
)
from demandflow.llm.urls import resolve_url, resource_of
from tests.llm.conftest import write_corpus
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df


def canonical(href):
    return f'<head><LINK href="{href}" rel=canonical></head>'


def test_verdicts_match_sql_on_generated_pages(spark, medium_dir):
    verdicts = queries.compute_url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS_BY_RULE, medium_dir)


def test_verdicts_match_sql_on_edge_case_urls(spark, tmp_path):
    prefixes = ["http://", "://", "", "x?y=ftp://"]
    hosts = [
        "",
        *"org A.Example.ORG notexample.org example.org:80 É.com xcom .org".split(),
    ]
    suffixes = [
        "",
        "/de/\n",
        *"/ /es/ /ES/ /es /en/12?x#y ?/de/ #/de/ /fr/://a.org/".split(),
    ]
    urls = [
        None,
        "http://" + "a." * 50_000 + "org/",
        *map("".join, product(prefixes, hosts, suffixes)),
    ]
    data_dir = write_corpus(tmp_path, pages=list(enumerate(urls)))
    verdicts = queries.compute_url_verdicts(spark, data_dir)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS_BY_RULE, data_dir)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = (
        "<meta http-equiv='Refresh' content=\"0; URL='//bad.test/x?a=1&amp;b=2#top'\">"
    )
    ignored_links = f"<!-- {canonical('http://bad.test/')} --><script>{canonical('//bad.test/')}</script>"
    blocked_url = "bad.test/x?a=1&b=2"
    cases = [
        ((1, "http://a.test/1", meta_refresh), (None, BLOCK, blocked_url)),
        ((2, "https://a.test/dir/2", canonical("../1")), (None, BLOCK, blocked_url)),
        (
            (3, "http://good.test/", canonical("http://A.test/dir/2")),
            ("good.test/", ALLOW, None),
        ),
        ((4, "http://short.test/4", None), (None, BLOCK, blocked_url)),
        ((4, "http://short.test/4", None), (None, BLOCK, blocked_url)),
        ((5, "http://a.test/5", ignored_links + "<" * 100_000), (None, ALLOW, None)),
        ((6, "http://a.test/6", canonical("/5")), (None, ALLOW, None)),
        (
            (7, "http://www.bad.test/7", canonical("http://copy.test")),
            ("bad.test", BLOCK, None),
        ),
        ((8, "http://copy.test/", ""), (None, BLOCK, "www.bad.test/7")),
        ((None, None, canonical("http://bad.test/")), (None, ALLOW, None)),
    ]
    redirects = [
        ("http://short.test/4", "http://unfetched.test/"),
        ("://unfetched.test", "://a.test/1"),
    ]
    rules = [
        (BLOCK, "Bad.test", None),
        (BLOCK, "good.test", "/"),
        (ALLOW, "good.test", "/"),
    ]
    verdicts = classify_pages(
        with_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, [page for page, _ in cases])
        ),
        build_rule_table(spark, [UrlRule(*rule) for rule in rules * 2]),
        create_df(
            spark,
            "source string, target string",
            [*redirects, (None, "http://bad.test/")],
        ),
    )
    assert_rows(
        verdicts.drop("host", "path"), [(page[0], *verdict) for page, verdict in cases]
    )


def test_relative_url_resolution_matches_urljoin(spark):
    bases = ["http://h.test/a/b/c?q", "http://h.test", "http://h.test/a/"]
    references = "x ./x?y ../x ../../../x /x/../y ?z #f //o.test/p . ..".split()
    rows = [(*pair, urljoin(*pair)) for pair in product(bases, references)]
    resolved = resource_of(resolve_url(col("base"), col("reference")))
    urls_df = create_df(spark, "base string, reference string, joined string", rows)
    assert (
        urls_df.filter(~resolved.eqNullSafe(resource_of(col("joined")))).collect() == []
    )


def test_empty_rules_allow_all_and_invalid_rules_raise(spark):
    pages = create_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")])
    assert classify_pages(pages, build_rule_table(spark, [])).first().verdict == ALLOW
    with pytest.raises(ConfigError):
        classify_pages(
            pages, build_rule_table(spark, [UrlRule("maybe", "a.test", "/")])
        )
