"""Parse and resolve URLs, and extract the aliases that a page declares in its HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from demandflow.llm.columns import ascii_lower, bind, text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def host_of(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text after the first `://`, up to `/`, `?` or `#`.
    """
    return ascii_lower(_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the path: the text after the host, up to `?` or `#`."""
    return _part(url, 2)


def resource_of(url: Column) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment.

    Returns null if the URL has no host.
    """
    return when(
        _part(url, 1) != "", concat(host_of(url), _path_or_root(url), _part(url, 3))
    )


def extract_url_aliases(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url_pattern = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), refresh_url_pattern, 1),
        )

    tags = array_remove(
        regexp_extract_all(text_or_empty(html), lit(_HTML_TAGS_PATTERN), 1), ""
    )
    references = F.filter(
        transform(tags, extract_target), lambda reference: reference != ""
    )
    return transform(references, lambda reference: resolve_url(url, reference))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against the `base` URL."""

    def to_absolute(ref: Column) -> Column:
        origin = concat(lit("://"), host_of(base))
        base_dir = regexp_replace(_path_or_root(base), r"(?<=/)[^/]*+\z", "")
        joined = when(ref.startswith("/"), ref).otherwise(concat(base_dir, ref))
        path, suffix = (
            regexp_extract(joined, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
        )
        return (
            when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+://"), ref)
            .when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:|^#"), base)
            .when(ref.startswith("//"), concat(lit(":"), ref))
            .when(ref.startswith("?"), concat(origin, path_of(base), ref))
            .otherwise(concat(origin, _remove_dot_segments(path), suffix))
        )

    return bind(trim(replace(reference, lit("&amp;"), lit("&"))), to_absolute)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def _path_or_root(url: Column) -> Column:
    return when(path_of(url) == "", "/").otherwise(path_of(url))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin(".", "./"), acc)
            .when(
                segment.isin("..", "../"), regexp_replace(acc, r"(?<=/)[^/]*+/\z", "")
            )
            .otherwise(concat(acc, segment))
        )

    return aggregate(split(path, "(?<=/)"), lit(""), apply_segment)
