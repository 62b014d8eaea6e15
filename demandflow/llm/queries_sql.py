"""DuckDB reference implementations of the `queries` expressible in SQL, used by the tests."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = min(doc_id) OVER equal AS kept, sha256(normalized) AS text_sha256
    FROM (
        SELECT doc_id,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
        FROM documents)
    WINDOW equal AS (PARTITION BY normalized)"""

# Only valid for pages that declare no aliases, where the rules alone determine the verdict.
URL_VERDICTS_BY_RULE = """
    WITH rules(verdict, domain, prefix) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
            ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
        NULL::VARCHAR AS blocked_by
    FROM parts
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""
