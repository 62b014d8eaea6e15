"""DuckDB reference queries for the jobs in `features`."""

from demandflow.queries.shared_sql import (
    HISTORY_AND_UPDATES,
    UPDATES,
    daily_features_sql,
    is_integer,
    is_number,
)


def _is_valid_date(expr: str) -> str:
    return f"""coalesce(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND TRY_CAST({expr} AS DATE) >= DATE '0001-01-01', false)"""


def _values_if_ok(date: str, store: str, item: str, sales: str) -> str:
    return f"""
        CASE WHEN status = 'ok' THEN TRY_CAST({date} AS DATE) END AS date,
        CASE WHEN status = 'ok' THEN TRY_CAST({store} AS BIGINT) END AS store,
        CASE WHEN status = 'ok' THEN TRY_CAST({item} AS BIGINT) END AS item,
        CASE WHEN status = 'ok' THEN TRY_CAST({sales} AS DOUBLE) END AS sales"""


DAILY_FEATURES = f"SELECT * FROM {daily_features_sql('demand_history')}"

FEATURE_PREVIEW = f"{DAILY_FEATURES} ORDER BY ds, store, item LIMIT 10"

MERGED_FEATURES = f"""
    SELECT ds, store, item, y, ts_id FROM (
        SELECT *, 1 AS batch FROM {daily_features_sql("demand_history")}
        UNION ALL SELECT *, 2 FROM {daily_features_sql(UPDATES)})
    QUALIFY batch = max(batch) OVER (PARTITION BY ds, store, item)"""

REFRESHED_FEATURES = f"SELECT * FROM {daily_features_sql(HISTORY_AND_UPDATES)}"

ITEM_FEATURES = """
    SELECT date AS ds, item, avg(sales) AS y, item::VARCHAR AS ts_id
    FROM demand_history WHERE date IS NOT NULL AND item IS NOT NULL GROUP BY date, item"""

KEY_VIOLATIONS = """
    SELECT date AS ds, store, item,
        CASE WHEN date IS NULL OR store IS NULL OR item IS NULL THEN 'null_key'
            ELSE 'repeated_key' END AS problem,
        count(*) AS row_count, count(DISTINCT sales) AS distinct_values
    FROM demand_updates GROUP BY date, store, item HAVING problem = 'null_key' OR row_count > 1"""

EXPORT_VERDICTS = f"""
    WITH split AS (
        SELECT DISTINCT file_name, line_no, list_transform(string_split(line_text, ','),
            lambda part: regexp_replace(trim(part, ' ' || chr(13)), '(?s)^"(.*)"$', '\\1')) AS f
        FROM export_lines WHERE line_no <> 1 AND trim(line_text, ' ' || chr(13)) <> ''
    )
    SELECT file_name, line_no,
        CASE WHEN len(f) <> 4 THEN 'bad_fields'
            WHEN NOT {_is_valid_date("f[1]")} THEN 'bad_date'
            WHEN NOT regexp_full_match(f[2] || ',' || f[3], '[0-9]{{1,18}},[0-9]{{1,18}}')
                THEN 'bad_id'
            WHEN NOT regexp_full_match(f[4], '(-?[0-9]+([.][0-9]+)?)?') THEN 'bad_sales'
            ELSE 'ok' END AS status,
        {_values_if_ok("f[1]", "f[2]", "f[3]", "f[4]")}
    FROM split"""

MESSAGE_VERDICTS = f"""
    SELECT message_id,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT {_is_valid_date("(doc ->> '$.date')")} THEN 'bad_date'
            WHEN NOT ({is_integer("doc", "$.store")} AND {is_integer("doc", "$.item")})
                THEN 'bad_id'
            WHEN json_type(doc, '$.sales') <> 'NULL' AND NOT {is_number("doc", "$.sales")}
                THEN 'bad_sales'
            ELSE 'ok' END AS status,
        {_values_if_ok(*(f"doc ->> '$.{name}'" for name in ("date", "store", "item", "sales")))}
    FROM (
        SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS doc
        FROM demand_messages)"""

_ALL_READINGS = f"""(
    SELECT * FROM {HISTORY_AND_UPDATES}
    UNION ALL SELECT date, store, item, sales FROM ({EXPORT_VERDICTS}) WHERE status = 'ok'
    UNION ALL SELECT date, store, item, sales FROM ({MESSAGE_VERDICTS}) WHERE status = 'ok')"""

FEATURES_FROM_ALL_SOURCES = (
    f"SELECT * FROM {daily_features_sql(_ALL_READINGS, ', count(*) AS readings')}"
)

HISTORY_FILE_FORMATS = """
    SELECT file_format, date_trunc('month', date)::DATE AS month, count(*) AS row_count,
        count(DISTINCT (store, item)) FILTER (store IS NOT NULL AND item IS NOT NULL) AS series,
        count(*) FILTER (store IS NULL OR item IS NULL) AS null_ids,
        count(*) - count(sales) AS null_sales,
        count(*) FILTER (NOT isfinite(sales)) AS non_finite_sales,
        sum(sales) FILTER (isfinite(sales)) AS sales
    FROM demand_history, (VALUES ('csv'), ('json'), ('parquet')) formats(file_format)
    GROUP BY 1, 2"""
