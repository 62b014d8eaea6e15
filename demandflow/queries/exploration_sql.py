"""DuckDB reference queries for the reports in `exploration`."""

HISTORY_PREVIEW = """
    SELECT date, store, item, sales FROM demand_history ORDER BY ALL NULLS LAST LIMIT 5"""

SCORING_SAMPLE = """
    SELECT date, store, item FROM demand_history
    WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL ORDER BY ALL LIMIT 1"""

TREND_YEARLY = """
    SELECT year(date)::INTEGER AS year, sum(sales) AS sales
    FROM demand_history GROUP BY 1 ORDER BY 1 NULLS FIRST"""

TREND_MONTHLY = """
    SELECT date_trunc('month', date)::DATE AS month, sum(sales) AS sales
    FROM demand_history GROUP BY 1 ORDER BY 1 NULLS FIRST"""

TREND_WEEKDAY = """
    WITH days AS (SELECT date AS ds, sum(sales) AS total FROM demand_history GROUP BY 1)
    SELECT year(ds)::INTEGER AS year, (dayofweek(ds) + 1)::INTEGER AS weekday, avg(total) AS sales
    FROM days GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

SERIES_SPAN = """
    WITH days AS (
        SELECT DISTINCT store, item, date FROM demand_history
        WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
    ), gaps AS (
        SELECT *,
            coalesce(date - lag(date) OVER (PARTITION BY store, item ORDER BY date) - 1, 0) AS gap
        FROM days
    )
    SELECT store, item, store || '-' || item AS ts_id, min(date) AS first_day,
        max(date) AS last_day, count(*) AS days, sum(gap)::BIGINT AS missing_days,
        max(gap) AS longest_gap
    FROM gaps GROUP BY store, item"""

HISTORY_QUALITY_REPORT = """
    SELECT store, count(*) AS row_count,
        count(*) FILTER (date IS NULL) AS null_dates,
        count(*) FILTER (item IS NULL) AS null_items,
        count(*) FILTER (sales IS NULL) AS null_sales,
        count(*) FILTER (NOT isfinite(sales)) AS non_finite_sales,
        count(*) FILTER (isfinite(sales) AND sales < 0) AS negative_sales,
        count(*) FILTER (sales = 0) AS zero_sales,
        count(*) - count(DISTINCT (date, item, sales)) AS repeated_rows,
        count(DISTINCT (date, item)) FILTER (key_rows > 1 AND date IS NOT NULL AND item IS NOT NULL)
            AS repeated_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY store, date, item) AS key_rows FROM demand_history)
    GROUP BY store"""
