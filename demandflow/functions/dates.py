"""Date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

SECONDS_PER_DAY = 86_400
PERIODS = ("day", "week", "month", "quarter", "year")


def period_start_sql(date_expr: str, period: str) -> str:
    """Return SQL that truncates a date to the start of its period. Weeks start on Monday."""
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def to_utc_midnight(date_expr: str) -> Column:
    return expr(f"timestamp_seconds(unix_date({date_expr}) * {SECONDS_PER_DAY}L)")


def to_utc_date(ts_expr: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_expr}) / {SECONDS_PER_DAY})))"
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def date_range(start: date, end: date, step: int = 1) -> Column:
    """Return an array of dates from `start` to `end` inclusive, `step` days apart."""
    return expr(f"sequence(DATE '{start}', DATE '{end}', INTERVAL {step} DAYS)")
