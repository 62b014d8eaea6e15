"""Day-of-week SQL templates, where # is a placeholder for the index from 0 (Sunday) to 6."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Templates for weekly rows with `sunday` and `means` columns: the epoch day, the daily mean, and
# whether that mean is finite and therefore usable for training.
EPOCH_DAY_TEMPLATE = "(sunday + #)"
DAILY_MEAN_TEMPLATE = "get(means, #)"
HAS_FINITE_MEAN_TEMPLATE = f"abs({DAILY_MEAN_TEMPLATE}) < double('inf')"


def week_start_sunday(date_expr: str) -> Column:
    """Return the start of a date's week in days since 1970-01-01, aliased to `sunday`."""
    return expr(f"unix_date({date_expr}) - dayofweek({date_expr}) + 1 AS sunday")


def unroll_weekdays_sql(template: str, separator: str = ", ") -> str:
    """Expand a SQL template for all seven days. Unlike a lambda, the result supports codegen."""
    return separator.join(
        template.replace("#", str(day_index)) for day_index in range(7)
    )


def agg_by_weekday_sql(agg_expr: str) -> str:
    """Return SQL for an array with one aggregate per `weekday`, from Sunday (1) to Saturday (7)."""
    return f"array({unroll_weekdays_sql(f'{agg_expr} FILTER (WHERE weekday = # + 1)')})"
