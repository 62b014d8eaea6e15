"""Small general-purpose expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

NEAR_ZERO = 1e-8


def named_exprs(**exprs: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def is_finite(col_name: str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.expr(f"abs(`{col_name}`) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def any_null(col_names: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in col_names))


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is near zero."""
    return f"if(abs({denominator}) >= {NEAR_ZERO}, try_divide({numerator}, {denominator}), NULL)"


def array_sum_sql(array: str, term: str = "entry") -> str:
    """Return SQL that sums the expression `term` for each `entry` of an array, or 0 if empty."""
    return f"aggregate({array}, 0D, (total, entry) -> total + ({term}))"


def prevent_inlining(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not inline and recompute it."""
    return explode(F.array(column))


def ts_id(id_cols: Sequence[str]) -> Column:
    """Build a series display name. It can collide for string ids, so joins use the id columns."""
    return F.expr(
        " || '-' || ".join(f"string(`{name}`)" for name in id_cols) + " AS ts_id"
    )
