"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
)


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`, even if `func` uses it inside a higher-order function.

    Computing it in an earlier `select` is not enough: Catalyst inlines the expression into the
    higher-order function, which then recomputes it for every element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    The stride doubles on each pass, which costs O(n log n) rather than the O(n^2) of appending.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(size(array) + 1).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind(values, scan)
