"""Finding where a regular expression matches, and blanking it out, with SQL functions alone."""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from demandflow.llm.columns import bind, prefix_scan
from demandflow.storage import materialize


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java pattern that never matches the empty text.

    Each is a struct of `start` and `end` (code points, end exclusive), the matched `value`, and
    the text `before` and `after` it as far as the neighbouring matches.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(steps, add),
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                gaps[at].alias("before"),
                gaps[at + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda bound: locate(values, bound))

    return bind(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def format_spans(spans: Column) -> Column:
    """`kind:start:end` of each span, joined with commas."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its `kind` in brackets. Spans are sorted by `start`.

    Spans that overlap become one mark, that of the first. Without spans a text stays as it is.
    """

    def rebuild(chars: Column, reached: Column) -> Column:
        def up_to_mark(span: Column, at: Column) -> Column:
            done = coalesce(get(reached, at - 1), lit(0))
            gap = array_join(F.slice(chars, done + 1, span["start"] - done), "")
            mark = concat(lit("["), span["kind"], lit("]"))
            return when(span["start"] >= done, concat(gap, mark))

        rest = substr(text, array_max(reached) + 1)
        return concat(array_join(transform(spans, up_to_mark), ""), rest)

    def with_chars(reached: Column) -> Column:
        # A substring is found by counting from the start, which many spans would make quadratic.
        return bind(split(text, ""), lambda chars: rebuild(chars, reached))

    redacted = bind(prefix_scan(spans["end"], greatest), with_chars)
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_rows(
    docs: DataFrame, key: Column, found: DataFrame, text_col: str
) -> DataFrame:
    """All rows and columns, each text redacted by the `spans` that `found` has for its `key`."""
    hits = (
        found.select("key", "spans").filter(size("spans") > 0).dropDuplicates(["key"])
    )
    row = col("row")
    return (
        docs.select(key.alias("key"), struct("*").alias("row"))
        .join(materialize(hits), "key", "left")
        .select(
            row.withField(f"`{text_col}`", redact(row[text_col], col("spans"))).alias(
                "row"
            )
        )
        .select("row.*")
    )
