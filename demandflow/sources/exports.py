"""Line-by-line parsing and validation of the stores' CSV exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from demandflow.functions.dates import parse_date
from demandflow.sources.validation import with_validation_status

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'


def _trim_field(text: Column) -> Column:
    return btrim(text, lit(" \r"))


def _parse_field(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Type the lines of files laid out as date,store,item,sales, or say why they do not fit.

    The first line of a file and blank lines are skipped. Fields may be padded or quoted, but a
    comma always ends one. Rejected lines keep their text in `rejected_text`.
    """
    raw_fields = split("line_text", ",")
    fields = {
        name: regexp_replace(
            _trim_field(get(raw_fields, position)), _QUOTED_PATTERN, "$1"
        )
        for position, name in enumerate(["date", "store", "item", "sales"])
    }
    split_df = lines.filter(
        (col("line_no") != 1) & (_trim_field(col("line_text")) != "")
    ).select(
        "file_name",
        "line_no",
        "line_text",
        size(raw_fields).alias("field_count"),
        *(text.alias(f"{name}_text") for name, text in fields.items()),
    )
    typed_df = split_df.withColumns(
        {
            "date": parse_date(col("date_text")),
            "store": _parse_field(col("store_text"), _ID_PATTERN, "bigint"),
            "item": _parse_field(col("item_text"), _ID_PATTERN, "bigint"),
            "sales": _parse_field(col("sales_text"), _AMOUNT_PATTERN, "double"),
        }
    )
    return with_validation_status(
        typed_df,
        key=["file_name", "line_no"],
        text="line_text",
        malformed=when(col("field_count") != 4, "bad_fields"),
        sales_given=col("sales_text") != "",
    )
