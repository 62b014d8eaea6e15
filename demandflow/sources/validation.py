"""Raw record validation shared by all text-based sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

OK = "ok"
READING_COLUMNS = ("date", "store", "item", "sales")


def with_validation_status(
    typed_df: DataFrame,
    key: Sequence[str],
    text: str,
    malformed: Column,
    sales_given: Column,
) -> DataFrame:
    """Add a `status` column holding each record's first validation error, or "ok".

    `typed_df` has the reading columns, with nulls where parsing failed. `malformed` is the error
    code for a record that could not be split into fields. Valid records keep only their parsed
    values, and rejected records only their raw text.
    """
    status = coalesce(
        malformed,
        when(col("date").isNull(), "bad_date")
        .when(col("store").isNull() | col("item").isNull(), "bad_id")
        .when(sales_given & col("sales").isNull(), "bad_sales")
        .otherwise(OK),
    )
    is_valid = col("status") == OK
    return typed_df.withColumn("status", status).select(
        *key,
        "status",
        *(when(is_valid, col(name)).alias(name) for name in READING_COLUMNS),
        when(~is_valid, col(text)).alias("rejected_text"),
    )


def get_valid_readings(records_df: DataFrame) -> DataFrame:
    """Return the valid records as readings with the sales history columns."""
    return records_df.filter(col("status") == OK).select(*READING_COLUMNS)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source key, raw text and rejection reason."""
    rejected_df = records_df.filter(col("status") != OK)
    return rejected_df.drop(*READING_COLUMNS).withColumnRenamed("status", "reason")
