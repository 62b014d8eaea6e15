"""Parse sales messages from a queue. Each payload is expected to be a single JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from demandflow.functions.dates import parse_date
from demandflow.functions.expressions import prevent_inlining, named_exprs
from demandflow.functions.json_fields import (
    variant_to_long,
    variant_to_double,
    parse_json_object,
    variant_to_string,
)
from demandflow.sources.validation import with_validation_status

_PAYLOAD_SCHEMA = "date variant, store variant, item variant, sales variant"


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records from a single topic (batch or streaming) to messages.

    The record key is parsed as a decimal message_id so that resent messages can be deduplicated. A
    record without a valid key gets a negative ID derived from its partition and offset.
    """
    key_id = "if(string(key) RLIKE r'\\A[0-9]{1,18}\\z', try_cast(string(key) AS bigint), NULL)"
    fallback_id = "-1 - (shiftleft(bigint(`partition`), 48) + `offset`)"
    message_id = f"coalesce({key_id}, {fallback_id})"
    return kafka_df.select(
        *named_exprs(
            message_id=message_id, received_at="`timestamp`", payload="string(value)"
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into a typed reading with a validation status.

    Only the top-level fields date, store, item and sales are read (case-sensitive); sales may be
    null or absent. Rejected messages keep their payload in `rejected_text`.
    """
    parsed_df = messages.withColumn(
        "body", prevent_inlining(parse_json_object("payload", _PAYLOAD_SCHEMA))
    )
    typed_df = parsed_df.withColumns(
        {
            "date": parse_date(variant_to_string("body.date")),
            "store": variant_to_long("body.store"),
            "item": variant_to_long("body.item"),
            "sales": variant_to_double("body.sales"),
        }
    )
    return with_validation_status(
        typed_df,
        key=["message_id"],
        text="payload",
        malformed=when(col("body").isNull(), "bad_json"),
        sales_given=expr("body.sales IS NOT NULL AND NOT is_variant_null(body.sales)"),
    )
