"""DDL schemas for the tables and streams shared between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandflow.config import METRICS

READINGS = "date date, store bigint, item bigint, sales double"

UPDATES = f"update_id bigint, received_at timestamp, {READINGS}"

MESSAGES = "message_id bigint, received_at timestamp, payload string"

EXPORT_LINES = "file_name string, line_no bigint, line_text string"

HOLIDAY_CALENDAR = "country string, ds date, holiday string"

EXPERIMENTS = (
    "experiment_id bigint, name string, lifecycle_stage string, created_at timestamp"
)

RUNS = (
    "run_id string, experiment_id bigint, run_name string, status string, lifecycle_stage string, "
    "start_time timestamp, end_time timestamp, artifact_uri string, "
    "params map<string, string>, tags map<string, string>, "
    + ", ".join(f"val_{name} double" for name in METRICS)
)

MODEL_VERSIONS = (
    "name string, version string, current_stage string, run_id string, source string, "
    "created_at timestamp"
)

SERIES_MODELS = (
    "run_id string, store bigint, item bigint, model_json string, model_params string, "
    "start_time timestamp, " + ", ".join(f"{name} float" for name in METRICS)
)

ISSUED_FORECASTS = (
    "origin date, ds date, store bigint, item bigint, "
    "yhat float, yhat_lower float, yhat_upper float"
)


def single_row_df(spark: SparkSession, schema: str, **values: object) -> DataFrame:
    """Create a single-row DataFrame, with nulls for any columns not given in `values`."""
    fields = StructType.fromDDL(schema)
    columns = [lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    return spark.range(1, numPartitions=1).select(columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return single_row_df(spark, schema).limit(0)
