"""Read sales history from catalog tables, files and external databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from demandflow import schemas
from demandflow.config import SeriesConfig

# Fail fast on malformed values: permissive parsing would silently convert them to null.
_READ_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
# Uncompressed text is up to 20x the size of Parquet. Gzip is not splittable (one task reads the
# whole file), so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_WRITE_OPTIONS = {
    "csv": {"header": "true"} | _GZIP_OPTIONS,
    "json": {"ignoreNullFields": "false"} | _GZIP_OPTIONS,
}


def read_history(
    spark: SparkSession,
    source: str,
    config: SeriesConfig = SeriesConfig(),
    source_format: str = "parquet",
    schema: str | None = None,
    with_target: bool = True,
    **options: str,
) -> DataFrame:
    """Load readings from a catalog table (format "table") or from any Spark data source.

    CSV and JSON have no embedded schema and are read with `schema`, which defaults to the standard
    readings schema. A configured column missing from the source raises an error instead of being
    filled with nulls. Set `with_target=False` to read scoring requests.
    """

    def load(read_schema: StructType | None = None) -> DataFrame:
        read_options = {**_READ_OPTIONS.get(source_format, {}), **options}
        return spark.read.load(source, source_format, read_schema, **read_options)

    declared_schema = StructType.fromDDL(schema or schemas.READINGS)
    if source_format == "csv":
        fields = {field.name: field for field in declared_schema}
        header = load().columns or declared_schema.names
        history_df = load(
            StructType([fields.get(c, StructField(c, StringType())) for c in header])
        )
    elif source_format == "json":
        history_df = load(declared_schema)
        # A row with no nulls proves all fields exist. Otherwise, infer the schema with a full scan.
        if history_df.dropna().isEmpty():
            source_columns = load().columns or declared_schema.names
            history_df = history_df.select(
                [name for name in declared_schema.names if name in source_columns]
            )
    else:
        is_table = source_format == "table"
        history_df = spark.read.options(**options).table(source) if is_table else load()
        history_df = (
            _cast_to_schema(history_df, declared_schema) if schema else history_df
        )
    config.check(history_df, with_target)
    return history_df


def write_history(
    history_df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> None:
    """Export readings to a new folder in a format that `read_history` reads back losslessly.

    CSV and JSON are gzipped unless the Spark writer `options` specify another `compression`.
    """
    history_df.write.save(
        path, file_format, **(_WRITE_OPTIONS.get(file_format, {}) | options)
    )


def read_database_history(
    spark: SparkSession,
    url: str,
    table: str,
    config: SeriesConfig = SeriesConfig(),
    schema: str = schemas.READINGS,
    connections: int = 8,
    quote: str = '"',
    **options: str,
) -> DataFrame:
    """Load readings from a JDBC table over parallel connections, partitioned by date range.

    The time column is the partition column because rows are spread evenly by date but skewed by
    store. The bounds are computed in the database, and rows with a null date go to the first
    partition. `quote` is the database's identifier quote character.
    """

    def load(**overrides: object) -> DataFrame:
        jdbc_options = {"fetchsize": 10_000, **options, **overrides}
        return spark.read.load(format="jdbc", url=url, **jdbc_options)

    declared_schema = StructType.fromDDL(schema)
    config.check(_cast_to_schema(load(dbtable=table), declared_schema))
    date_col = f"{quote}{config.time_col}{quote}"
    min_date, max_date = load(
        query=f"SELECT MIN({date_col}) AS low, MAX({date_col}) AS high FROM {table}"
    ).first()
    partition_options = {
        "partitionColumn": config.time_col,
        "lowerBound": str(min_date),
        "upperBound": str(max_date),
        "numPartitions": connections,
    }
    return _cast_to_schema(
        load(dbtable=table, **(partition_options if min_date else {})), declared_schema
    )


def _cast_to_schema(df: DataFrame, declared_schema: StructType) -> DataFrame:
    present_fields = [field for field in declared_schema if field.name in df.columns]
    return df.select([col(field.name).cast(field.dataType) for field in present_fields])
