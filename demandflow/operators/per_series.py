"""Apply a Python fit function to each series, isolating failures per series."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from demandflow.functions.expressions import prevent_inlining
from demandflow.solvers.batches import run_on_batch


def too_short_error_sql(num_points: str) -> str:
    """Return the SQL expression for the error message of a series with too few points."""
    return (
        f"concat({num_points}, ' finite days cannot both train and validate a model')"
    )


def fit_per_series(
    df: DataFrame,
    fit_fn: Callable[..., dict],
    result_schema: str,
    arg_exprs: Sequence[str] = ("days", "values"),
) -> DataFrame:
    """Call `fit_fn` on each row's `arg_exprs`, which default to the packed series columns.

    Array columns are passed as NumPy arrays. On success, the returned dict becomes the `fit` struct
    with schema `result_schema`, and `status` is "trained". If the function raises or returns an
    invalid result, `fit` is null, `error` holds the message, and `status` is the exception's
    `status` attribute, defaulting to "failed".
    """
    output_schema = StructType.fromDDL(
        f"fit struct<{result_schema}>, status string, error string"
    )
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def fit_batch(*columns: pa.Array) -> pa.Array:
        return run_on_batch(fit_fn, columns, arrow_type)

    output_col = prevent_inlining(fit_batch(*map(expr, arg_exprs)))
    return df.withColumn("_outcome", output_col).select(*df.columns, "_outcome.*")
