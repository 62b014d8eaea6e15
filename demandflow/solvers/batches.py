"""Apply a solver to each row of an Arrow batch, isolating failures per row."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import pyarrow as pa

from demandflow.solvers.basics import FAILED, TRAINED


def run_on_batch(
    solver: Callable[..., dict], columns: Sequence[pa.Array], outcome_type: pa.DataType
) -> pa.Array:
    """Return one struct per row with a `status` and either the solver's `fit` or an `error`."""
    outcomes = [
        _try_fit(solver, args) for args in zip(*map(_to_python_values, columns))
    ]
    try:
        return pa.array(outcomes, outcome_type)
    except Exception:
        # At least one result doesn't match the declared schema. Convert row by row to isolate it.
        return pa.concat_arrays(
            [_outcome_to_arrow(outcome, outcome_type) for outcome in outcomes]
        )


def _to_python_values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat_values = column.values.to_numpy(zero_copy_only=False, writable=True)
    return [
        flat_values[start:end] for start, end in pairwise(column.offsets.to_pylist())
    ]


def _try_fit(solver: Callable[..., dict], args: tuple) -> dict:
    try:
        return {"fit": dict(solver(*args)), "status": TRAINED}
    except Exception as exc:
        return _failure_outcome(exc)


def _outcome_to_arrow(outcome: dict, outcome_type: pa.DataType) -> pa.Array:
    try:
        return pa.array([outcome], outcome_type)
    except Exception as exc:
        return pa.array([_failure_outcome(exc)], outcome_type)


def _failure_outcome(exc: Exception) -> dict:
    message = f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
    return {"status": str(getattr(exc, "status", FAILED)), "error": message}
