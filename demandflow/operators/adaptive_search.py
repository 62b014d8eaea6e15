"""Tune the weekday model's prior scale per series, choosing each trial from earlier results.

Spark fits each fold once and collects each series' test points with the statistics needed to
predict them. A trial only rescores those few hundred points, so it needs no extra scan or shuffle.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from demandflow.config import ADDITIVE, MODES, SERIES_ID_COLUMNS, TuningConfig
from demandflow.errors import ConfigError
from demandflow.functions.expressions import named_exprs
from demandflow.functions.model import LINEAR_TREND
from demandflow.operators.per_series import fit_per_series
from demandflow.operators.search import LOG_SCALE_RANGES
from demandflow.operators.weekday_model import fold_tests
from demandflow.solvers.scale_search import search_prior_scale


def _build_validation_cases(
    points: DataFrame, tuning: TuningConfig, ids: Sequence[str]
) -> DataFrame:
    """Collect test points per series and mode, with statistics to predict them at any prior scale."""
    total_sql, count_sql = (
        f"coalesce({array_col}[dayofweek(ds) - 1], 0D)"
        for array_col in ("totals", "counts")
    )
    lift_sql = f"if(mode = '{ADDITIVE}', 1, {LINEAR_TREND}) * {total_sql}"
    case_sql = (
        f"struct(y, {LINEAR_TREND} AS trend, {lift_sql} AS lift, {count_sql} AS count)"
    )
    return (
        fold_tests(points, tuning, ids)
        .select(*ids, "mode", "scale", "points", *named_exprs(test=case_sql))
        .groupBy(*ids, "mode", "scale")
        .agg(*named_exprs(tests="collect_list(test)", typical_count="avg(points) / 7"))
    )


def search_prior_scales(
    points: DataFrame,
    budget: int = 20,
    tuning: TuningConfig = TuningConfig(),
    ids: Sequence[str] = SERIES_ID_COLUMNS,
) -> DataFrame:
    """Run the search and return the parameters and score of each numbered `trial` per series.

    Trials alternate between seasonality modes, each starting from its default prior scale.
    """
    if budget < len(MODES):
        raise ConfigError(
            f"the budget must allow a trial in each of the {len(MODES)} modes"
        )
    bounds = tuple(map(math.exp, LOG_SCALE_RANGES["seasonality_prior_scale"]))
    search_results = fit_per_series(
        _build_validation_cases(points, tuning, ids),
        partial(search_prior_scale, bounds=bounds, trials=budget // len(MODES)),
        "trials array<struct<seasonality_prior_scale double, smape double>>",
        [
            "tests.y",
            "tests.trend",
            "tests.lift",
            "tests.count",
            "scale",
            "typical_count",
        ],
    )
    trial_number_sql = f"int(step * {len(MODES)} + array_position(array{MODES}, mode))"
    trials = search_results.select(
        *ids, "mode", posexplode("fit.trials").alias("step", "scored")
    )
    return trials.select(*ids, *named_exprs(trial=trial_number_sql), "mode", "scored.*")


def select_best_trials(
    trials: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Return each series' best trial, omitting series whose first (default) trial has no score."""
    sort_key_sql = "if(smape IS NULL, NULL, struct(round(smape, 9), trial))"
    summary_exprs = named_exprs(
        best=f"min_by(struct(mode, seasonality_prior_scale, smape), {sort_key_sql})",
        trials="int(count(*))",
        first_smape="min_by(smape, trial)",
    )
    scored_series = (
        trials.groupBy(*ids).agg(*summary_exprs).filter("first_smape IS NOT NULL")
    )
    return scored_series.select(*ids, "best.*", "trials")
