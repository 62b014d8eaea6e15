"""Tests for hyperparameter sampling, cross-validation and adaptive search."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, median, sequence, sort_array

from demandflow.config import MODES
from demandflow.plans.fitting import tune_adaptively
from demandflow.queries import training
from demandflow.queries.chain import RetailDataset
from demandflow.queries.exploration_sql import SERIES_SPAN
from tests.support import assert_rows, load_series_points


def usable_folds(days):
    """Yield the train and test masks for each usable cross-validation fold."""
    for cutoff_offset in (90, 135, 180):
        lead_days = days - (days[-1] - cutoff_offset)
        train_mask = lead_days <= 0
        test_mask = (lead_days >= 1) & (lead_days <= 90)
        if train_mask.sum() >= 2 and test_mask.any():
            yield train_mask, test_mask


def has_usable_fold(days):
    return bool(list(usable_folds(days)))


def smape(actual, predicted):
    denominator = np.abs(actual) + np.abs(predicted)
    terms = (
        2
        * np.abs(actual - predicted)[denominator >= 1e-8]
        / denominator[denominator >= 1e-8]
    )
    return terms.mean() if len(terms) else None


def make_weekday_scorer(days, values, mode):
    """Return a function that computes the weekday model's cross-validated sMAPE for a prior scale."""
    fold_arrays = []
    for train_mask, test_mask in usable_folds(days):
        fold_trend = np.polyval(
            np.polyfit(days[train_mask] - days[0], values[train_mask], 1),
            days - days[0],
        )
        effect_scale = np.ones(len(days)) if mode == "additive" else fold_trend
        fit_mask = train_mask & (np.abs(effect_scale) >= 1e-8)
        residual_sums = np.bincount(
            days[fit_mask] % 7,
            (values - fold_trend)[fit_mask] / effect_scale[fit_mask],
            minlength=7,
        )
        weekday_counts = np.bincount(days[fit_mask] % 7, minlength=7)
        fold_arrays.append(
            np.array(
                [
                    values,
                    fold_trend,
                    effect_scale * residual_sums[days % 7],
                    weekday_counts[days % 7],
                ]
            )[:, test_mask]
        )
    actual, trend, effect_sums, counts = np.hstack(fold_arrays or [np.empty((4, 0))])
    return lambda prior_scale: smape(
        actual, trend + effect_sums / (counts + prior_scale**-2)
    )


def predict(model, start_day, days):
    t = days - start_day
    changepoint_effect = sum(
        delta * np.maximum(0, t - day) for day, delta in model["changepoints"]
    )
    trend = model["level"] + model["slope"] * t + changepoint_effect
    angle = 2 * np.pi * days / 365.25
    seasonality = np.array(model["weekly"])[(days + 4) % 7] + sum(
        a * np.sin(k * angle) + b * np.cos(k * angle)
        for k, (a, b) in enumerate(model["yearly"], 1)
    )
    return (
        trend + seasonality
        if model["mode"] == "additive"
        else trend * (1 + seasonality)
    )


def test_trained_models_outperform_training_mean_baseline(spark, medium_dir):
    baseline_scores = []
    for days, values in load_series_points(medium_dir).values():
        fold_arrays = [
            [values[test_mask], np.full(test_mask.sum(), values[train_mask].mean())]
            for train_mask, test_mask in usable_folds(days)
        ]
        baseline_scores += [smape(*np.hstack(fold_arrays))] if fold_arrays else []
    models_df = training.train_forecast_models(spark, medium_dir)
    summary_df = models_df.agg(count("*"), median("smape"), median("coverage"))
    model_count, median_smape, median_coverage = summary_df.first()
    assert model_count == len(baseline_scores) >= 100
    assert median_smape < np.median(
        [score for score in baseline_scores if score is not None]
    )
    assert 0.65 <= median_coverage <= 0.9


def test_adaptive_search_matches_grid_search_for_most_series(spark, any_dir):
    scorers = {
        key: {mode: make_weekday_scorer(*points, mode) for mode in MODES}
        for key, points in load_series_points(any_dir).items()
    }
    search_results = training.adaptive_search(spark, any_dir).collect()
    scorable_keys = [
        key
        for key, mode_scorers in scorers.items()
        if mode_scorers["additive"](0.5) is not None
    ]
    assert sorted(row[:2] for row in search_results) == sorted(scorable_keys)
    match_count = 0
    for row in search_results:
        mode_scorers = scorers[row.store, row.item]
        assert row.trials == 20
        assert -6.9 - 1e-12 <= math.log(row.seasonality_prior_scale) <= 2.3 + 1e-12
        assert row.smape == pytest.approx(
            mode_scorers[row.mode](row.seasonality_prior_scale), abs=1e-9
        )
        grid_scores = [
            mode_scorers[mode](np.exp(log_scale))
            for mode in MODES
            for log_scale in np.linspace(-6.9, 2.3, 47)
        ]
        match_count += (
            row.smape
            <= 1.001 * min(score for score in grid_scores if score is not None) + 1e-12
        )
    assert match_count >= 0.9 * len(search_results)


def test_adaptive_search_logs_every_trial(spark, workspace, small_dir):
    best_df = tune_adaptively(
        RetailDataset(spark, small_dir).points(), workspace, budget=6
    )
    trials_by_series = workspace.table("search_log").read().groupBy("store", "item")
    summary_df = trials_by_series.agg(
        F.min("smape").alias("smape"), sort_array(collect_list("trial"))
    )
    expected_df = best_df.select("store", "item", "smape", sequence(lit(1), "trials"))
    assert_rows(summary_df.filter("smape IS NOT NULL"), expected_df, tolerance=1e-8)
