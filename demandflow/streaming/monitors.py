"""Streaming jobs that incrementally update reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from demandflow import schemas
from demandflow.config import SERIES_ID_COLUMNS
from demandflow.functions.dates import period_start_sql
from demandflow.operators import accuracy
from demandflow.operators.features import (
    combine_means,
    build_daily_features,
    prepare_readings,
)
from demandflow.operators.lines import (
    compute_regression_moments,
    fit_lines_from_moments,
)
from demandflow.operators.monitoring import interval_alerts
from demandflow.operators.runs import RankingCriterion, get_best_run_per_experiment
from demandflow.operators.trends import add_tallies, monthly_tally
from demandflow.plans.preparation import (
    get_feature_table,
    rebuild_features,
    refresh_features,
)
from demandflow.sources.workspace import Workspace
from demandflow.streaming.job import StreamJob


def _build_date_filter(df: DataFrame) -> Column:
    """Build a literal IN filter on the dates in `df` for pushdown to another table's scan."""
    date_literals = [
        f"DATE '{day}'" for (day,) in df.selectExpr("string(ds)").distinct().collect()
    ]
    return expr(f"ds IN ({', '.join(date_literals)})" if date_literals else "false")


class IntervalAlerts(StreamJob):
    """Appends an alert for every reading outside its model's prediction interval.

    The models are parsed once and stored with the job. A redelivered reading produces the same
    alert, so the alerts table is the only state needed for deduplication.
    """

    def __init__(self, workspace: Workspace, models: DataFrame) -> None:
        super().__init__(workspace, "interval_alerts", schemas.UPDATES)
        self.alerts = workspace.table(self.name, ["update_id"])
        self.models = workspace.table(f"{self.name}_models", SERIES_ID_COLUMNS)
        self.models.overwrite(models.select(*SERIES_ID_COLUMNS, "start_day", "model"))

    def process(self, batch: DataFrame, label: str) -> None:
        self.alerts.append(
            interval_alerts(self.alerts.unseen(batch), self.models.read())
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class StoreAccuracy(StreamJob):
    """Incrementally updates forecast accuracy per store and forecast origin.

    `means` holds the running mean per day and series, and `sums` the error sums per day, origin
    and store. Each batch reads the forecasts for its dates and recomputes their sums. Nothing is
    subtracted, so an outlier that is later revised leaves no residual numerical error.
    """

    def __init__(
        self, workspace: Workspace, issued_forecasts: DataFrame, period: str = "quarter"
    ) -> None:
        super().__init__(workspace, "store_accuracy", schemas.UPDATES)
        self.issued = issued_forecasts.filter(accuracy.has_interval())
        self.report = workspace.table(self.name, ["origin", "store"])
        self.ledger = self.report.companion("updates", ["update_id"])
        partition = period_start_sql("ds", period)
        self.means = self.report.companion(
            "means", accuracy.DAY_KEY, partition=partition
        )
        self.sums = self.report.companion(
            "sums", ["ds", "origin", "store"], partition=partition
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with self.report.atomically():
            new_updates = self.ledger.append(self.ledger.unseen(batch))
            readings, means = prepare_readings(new_updates), build_daily_features(
                new_updates
            )
            date_filter = _build_date_filter(readings)
            if self.means.exists():
                means = combine_means(
                    means,
                    self.means.around(readings).filter(date_filter),
                    self.means.key,
                )
            self.means.upsert(means)
            forecasts = accuracy.deduplicate_forecasts(self.issued.filter(date_filter))
            forecasts_with_actuals = forecasts.join(
                self.means.around(readings), accuracy.DAY_KEY
            )
            self.sums.upsert(
                accuracy.compute_error_sums(forecasts_with_actuals, self.sums.key)
            )
            self.report.overwrite(
                accuracy.compute_pooled_accuracy(self.sums.read(), self.report.key)
            )

    def result(self) -> DataFrame:
        return self.report.read()


class MonthlySales(StreamJob):
    """Adds new and late-arriving readings to the historical monthly totals."""

    def __init__(self, workspace: Workspace, history: DataFrame) -> None:
        super().__init__(workspace, "monthly_sales", schemas.UPDATES)
        self.report = workspace.table(self.name)
        self.ledger = self.report.companion("updates", ["update_id"])
        self.report.overwrite(monthly_tally(history), "history")

    def process(self, batch: DataFrame, label: str) -> None:
        updates = batch.select("update_id", "date", "sales")
        with self.report.atomically():
            new_updates = self.ledger.append(self.ledger.unseen(updates))
            self.report.overwrite(
                add_tallies(self.report.read(), monthly_tally(new_updates))
            )

    def result(self) -> DataFrame:
        return self.report.read()


class TrendRefit(StreamJob):
    """Maintains a linear trend per series, refitting only the series affected by a batch.

    `moments` holds the regression's sufficient statistics per series and period. Each batch
    recomputes them for the affected periods, so features from other periods are not reread.
    """

    def __init__(
        self, workspace: Workspace, history: DataFrame, period: str = "quarter"
    ) -> None:
        super().__init__(workspace, "series_trends", schemas.UPDATES)
        self.features = get_feature_table(
            workspace, name=f"{self.name}_features", period=period
        )
        self.moments = self.features.table.companion(
            "moments", [*SERIES_ID_COLUMNS, "period"]
        )
        self.trends = self.features.table.companion("trends", SERIES_ID_COLUMNS)
        self._period = expr(period_start_sql("ds", period)).alias("period")
        if not self.trends.exists():
            with self.features.atomically():
                rebuild_features(history, self.features)
                self.moments.overwrite(self._moments_of(self.features.read()))
                self.trends.overwrite(fit_lines_from_moments(self.moments.read()))

    def process(self, batch: DataFrame, label: str) -> None:
        with self.features.atomically():
            readings = prepare_readings(refresh_features(batch, self.features))
            if readings.isEmpty():
                return
            changed_keys = readings.select(*SERIES_ID_COLUMNS, self._period).distinct()
            moments = self._moments_of(self.features.table.around(readings))
            self.moments.upsert(moments.join(changed_keys, self.moments.key, "semi"))
            changed_series = readings.select(*SERIES_ID_COLUMNS).distinct()
            series_moments = self.moments.read().join(
                changed_series, changed_series.columns, "semi"
            )
            self.trends.upsert(fit_lines_from_moments(series_moments))

    def result(self) -> DataFrame:
        return self.trends.read().filter(col("points") >= 2)

    def _moments_of(self, features: DataFrame) -> DataFrame:
        return compute_regression_moments(
            features.select("*", self._period), self.moments.key
        )


class BestRuns(StreamJob):
    """Tracks each experiment's best run. The state store holds one small row per experiment."""

    def __init__(
        self, workspace: Workspace, criterion: RankingCriterion = RankingCriterion()
    ) -> None:
        super().__init__(workspace, "best_runs", schemas.RUNS)
        self.criterion = criterion
        self.leaders = workspace.table(self.name, ["experiment_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        candidates = stream.filter(self.criterion.admits())
        return get_best_run_per_experiment(candidates, self.criterion).drop("runs")

    def process(self, batch: DataFrame, label: str) -> None:
        # Omit the label: a replayed batch must be recomputed for Spark to commit its state.
        # The rows hold full values rather than deltas, so the upsert is idempotent.
        self.leaders.upsert(batch)

    def result(self) -> DataFrame:
        return self.leaders.read()
