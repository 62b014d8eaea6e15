"""Command-line interface with one subcommand per job, intended for use by a job scheduler."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from demandflow.config import DAYS_PER_UNIT, HORIZON, SeriesConfig, TuningConfig
from demandflow.errors import ConfigError, DemandflowError
from demandflow.functions.dates import PERIODS
from demandflow.operators.holidays import get_country_holidays
from demandflow.operators.registry import STAGES, resolve_run_id
from demandflow.operators.series import aggregate_series_weeks
from demandflow.plans import inference, preparation, selection
from demandflow.plans.charts import save_charts
from demandflow.plans.lifecycle import Lifecycle
from demandflow.plans.training import ESTIMATORS, TREND_SEASON, Trainer
from demandflow.session import build_session
from demandflow.sources.feature_table import FeatureTable
from demandflow.sources.history import read_history
from demandflow.sources.messages import from_kafka
from demandflow.sources.tracking import Tracker
from demandflow.sources.workspace import Workspace
from demandflow.streaming.ingest import MessageIngest, ReadingsToFeatures

_CLI_OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder, catalog table or topic that holds the rows",
    },
    "--format": {
        "default": "parquet",
        "help": "parquet, csv, json, table or another Spark source",
    },
    "--schema": {
        "help": "column types of the source as DDL, such as 'day date, shop int, ...'"
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option of the Spark source; may be repeated",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it the job ends when nothing is new"
    },
    "--experiment": {"required": True, "help": "name of the experiment"},
    "--estimator": {"default": TREND_SEASON, "choices": ESTIMATORS},
    "--trials": {
        "type": int,
        "default": TuningConfig.max_eval,
        "help": "trials per series",
    },
    "--adaptive-trials": {
        "type": int,
        "default": 0,
        "help": "trials chosen from earlier scores",
    },
    "--seed": {
        "type": int,
        "default": TuningConfig.seed,
        "help": "seed of the drawn trials",
    },
    "--charts": {"action": "store_true", "help": "save the data of the run's charts"},
    "--model": {"required": True, "help": "name of the registered model"},
    "--model-uri": {
        "required": True,
        "help": "runs:/<run id>/model or models:/<name>/<stage>",
    },
    "--version": {"required": True, "help": "version of the registered model"},
    "--stage": {"required": True, "choices": STAGES},
    "--job-id": {
        "required": True,
        "help": "use a stopped job's id again to resume that job",
    },
    "--horizon": {"type": int, "help": "days or weeks to forecast"},
    "--origin": {
        "type": date.fromisoformat,
        "help": "last known day; by default the data's",
    },
    "--holidays": {"help": "Parquet calendar with the columns country, ds and holiday"},
    "--country": {"help": "country whose holidays apply"},
    "--table": {"help": "table to overwrite, instead of the job's usual one"},
}
_SOURCE_OPTIONS = ["--source", "--format", "--schema", "--option"]
_FORECAST_OPTIONS = ["--horizon", "--origin"]
_SEARCH_OPTIONS = ["--estimator", "--trials", "--adaptive-trials", "--seed"]
_TRAINING_OPTIONS = [
    "--experiment",
    *_SEARCH_OPTIONS,
    *_FORECAST_OPTIONS,
    "--holidays",
    "--country",
    "--charts",
]


class Commands:
    """Job entry points configured from CLI arguments. Method docstrings are the subcommand help."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args
        id_cols = tuple(args.id_cols.split(","))
        self.config = SeriesConfig(args.time_col, args.target_col, id_cols, args.unit)
        self.spark = build_session()
        self.workspace = Workspace(self.spark, args.workspace, args.database)
        self.tracker = Tracker(self.workspace)

    @cached_property
    def features(self) -> FeatureTable:
        return preparation.get_feature_table(
            self.workspace, self.config, period=self.args.period
        )

    def prepare(self) -> None:
        """Replace the feature table with the daily means of a raw history."""
        preparation.prepare_features(self._source(), self.features, self.config)

    def refresh(self) -> None:
        """Add readings with an update_id that has not been seen yet to the feature table."""
        preparation.refresh_features(self._source(), self.features, self.config)

    def stream(self) -> None:
        """Add the readings of the files that appear in a folder to the feature table."""
        args = self.args
        job = ReadingsToFeatures(self.features, self.config, args.schema)
        readings_df = job.watch(args.source, args.format, **dict(args.option))
        job.start(readings_df, args.interval).awaitTermination()

    def ingest(self) -> None:
        """Validate sales messages from a folder or a Kafka topic, and add them to the features."""
        args, options = self.args, dict(self.args.option)
        job = MessageIngest(self.workspace, self.features)
        if args.format == "kafka":
            kafka_df = self.spark.readStream.load(
                format="kafka", subscribe=args.source, **options
            )
            messages_df = from_kafka(kafka_df)
        else:
            messages_df = job.watch(args.source, args.format, **options)
        job.start(messages_df, args.interval).awaitTermination()

    def drop(self) -> None:
        """Drop the feature table, so that it can be made again with other id columns."""
        preparation.drop_features(self.workspace)

    def train(self) -> None:
        """Train one model per series of the feature table, and record the run."""
        origin = self.args.origin or preparation.get_as_of_date(
            self.features, self.config
        )
        trainer = self._trainer()
        trainer.train_on_features(self.features.read(), trainer.window_after(origin))

    def promote(self) -> None:
        """Make the experiment's best run the production version of a model."""
        args, tracker = self.args, self.tracker
        experiments_df = tracker.experiments.read()
        runs_df = tracker.runs.read()
        selection.promote_best_run(
            experiments_df,
            runs_df,
            tracker.versions,
            args.experiment,
            args.model,
            args.job_id,
        )

    def move(self) -> None:
        """Put a version of a model into a stage, for instance to roll back to it."""
        args = self.args
        selection.move_version(
            self.tracker.versions, args.model, args.version, args.stage
        )

    def forecast(self) -> None:
        """Overwrite the forecast table from the production version of a model."""
        args = self.args
        table = self.args.table or inference.FORECAST_TABLE
        inference.forecast_by_name(
            self.tracker, args.model, table, origin=args.origin, horizon=args.horizon
        )

    def score(self) -> None:
        """Predict the day and series of every row of a source."""
        table = self.args.table or inference.SCORES_TABLE
        inference.score(
            self._source(with_target=False), self.tracker, self.args.model_uri, table
        )

    def charts(self) -> None:
        """Store the data behind a run's forecast, change point and component charts."""
        run_id = resolve_run_id(self.tracker.versions.read(), self.args.model_uri)
        window = self.tracker.settings_of(run_id).window(
            self.args.origin, self.args.horizon
        )
        weeks_df = aggregate_series_weeks(
            self.features.read(), self.config.feature_roles
        )
        save_charts(self.tracker, run_id, weeks_df, window)

    def run(self) -> None:
        """Prepare, train, promote and forecast in one go."""
        lifecycle = Lifecycle(self._trainer(), self.args.model, period=self.args.period)
        lifecycle.from_history(self._source(), self.args.job_id, self.args.origin)

    def cycle(self) -> None:
        """Refresh, train, promote and forecast in one go."""
        lifecycle = Lifecycle(self._trainer(), self.args.model, period=self.args.period)
        lifecycle.from_updates(self._source(), self.args.job_id, self.args.origin)

    def _source(self, with_target: bool = True) -> DataFrame:
        args, options = self.args, dict(self.args.option)
        return read_history(
            self.spark,
            args.source,
            self.config,
            args.format,
            args.schema,
            with_target,
            **options,
        )

    def _holidays(self) -> DataFrame | None:
        if bool(self.args.holidays) != bool(self.args.country):
            raise ConfigError("--holidays and --country go together")
        if not self.args.holidays:
            return None
        return get_country_holidays(
            self.spark.read.parquet(self.args.holidays), self.args.country
        )

    def _trainer(self) -> Trainer:
        args = self.args
        tuning = TuningConfig(
            horizon=args.horizon or round(HORIZON / DAYS_PER_UNIT[args.unit]),
            max_eval=args.trials,
            seed=args.seed,
            adaptive_trials=args.adaptive_trials,
        )
        trainer_args = (
            self.config,
            tuning,
            args.estimator,
            self._holidays(),
            args.charts,
        )
        return Trainer(self.tracker, args.experiment, *trainer_args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--workspace", required=True, help="folder for all tables of the jobs"
    )
    common.add_argument(
        "--database", default="demandflow", help="catalog database for their views"
    )
    common.add_argument("--time-col", default=SeriesConfig.time_col)
    common.add_argument("--target-col", default=SeriesConfig.target_col)
    common.add_argument("--id-cols", default=",".join(SeriesConfig.id_cols))
    common.add_argument("--unit", default=SeriesConfig.unit, choices=DAYS_PER_UNIT)
    common.add_argument(
        "--period",
        default="quarter",
        choices=PERIODS,
        help="partition of a new feature table",
    )

    parser = argparse.ArgumentParser(
        "demandflow", description="Demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in {
        Commands.prepare: _SOURCE_OPTIONS,
        Commands.refresh: _SOURCE_OPTIONS,
        Commands.stream: [*_SOURCE_OPTIONS, "--interval"],
        Commands.ingest: ["--source", "--format", "--option", "--interval"],
        Commands.drop: [],
        Commands.train: _TRAINING_OPTIONS,
        Commands.promote: ["--experiment", "--model", "--job-id"],
        Commands.move: ["--model", "--version", "--stage"],
        Commands.forecast: ["--model", "--table", *_FORECAST_OPTIONS],
        Commands.score: [*_SOURCE_OPTIONS, "--model-uri", "--table"],
        Commands.charts: ["--model-uri", *_FORECAST_OPTIONS],
        Commands.run: [*_SOURCE_OPTIONS, *_TRAINING_OPTIONS, "--model", "--job-id"],
        Commands.cycle: [*_SOURCE_OPTIONS, *_TRAINING_OPTIONS, "--model", "--job-id"],
    }.items():
        subparser = subparsers.add_parser(
            command.__name__,
            parents=[common],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a DemandflowError, print the message and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("demandflow").setLevel(logging.INFO)
    try:
        args.command(Commands(args))
    except DemandflowError as exc:
        print(f"demandflow: {exc}", file=sys.stderr)
        return 1
    return 0
