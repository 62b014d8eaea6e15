"""Shared job configuration: column mappings, tuning budget and forecast window."""

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from demandflow.errors import ConfigError, SchemaError

SERIES_ID_COLUMNS = ("store", "item")
METRICS = ("mse", "rmse", "mae", "mape", "mdape", "smape", "coverage")
ADDITIVE, MULTIPLICATIVE = MODES = ("additive", "multiplicative")
HORIZON = 90
INTERVAL_WIDTH = 0.8
DAYS_PER_UNIT = {"day": 1, "week": 7}
# Minimum fraction of the production version's series that a challenger must cover to replace it.
MIN_COVERAGE = 0.9

# Column names generated by the jobs. Id columns with these names would collide with them.
_RESERVED_NAMES = frozenset(
    """best count cutoff day days ds effect error fit fold holiday holidays level marks means mode
    model name points residual run_id scale segment setting sigma slope status sunday total trend
    trial trials ts_id values version weekday weekly weight y y_count yearly yhat
    converged""".split()
)

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def get_days_per_unit(unit: str) -> int:
    if unit not in DAYS_PER_UNIT:
        raise ConfigError(
            f"the time unit must be one of {list(DAYS_PER_UNIT)}, not {unit!r}"
        )
    return DAYS_PER_UNIT[unit]


@dataclass(frozen=True)
class SeriesConfig:
    """Names of the time, target and series id columns in a readings table.

    Readings are averaged per `unit`, either day or week. Weeks are labeled by their Monday.
    """

    time_col: str = "date"
    target_col: str = "sales"
    id_cols: tuple[str, ...] = SERIES_ID_COLUMNS
    unit: str = "day"

    def __post_init__(self) -> None:
        get_days_per_unit(self.unit)
        if not self.id_cols or isinstance(self.id_cols, str):
            raise ConfigError("id_cols must list at least one column")
        if len(set(self.columns)) < len(self.columns):
            raise ConfigError(f"a column can have only one role: {self.columns}")
        if reserved := [
            name for name in self.id_cols if name.lower() in _RESERVED_NAMES
        ]:
            raise ConfigError(
                f"rename the id columns {reserved}: the jobs use these names themselves"
            )

    @property
    def columns(self) -> list[str]:
        return [self.time_col, *self.id_cols, self.target_col]

    @property
    def feature_key(self) -> list[str]:
        """Primary key of the daily feature table."""
        return ["ds", *self.id_cols]

    @property
    def feature_roles(self) -> "SeriesConfig":
        """Column mapping for the feature table, which has one reading per series and day."""
        return SeriesConfig("ds", "y", self.id_cols, self.unit)

    def check(self, readings_df: DataFrame, with_target: bool = True) -> None:
        """Raise a SchemaError listing all configured columns that are missing or mistyped."""
        expected = {self.time_col: (_TIME_TYPES, "a date or timestamp")}
        expected.update({name: (AtomicType, "a plain value") for name in self.id_cols})
        if with_target:
            expected[self.target_col] = (NumericType, "a number")
        actual = {field.name: field.dataType for field in readings_df.schema}
        errors = []
        for name, (types, label) in expected.items():
            if name not in actual:
                errors.append(f"column {name!r} is missing")
            elif not isinstance(actual[name], types):
                errors.append(
                    f"column {name!r} must be {label}, not {actual[name].simpleString()}"
                )
        if errors:
            raise SchemaError(f"{'; '.join(errors)} (columns: {', '.join(actual)})")


@dataclass(frozen=True)
class TuningConfig:
    """Per-series hyperparameter search and cross-validation settings.

    `horizon` is measured in `unit`, which the trainer takes from its series config. The last
    `adaptive_trials` of the `max_eval` trials are chosen from each series' earlier scores instead
    of sampled at random. `trial_timeout` is logged with the run but never reached, because a fit
    takes only a few small linear solves.
    """

    horizon: int = HORIZON
    metric: str = "smape"
    interval_width: float = INTERVAL_WIDTH
    num_folds: int = 3
    max_eval: int = 2
    trial_timeout: int = 7110
    seed: int = 327032298
    adaptive_trials: int = 0
    unit: str = "day"

    def __post_init__(self) -> None:
        get_days_per_unit(self.unit)
        if min(self.horizon, self.num_folds, self.max_eval) < 1:
            raise ConfigError("horizon, num_folds and max_eval must be at least 1")
        if not 0 <= self.adaptive_trials < self.max_eval:
            raise ConfigError(
                "an adaptive search must start from at least one drawn trial"
            )
        if self.adaptive_trials and self.metric != "smape":
            raise ConfigError("an adaptive search follows smape")
        if not 0 < self.interval_width < 1:
            raise ConfigError("interval_width must lie between 0 and 1")
        if self.metric not in METRICS or self.metric == "coverage":
            raise ConfigError(
                f"{self.metric!r} is not an error measure that can be minimised"
            )

    def run_params(self) -> dict[str, str]:
        """Return the parameters to log with a training run."""
        names = ["interval_width", "num_folds", "max_eval", "trial_timeout"]
        names += ["unit", "horizon"] if self.unit != "day" else []
        return {name: str(getattr(self, name)) for name in names}


@dataclass(frozen=True)
class ForecastWindow:
    """The `horizon` days or weeks after the period containing `origin`, the last day of history."""

    origin: date
    horizon: int = HORIZON
    unit: str = "day"

    def __post_init__(self) -> None:
        get_days_per_unit(self.unit)
        if self.horizon < 1:
            raise ConfigError("horizon must be at least 1")

    @property
    def step(self) -> int:
        return get_days_per_unit(self.unit)

    @property
    def first_day(self) -> date:
        return self.origin + timedelta(
            days=self.step - self.origin.weekday() % self.step
        )

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(days=self.step * (self.horizon - 1))


@dataclass(frozen=True)
class ModelSettings:
    """Metadata stored with a run's models so that they can be served by name alone."""

    config: SeriesConfig = SeriesConfig()
    end_date: date | None = None
    horizon: int = HORIZON
    interval_width: float = INTERVAL_WIDTH

    def window(
        self, origin: date | None = None, horizon: int | None = None
    ) -> ForecastWindow:
        """Return the forecast window used in training, optionally overriding origin or horizon."""
        if not (origin or self.end_date):
            raise ConfigError(
                "the models have no end date of their own; name the origin"
            )
        return ForecastWindow(
            origin or self.end_date, horizon or self.horizon, self.config.unit
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        payload = json.loads(json_str)
        config_dict = payload.pop("config")
        end_date = payload.pop("end_date")
        config = SeriesConfig(
            **config_dict | {"id_cols": tuple(config_dict["id_cols"])}
        )
        return cls(config, end_date and date.fromisoformat(end_date), **payload)
