"""Exceptions that a caller or job scheduler is expected to handle."""


class DemandflowError(Exception):
    """Base class for errors raised explicitly by this library."""


class ConfigError(DemandflowError):
    """A setting is missing or out of range."""


class SchemaError(DemandflowError):
    """A required DataFrame column is missing or has an unsupported type."""


class KeyViolationError(DemandflowError):
    """A write was rejected because of null or duplicate primary keys."""


class MissingTableError(DemandflowError):
    """A table was read before anything was written to it."""


class NoModelsTrainedError(DemandflowError):
    """Training produced no models."""


class NoCandidateError(DemandflowError):
    """The experiment does not exist or has no run eligible for promotion."""


class NoProductionModelError(DemandflowError):
    """The registered model has no version that can be served."""


class ForecastMismatchError(DemandflowError):
    """A served forecast differs from the one saved at training time."""


class UnknownModelError(DemandflowError):
    """A model URI or version was not found in the registry."""
