"""Exceptions raised when a job fails because of its data or configuration."""


class CareflowError(Exception):
    """Base class for all careflow exceptions."""


class MissingDataError(CareflowError):
    """Raised when a source, requested period or stored table is missing."""


class DataQualityError(CareflowError):
    """Raised when data exists but is invalid and cannot be loaded."""


class ModelError(CareflowError):
    """Raised when the data is insufficient or unsuitable for the requested model."""


class ConfigurationError(CareflowError):
    """Raised when the session configuration or job arguments are invalid or unsafe."""
