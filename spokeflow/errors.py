"""Exceptions for job failures that require user action."""


class SpokeflowError(Exception):
    """Base class for Spokeflow errors."""


class InsufficientDataError(SpokeflowError, ValueError):
    """Raised when the tables lack the data needed to train a model."""


class ModelNotFoundError(SpokeflowError, LookupError):
    """Raised when no saved model matches the requested name and version."""


class WriteConflictError(SpokeflowError, RuntimeError):
    """Raised when a concurrent writer does not release a table."""
