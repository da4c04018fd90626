"""Exceptions raised when data fails validation. Nothing is published after one is raised."""


class DataQualityError(Exception):
    """Base class for the library's data quality errors."""


class ConstraintError(DataQualityError):
    """Raised when a required value is missing or a key is duplicated."""


class RejectedFileError(DataQualityError):
    """Raised when a strict load encounters a file with an invalid line."""


class ReconciliationError(DataQualityError):
    """Raised when a job's output row counts do not reconcile with its input."""
