"""Exceptions and warnings raised by jobs."""


class BurdenhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingSource(BurdenhouseError):
    """A required source has no files."""


class MalformedRowsError(BurdenhouseError):
    """A strict run found rows whose measure or year cannot be parsed."""


class SchemaMismatchError(BurdenhouseError):
    """An input does not match its declared schema."""


class ConstraintViolationError(BurdenhouseError):
    """Rows violate a warehouse constraint, so nothing was published."""


class RejectedLoadWarning(BurdenhouseError, UserWarning):
    """A query returned no rows because its load violated a constraint."""


class StoreError(BurdenhouseError):
    """A storage location is missing or in an unexpected state."""


class ConvergenceError(BurdenhouseError):
    """An iterative fit did not converge within the iteration limit."""
