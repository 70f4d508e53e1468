"""Exceptions that callers may want to handle."""


class BadInputError(ValueError):
    """Raised when a job encounters input it cannot load, before anything is written."""


class PublishError(RuntimeError):
    """Raised when a table read back from a database does not match what was written."""
