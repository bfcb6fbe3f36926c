"""Custom exceptions raised by jobs."""


class NotFound(LookupError):
    """The requested table or database does not exist."""


class LoadMismatchError(RuntimeError):
    """The number of objects written for a file does not match the count in its report."""


class PartialLoadError(ValueError):
    """A load for an already merged month is missing that month's previously merged rows."""
