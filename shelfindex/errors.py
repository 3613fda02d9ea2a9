"""Exceptions for missing or invalid inputs."""


class ShelfIndexError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInput(ShelfIndexError):
    """A required table, column, period or file is missing."""


class MissingBaseMonthError(ShelfIndexError):
    """A series cannot be indexed because it has no row for the base month."""


class MonthNotReportableError(ShelfIndexError):
    """A monthly report cannot be generated; the message gives the reason."""


class UnmanagedDirectoryError(ShelfIndexError):
    """An output would overwrite files that this package did not write."""
