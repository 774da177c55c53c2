"""Exceptions that are reported to the user as an error message instead of a stack trace."""


class ShelfcastError(Exception):
    """Base class for errors raised when a job cannot run on its input."""


class SchemaError(ShelfcastError):
    """A required column is missing or has the wrong type."""


class MissingInputError(ShelfcastError):
    """A snapshot, table, report or model is missing or incomplete."""


class NotEnoughDataError(ShelfcastError):
    """There are no rows to train on."""
