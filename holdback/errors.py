"""Exceptions for user-facing job failures."""


class HoldbackError(Exception):
    """Base class for errors that the user can fix."""


class InputError(HoldbackError):
    """A required table, column or file is missing."""


class DatabaseError(HoldbackError):
    """A connection to the ledger database or a SQL statement failed."""


class SheetLimitError(HoldbackError):
    """A worksheet would exceed the file format's row limit."""


class SettingsError(HoldbackError):
    """A setting is missing, unknown or out of range."""
