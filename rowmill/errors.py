"""Exceptions raised by the library."""


class RowmillError(Exception):
    """Base class for all rowmill exceptions."""


class SettingsError(RowmillError, ValueError):
    """A setting or argument is missing or invalid."""


class MissingTableError(RowmillError):
    """The table to read does not exist."""


class TableExistsError(RowmillError):
    """The save mode does not allow writing to an existing table."""


class WriteFailedError(RowmillError):
    """Spark or the underlying storage failed during a write."""


class SchemaMismatchError(RowmillError):
    """The rows to append do not match the target schema."""


class NoIdsError(RowmillError):
    """The target has rows but no ids, so there is no maximum id to continue from."""


class IdOverflowError(RowmillError):
    """A batch's ids overflow the data type of the target's id column."""


class ClaimConflictError(RowmillError):
    """A token's id reservation cannot be used without duplicating ids or changing its batch."""


class TallyError(RowmillError):
    """A rewrite produced an unexpected row count and was not committed."""
