"""Custom exceptions raised by the library."""


class MartwrightError(Exception):
    """Base class for all martwright exceptions."""


class MissingColumnsError(MartwrightError, ValueError):
    """A DataFrame is missing a column required by a table, key or declaration."""


class AmbiguousMergeError(MartwrightError):
    """Multiple source rows match the same target key, making the update ambiguous."""


class ChecksFailedError(MartwrightError):
    """A table failed the data quality checks required to publish it."""


class ReadOnlyRelationError(MartwrightError):
    """A write targeted a read-only source or an external table."""


class RelationExistsError(MartwrightError):
    """The target of a rename already exists."""
