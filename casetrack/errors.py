"""Custom exceptions raised by casetrack."""

from collections.abc import Iterable


class CasetrackError(Exception):
    """Base class for all casetrack exceptions."""


class MissingTableError(CasetrackError):
    """Raised when a table, or one of its disease partitions, has never been published."""


class UnreadableTableError(CasetrackError):
    """Raised when a published table is corrupt, incomplete or in the middle of a swap."""


class MissingColumnsError(CasetrackError):
    """Raised when a table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = tuple(sorted(columns))
        super().__init__(f"missing columns: {', '.join(self.columns)}")


class RunFailedError(CasetrackError):
    """Raised when a job fails to update one or more of its tables."""
