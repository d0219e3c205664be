"""Exceptions that callers are expected to catch and handle."""


class TerraceError(Exception):
    """Base class for all Terrace errors."""


class ReconciliationError(TerraceError):
    """Raised when a rebuilt table does not match the live table."""


class DuplicateKeyError(TerraceError):
    """Raised when a merge source contains duplicate keys."""


class ValidationError(TerraceError):
    """Raised when a rule suite fails on a feed configured to stop on failure."""


class FeedStateError(TerraceError):
    """Raised when an operation is not allowed in the current state of the feed's tables."""


class FeedOnHoldError(FeedStateError):
    """Raised when a feed's captures and loads are blocked by a backfill."""
