"""Errors that callers are expected to handle."""


class WordweirError(Exception):
    """Base class for all wordweir errors."""


class MalformedStoreError(WordweirError):
    """Raised when a stored offset or counter required by a job is not a valid number."""


class IncompatibleLocationError(WordweirError):
    """Raised when a location contains tables written by a different job type or with incompatible settings."""


class ConcurrentCommitError(WordweirError):
    """Raised when another writer committed to the same location first."""
