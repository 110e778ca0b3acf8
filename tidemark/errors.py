"""Errors that callers are expected to handle."""


class TidemarkError(Exception):
    """Base class for this library's errors."""


class NotFoundError(TidemarkError):
    """The named table or sync does not exist, or was dropped."""


class UnsafeOperationError(TidemarkError):
    """The operation would lose or duplicate data, so nothing was changed."""


class ConflictError(TidemarkError):
    """A concurrent writer committed first. Nothing was published and the operation can be retried."""


class OutOfSyncError(TidemarkError):
    """A target that must match its source has diverged from it."""
