"""Exceptions that abort a job."""


class RowCountMismatchError(RuntimeError):
    """A job's output row count did not match its input, so it aborted before committing."""


class ConcurrentModificationError(RuntimeError):
    """Another writer modified the partitions while a job was processing them."""
