"""Exception types and error formatting for sync runs."""

from py4j.protocol import Py4JJavaError


class SyncError(Exception):
    """A table cannot be loaded in its current state."""


class InvalidWatermarkError(SyncError):
    """A saved watermark cannot be parsed as the cursor column's type."""


class InvalidMergeKeyError(SyncError):
    """A merge key has null or duplicate values, so it does not uniquely identify rows."""


class ScopeError(ValueError):
    """A request specifies no source, or a source or table that is not being synced."""


class ConfigError(ValueError):
    """A setting is missing or invalid."""


def describe_error(error: Exception) -> str:
    """Format an error for logging. For Java errors, return the root cause without a stack trace."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        return cause.toString()
    return f"{type(error).__name__}: {error}"
