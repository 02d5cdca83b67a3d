"""Exceptions raised when a job's input or output fails validation."""

from pyspark.sql import DataFrame


class InvalidInput(ValueError):
    """An argument or input table is invalid."""


class AuditFailed(RuntimeError):
    """A result violates an invariant, such as a cluster containing a pair below the threshold."""


class DownloadFailed(RuntimeError):
    """The tracker did not return a complete search result."""


def require_columns(df: DataFrame, label: str, *columns: str) -> None:
    """Raise ``InvalidInput`` if ``df`` is missing any of the required columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInput(f"{label} lacks the columns {missing}; it has {df.columns}")
