"""Exceptions that abort a job."""

from pyspark.sql import Row


class LakeError(RuntimeError):
    """Base class for errors that deliberately abort a stage, leaving downstream outputs unchanged."""


class MissingApiKeyError(LakeError):
    """No usable API key is configured for the provider."""


class AllFetchesFailedError(LakeError):
    """An extraction landed no payloads, so continuing would publish stale data as fresh."""


class QualityGateError(LakeError):
    """The raw history is empty or has too many invalid rows to publish. `audit` holds the counts and the verdict."""

    def __init__(self, audit: Row):
        super().__init__(
            f"quality gate '{audit.verdict}' tripped: "
            f"{audit.invalid_rows} of {audit.deduplicated_rows} readings are invalid"
        )
        self.audit = audit


class EmptySourceError(LakeError):
    """The clean layer is missing, holds no Parquet file or holds no row."""


class TableNotPublishedError(LakeError):
    """A table was requested before any job published it."""


class RowCountMismatchError(LakeError):
    """The target's row count does not match the source's."""
