"""Materialized results that are updated incrementally from new rows.

Each class manages the tables under one folder and serves both nightly batch jobs and streams. State is
stored in Parquet with no watermark, so late-arriving rows are never dropped.
"""

from typing import Protocol

from pyspark.sql import DataFrame


class IncrementalResult(Protocol):
    """Interface for incremental results. Implementations expose their stored tables as attributes."""

    def apply(self, df: DataFrame, batch: str, /) -> None:
        """Apply a named batch. Idempotent, even when retried after an interruption at any point."""

    def read(self) -> DataFrame:
        """Return the current result."""
