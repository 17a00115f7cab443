"""Scheduled refresh of an incremental result from the events ingested since its last run."""

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, epoch_micros, timestamp_literal
from trailtally.incremental import IncrementalResult
from trailtally.sources import folders
from trailtally.sources.store import StoredTable

_BEGINNING = epoch_micros("0001-01-01")
_END = epoch_micros("9999-12-31")


class SourceRewrittenError(RuntimeError):
    """Raised when source files were rewritten and the already processed rows can no longer be identified."""


class _BatchCheckpoint(NamedTuple):
    """A batch's number, cumulative row count and ``ingested_at`` high-water mark, which together form its name."""

    number: int = 0
    rows: int = 0
    newest: int = _BEGINNING

    def __str__(self) -> str:
        return "_".join(map(str, self))


class ArrivalLog:
    """Log of the files consumed by one result, so new rows are processed regardless of their timestamps.

    Each batch records the ``ingested_at`` range it reads from every file. The log is written before the
    batch is applied, so a restart replays exactly the same rows even if more have arrived.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = StoredTable(spark, f"{folder}/consumed_files")

    def catch_up(
        self, result: IncrementalResult, events: DataFrame, until: Instant | None = None
    ) -> str:
        """Apply a Parquet table's unprocessed rows as one batch, which may be empty, and return the batch name.

        ``until`` limits the first batch to rows ingested before it; later calls with ``until`` add no new batch.
        """
        checkpoint, consumed_offsets = _BatchCheckpoint(), {}
        if last_batch := self._ledger.version():
            checkpoint, ranges = (
                _BatchCheckpoint(*map(int, last_batch.split("_"))),
                self._ledger.read().collect(),
            )
            result.apply(_filter_by_file_ranges(events, ranges), last_batch)
            if until is not None:
                return last_batch
            consumed_offsets = {file: end for file, _, end in ranges}

        files = events.inputFiles()
        resume_ts = _BEGINNING
        if consumed_offsets.keys() - set(files):
            resume_ts = _find_resume_timestamp(
                events,
                [file for file in files if file not in consumed_offsets],
                checkpoint,
            )
        end = _END if until is None else epoch_micros(until)
        ranges = [(file, consumed_offsets.get(file, resume_ts), end) for file in files]
        new_events = _filter_by_file_ranges(events, ranges)
        row_count, max_ingested_at = new_events.agg(
            F.count("*"), F.unix_micros(F.max("ingested_at"))
        ).first()
        batch = str(
            _BatchCheckpoint(
                checkpoint.number + 1,
                checkpoint.rows + row_count,
                max(checkpoint.newest, max_ingested_at or _BEGINNING),
            )
        )
        log_entries = pa.table(
            list(zip(*ranges)) or [[], [], []], ["file", "start", "end"]
        )
        self._ledger.replace(
            events.sparkSession.createDataFrame(
                log_entries, "file string, start long, end long"
            ),
            batch,
        )
        result.apply(new_events, batch)
        return batch


def _filter_by_file_ranges(
    events: DataFrame, ranges: list[tuple[str, int, int]]
) -> DataFrame:
    """Filter events to the given ``(file, start, end)`` ranges. The file path filter prunes all other files."""
    files_by_range = defaultdict(list)
    for file, start, end in ranges:
        if start < end:
            files_by_range[start, end].append(folders.as_metadata_path(file))
    path = F.col("_metadata.file_path")
    ingested_at = F.col("ingested_at")
    in_range = F.lit(False)
    for (start, end), files in files_by_range.items():
        in_range |= (
            path.isin(files)
            & (ingested_at >= timestamp_literal(start))
            & (ingested_at < timestamp_literal(end))
        )
    return events.filter(
        path.isin([file for files in files_by_range.values() for file in files])
        & in_range
    )


def _find_resume_timestamp(
    events: DataFrame, new_files: list[str], checkpoint: _BatchCheckpoint
) -> int:
    """Find the ``ingested_at`` to resume from in new files after consumed files have expired or been compacted."""
    if _filter_by_file_ranges(
        events, [(file, _BEGINNING, checkpoint.newest + 1) for file in new_files]
    ).isEmpty():
        return _BEGINNING
    if (
        events.filter(
            F.col("ingested_at") <= timestamp_literal(checkpoint.newest)
        ).count()
        == checkpoint.rows
    ):
        return checkpoint.newest + 1
    raise SourceRewrittenError(
        "The event files were rewritten with other rows; build the result in a new folder"
    )
