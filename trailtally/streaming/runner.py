"""Streaming query helpers for incrementally updating stored results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trailtally.functions.clock import timestamp_literal
from trailtally.incremental import IncrementalResult
from trailtally.sources import folders
from trailtally.sources.store import StoredTable, is_stored_table

COMPACTION_INTERVAL_BATCHES = 50


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a stream with the given schema."""
    if is_stored_table(spark, path):
        raise ValueError(
            f"A stream over {path} would also read its superseded and unfinished writes"
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, _, file_name = folders.escape_glob(path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def start_incremental_query(
    result: IncrementalResult,
    stream_df: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
    compact_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to ``result``.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise, it
    processes all available input and terminates, and the next run resumes from the checkpoint. Batch IDs
    come from ``checkpoint_dir``, so that directory and the result's tables must be kept or dropped together.
    """
    tables = [
        table for table in vars(result).values() if isinstance(table, StoredTable)
    ]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        result.apply(batch_df, f"stream-{batch_id}")
        if (batch_id + 1) % compact_every == 0:
            for table in filter(StoredTable.is_worth_compacting, tables):
                table.compact()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(apply_batch).start()


def await_with_periodic_callback(
    spark: SparkSession,
    query: StreamingQuery,
    every: str | None,
    callback: Callable[[], None],
) -> None:
    """Wait for a query to terminate, calling ``callback`` at each interval and once after it finishes.

    The callback is timer-driven because Spark runs no micro-batches unless new files arrive.
    """
    try:
        if every is not None:
            (interval_micros,) = (
                spark.range(1)
                .select(
                    F.unix_micros(timestamp_literal(0) + F.lit(every).cast("interval"))
                )
                .first()
            )
            while not query.awaitTermination(max(1, interval_micros // 10**6)):
                callback()
        query.awaitTermination()
    finally:
        query.stop()
    callback()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
