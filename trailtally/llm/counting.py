"""Exact corpus counts, with map-side pre-aggregation before the shuffle."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.rows import limit_arrow_batch_size

MAX_BUFFERED_ROWS = 2**19


def aggregate_counts(
    df: DataFrame,
    count_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    key_schema: str,
) -> DataFrame:
    """Return the total ``n`` per key. ``count_blocks`` maps a partition to small tables of key columns and ``n``."""
    schema = f"{key_schema}, n long"
    partial_counts = limit_arrow_batch_size(df).mapInArrow(
        lambda batches: _pre_aggregate_counts(count_blocks(batches)), schema
    )
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


def _pre_aggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Buffer partial counts and sum them by key, flushing when the buffer has too many distinct keys."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > MAX_BUFFERED_ROWS:
            buffer = [_sum_by_key(buffer)]
            if len(buffer[0]) > MAX_BUFFERED_ROWS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_by_key(buffer).to_batches()


def _sum_by_key(tables: list[pa.Table]) -> pa.Table:
    *keys, _ = column_names = tables[0].column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select([*keys, "n_sum"]).rename_columns(column_names)
