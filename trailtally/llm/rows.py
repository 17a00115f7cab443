"""Stream the rows of a partition through Python, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROWS_PER_CHUNK = 256
_ROW_OVERHEAD_BYTES = 256


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's ``BATCH_SETTING`` to ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged.

    Several copies of each text batch are held outside the executor's heap, and Spark's default is 16 times as large.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` once per partition with its rows as tuples, in order. It must yield tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return limit_arrow_batch_size(df).mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        schema,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_CHUNK).columns
                )
            )


def _rows_to_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
