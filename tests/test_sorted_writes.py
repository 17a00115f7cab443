"""Tests that sorted writes split their input into partitions that fit in memory."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import append_parquet_file, ago, make_event
from trailtally.plans.ingestion import event_table_by_year
from trailtally.sources.store import write_parquet

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Raise the file open cost so that each small file counts as a full input partition.
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    return session


def test_sorted_write_limits_files_per_task_and_sorts_each_file_by_timestamp(
    session, tmp_path
):
    for file_index in range(6):
        append_parquet_file(
            tmp_path,
            "experience_events",
            [make_event(timestamp=ago(minutes=6 * n + file_index)) for n in range(10)],
        )
    original_max_bytes = session.conf.get(MAX_PARTITION_BYTES_KEY)
    event_table_by_year(session, str(tmp_path), output_dir=str(tmp_path))
    timestamps_per_file = [
        pq.read_table(file)["timestamp"].to_pylist()
        for file in tmp_path.glob("event_table_by_year/*/*.parquet")
    ]
    assert list(map(len, timestamps_per_file)) == [10] * 6 and all(
        timestamps == sorted(timestamps) for timestamps in timestamps_per_file
    )
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


@pytest.mark.parametrize("usual", ["1m", "1g"])
def test_failed_write_restores_max_partition_bytes(session, tmp_path, usual):
    session.conf.set(MAX_PARTITION_BYTES_KEY, usual)
    failing_df = session.range(1).withColumn(
        "value", F.raise_error("stopped for the test").cast("long")
    )
    with pytest.raises(PySparkException):
        write_parquet(failing_df, f"{tmp_path}/table", sort_by=["id"])
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == usual
