"""Tests for the staged events table that saved queries read."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.building import NOW, append_parquet_file, ago, make_event
from tests.comparing import rows
from trailtally.plans.locations import table_path
from trailtally.schemas import EVENT_SCHEMA, EVENT_TABLE
from trailtally.sources.sql_session import ReadOnlySql

NUM_FILES = 6
SELECT_ALL_EVENTS = f"SELECT * FROM {EVENT_TABLE}"


def create_sql_session(spark, data_dir, events):
    for file_index in range(NUM_FILES):
        append_parquet_file(data_dir, EVENT_TABLE, events[file_index::NUM_FILES])
    sql = ReadOnlySql(spark, {EVENT_TABLE: table_path(str(data_dir), EVENT_TABLE)}, NOW)
    # Raise the file open cost so that each small file counts as a full input partition.
    sql.query("SELECT 1").sparkSession.conf.set(
        "spark.sql.files.openCostInBytes", "16m"
    )
    return sql


def read_rows_per_file(spark, sql, *columns):
    return [
        rows(spark.read.parquet(file), *columns)
        for file in sql.query(SELECT_ALL_EVENTS).inputFiles()
    ]


def test_outlier_years_do_not_create_a_small_file_per_input_file(spark, tmp_path):
    years = (1970, 2032, 2033, None)
    outlier_events = [
        make_event(_acp_year=year) for year in years for _ in range(NUM_FILES)
    ]
    sql = create_sql_session(
        spark,
        tmp_path,
        outlier_events + [make_event(timestamp=ago(minutes=n)) for n in range(120)],
    )
    with sql.staged_events([]):
        assert len(sql.query(SELECT_ALL_EVENTS).inputFiles()) <= NUM_FILES + len(years)
        assert sql.query(SELECT_ALL_EVENTS).count() == 144


def test_staged_files_are_range_partitioned_and_sorted_by_type_and_timestamp(
    spark, tmp_path
):
    events = [
        make_event(timestamp=ago(minutes=n), eventType=event_type)
        for event_type in ("b", "c", "a")
        for n in range(40)
    ]
    sql = create_sql_session(spark, tmp_path, events)
    with sql.staged_events(["eventType"]):
        rows_per_file = sorted(read_rows_per_file(spark, sql, "eventType", "timestamp"))
    assert all(file_rows == sorted(file_rows) for file_rows in rows_per_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rows_per_file)
    )


def test_events_with_same_type_and_timestamp_are_distributed_across_tasks(
    spark, tmp_path
):
    sql = create_sql_session(
        spark, tmp_path, [make_event(_id=str(n)) for n in range(120)]
    )
    with sql.staged_events([]):
        assert (
            list(map(len, read_rows_per_file(spark, sql, "timestamp")))
            == [20] * NUM_FILES
        )


@pytest.mark.parametrize("copies", [0, 2])
def test_staging_preserves_nulls_and_duplicates(spark, tmp_path, copies):
    events = [
        make_event(),
        make_event(timestamp=None),
        make_event(eventType=None),
        make_event(device=None),
        make_event(_acp_year=1970),
    ]
    sql = create_sql_session(spark, tmp_path, events * copies)
    json_query = f"SELECT to_json(struct(*)) FROM {EVENT_TABLE}"
    expected_counts = Counter(rows(sql.query(json_query)))
    with sql.staged_events(EVENT_SCHEMA.names):
        assert Counter(rows(sql.query(json_query))) == expected_counts
    assert expected_counts.total() == len(events) * copies
