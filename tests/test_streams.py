"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pytest
from tests.building import (
    NOW,
    ONE_MICROSECOND,
    append_parquet_file,
    ago,
    make_event,
    create_events_df,
)
from tests.comparing import assert_same_result, query, rows, sorted_rows
from trailtally.incremental.activity import LastActivity
from trailtally.plans import streams
from trailtally.plans.locations import load_events
from trailtally.plans.sql import load_statement
from trailtally.schemas import EVENT_SCHEMA
from trailtally.sources.store import StoredTable
from trailtally.streaming.live import LateOrFutureEvents, start_live_view
from trailtally.streaming.runner import await_all, start_incremental_query, read_stream

STREAM_NAMES = [name for name in vars(streams) if name.startswith("stream_")]
ONE_FILE_AT_A_TIME = streams.TriggerConfig(files_per_batch=1)


def test_live_view_quarantines_late_and_future_events_and_evicts_expired_state(
    spark, tmp_path
):
    delays = {
        "at once": timedelta(),
        "just in time": timedelta(hours=2),
        "late": timedelta(hours=2) + ONE_MICROSECOND,
        "ahead": -ONE_MICROSECOND,
    }
    append_parquet_file(
        tmp_path,
        "experience_events",
        [make_event(f"old{i}", ago(days=1)) for i in range(50)],
    )
    append_parquet_file(
        tmp_path,
        "experience_events",
        [
            make_event(_id=event_id, ingested_at=NOW + delay)
            for event_id, delay in delays.items()
        ],
    )
    stream = read_stream(
        spark, f"{tmp_path}/experience_events.parquet", EVENT_SCHEMA, files_per_batch=1
    )
    count_query, quarantine_query = start_live_view(stream, f"{tmp_path}/out")
    await_all(count_query, quarantine_query)
    assert sorted_rows(LateOrFutureEvents(spark, f"{tmp_path}/out").read(), "_id") == [
        ("ahead",),
        ("late",),
    ]
    assert count_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_live_view_logs_counts_dropped_from_out_of_order_files(spark, tmp_path, caplog):
    for ts in (NOW, NOW, ago(days=1)):
        append_parquet_file(tmp_path, "experience_events", [make_event(timestamp=ts)])
    streams.stream_live_visitors(
        spark, str(tmp_path), pace=streams.TriggerConfig(files_per_batch=1)
    )
    assert "1 visitor counts arrived out of their stored order" in caplog.text


def test_year_partitioned_directory_can_be_streamed(spark, awkward_dir, tmp_path):
    load_events(spark, awkward_dir).write.parquet(
        f"{tmp_path}/experience_events.parquet", partitionBy="_acp_year"
    )
    expected = query(awkward_dir, load_statement("stream_live_visitors"))
    assert_same_result(streams.stream_live_visitors(spark, str(tmp_path)), expected)


def test_read_stream_rejects_stored_table(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(create_events_df(spark, make_event()))
    with pytest.raises(ValueError, match="superseded"):
        read_stream(spark, str(tmp_path), EVENT_SCHEMA)


def test_running_query_processes_new_files_and_compacts_tables(spark, tmp_path):
    append_parquet_file(tmp_path, "experience_events", [make_event("a")])
    activity = LastActivity(spark, f"{tmp_path}/out")
    stream = read_stream(spark, f"{tmp_path}/experience_events.parquet", EVENT_SCHEMA)
    streaming_query = start_incremental_query(
        activity, stream, f"{tmp_path}/checkpoint", every="1 second", compact_every=2
    )
    try:
        streaming_query.processAllAvailable()
        append_parquet_file(tmp_path, "experience_events", [make_event("a")])
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert rows(activity.read(), "ecid", "total_events") == [("a", 2)]
    assert len(activity.visitors.current_folders()) == 1
