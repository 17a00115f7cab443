"""Tests for parsing and loading raw feed messages. The corrupt messages are synthetic."""

import json

from pyspark.sql import functions as F

from tests.building import at, create_feed_df
from tests.comparing import assert_same_result, query, rows, sorted_rows
from trailtally.operators.events import flatten_events
from trailtally.plans import ingestion
from trailtally.plans.locations import load_events
from trailtally.plans.sql import load_statement
from trailtally.schemas import payload_schema
from trailtally.sources.feed import select_valid_events, parse_feed
from trailtally.sources.readers import read_table
from trailtally.sources.store import open_table


def message(**fields):
    return json.dumps({"_id": "e", "timestamp": "2024-01-04T10:00:00Z"} | fields)


def test_parse_feed_assigns_first_matching_status(spark):
    valid_payload = message()
    bad_timestamps = [
        None,
        1704362400,
        "",
        "2024-01-04",
        "2024-01-04 10:00:00Z",
        "2024-01-04T10:00:00",
        "2024-1-4T10:00:00Z",
    ]
    bad_timestamps += [
        "2024-02-30T10:00:00Z",
        "2024-01-04T10:00:60Z",
        "2024-01-04T10:00:00.1234567Z",
    ]
    bad_timestamps += [
        "2024-01-04T10:00:00+0100",
        "2024-01-04T10:00:00+25:00",
        "2024-01-04T10:00:00z",
    ]
    cases = {
        "malformed": [
            None,
            "",
            "null",
            "1",
            '"{}"',
            f"[{valid_payload}]",
            valid_payload[:-1],
            valid_payload.replace('"', "'"),
        ]
        + [
            valid_payload + suffix
            for suffix in (valid_payload, f",{valid_payload}", "]", "}", ',"0"]', " x")
        ],
        "missing_id": [
            "{}",
            message(_id=""),
            message(_id=5),
            message(_id=["e"]),
            '{"_ID": "e", "x": {"_id": "e"}}',
        ],
        "bad_timestamp": [message(timestamp=value) for value in bad_timestamps],
        "loaded": [
            valid_payload,
            f"\t{valid_payload}\r\n",
            message(timestamp="2024-02-29T23:59:59.999999-00:00"),
            message(x=10**60),
        ],
    }
    expected = [
        (payload, status) for status, payloads in cases.items() for payload in payloads
    ]
    parsed = sorted_rows(
        parse_feed(create_feed_df(spark, *(payload for payload, _ in expected))),
        "line_id",
        "status",
    )
    assert [(expected[line_id][0], status) for line_id, status in parsed] == expected


def test_schema_mismatch_in_one_field_does_not_affect_other_fields(spark):
    payload = message(
        timestamp="2024-01-01T00:30:00+01:00",
        identityMap={
            "CRMID": {"id": "c"},
            "ECID": [{"id": "vé\n", "primary": "yes"}, 7],
        },
        device=["tv"],
        eventType={"a": 1},
        web={"webReferrer": "x", "webPageDetails": {"name": "home"}},
    )
    events_df = flatten_events(
        select_valid_events(parse_feed(create_feed_df(spark, payload)))
    )
    columns = (
        "event_ts",
        "partition_year",
        "ecid",
        "is_primary_ecid",
        "crmid",
        "device_type",
        "event_type",
        "page",
    )
    assert rows(events_df, *columns) == [
        (at("2023-12-31 23:30"), 2023, "vé\n", None, None, None, None, "home")
    ]
    assert rows(
        select_valid_events(parse_feed(create_feed_df(spark, payload))), "device"
    ) == [(None,)]


def test_events_round_trip_through_json_feed(spark, awkward_dir):
    source_df = (
        load_events(spark, awkward_dir)
        .filter("_id != '' AND timestamp IS NOT NULL")
        .select(*payload_schema().names)
    )
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    event_struct = F.struct(*source_df.columns)
    payloads = [
        payload
        for (payload,) in rows(source_df.select(F.to_json(event_struct, options)))
    ]
    loaded_df = select_valid_events(parse_feed(create_feed_df(spark, *payloads)))
    sorted_keys_json = F.to_json(F.to_variant_object(event_struct))
    assert sorted_rows(loaded_df.select(sorted_keys_json)) == sorted_rows(
        source_df.select(sorted_keys_json)
    )


def test_load_and_merge_are_idempotent_after_compaction(spark, awkward_dir, tmp_path):
    statuses_sql = (
        f"({load_statement('event_feed_load')}) JOIN event_feed USING (line_id)"
    )
    expected_rejected = query(
        awkward_dir,
        f"SELECT line_id, payload, status AS reason FROM {statuses_sql} WHERE status <> 'loaded'",
    )
    for job in (ingestion.event_feed_load, ingestion.event_feed_merge):
        job(spark, awkward_dir, str(tmp_path))
        open_table(spark, f"{tmp_path}/{job.__name__}/events").compact()
        assert_same_result(
            job(spark, awkward_dir, str(tmp_path)),
            query(awkward_dir, load_statement(job.__name__)),
        )
        assert_same_result(
            read_table(spark, f"{tmp_path}/{job.__name__}/quarantine").drop(
                "received_at"
            ),
            expected_rejected,
        )
