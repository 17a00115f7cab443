"""Factories for test input rows. All ids, addresses and URLs used in the tests are synthetic."""

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trailtally.functions.clock import instant
from trailtally.plans.defaults import AS_OF
from trailtally.schemas import (
    EVENT_SCHEMA,
    FEED_SCHEMA,
    PROFILE_SCHEMA,
    QUERY_LOG_SCHEMA,
    TABLE_SCHEMAS,
)

NOW = AS_OF.replace(tzinfo=None)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(text):
    """Parse a timestamp into a naive UTC datetime, matching the output of ``comparing.rows``."""
    return instant(text).replace(tzinfo=None)


def ago(**duration):
    return NOW - timedelta(**duration)


def identities(**namespaces):
    """Build an identity map from a single id or a list of ids per namespace."""
    ids_by_namespace = {
        name: [ids] if isinstance(ids, str) else ids
        for name, ids in namespaces.items()
        if ids is not None
    }
    return {
        name: [{"id": value, "primary": False} for value in ids]
        for name, ids in ids_by_namespace.items()
    }


def make_event(ecid="v", timestamp=NOW, **fields):
    """Build a nested event row from flat fields. A field named after a top-level column overrides that column."""

    def pop_field(name):
        return fields.pop(name, None)

    marketing = {
        f"utm{tag.title()}": pop_field(tag)
        for tag in ("source", "medium", "campaign", "content")
    }
    row = {
        "_id": None,
        "timestamp": timestamp,
        "eventType": "web.pageView",
        "identityMap": identities(ECID=ecid, CRMID=pop_field("crmid")),
        "device": {"type": pop_field("device_type")},
        "channel": {"typeAtSource": pop_field("via")},
        "web": {
            "webPageDetails": {"name": pop_field("page")},
            "webReferrer": {"URL": pop_field("referrer")},
        },
        "placeContext": {"geo": {"countryCode": pop_field("country")}},
        "environment": None,
        "_myorg": {"eventName": pop_field("name"), "marketing": marketing},
        "_acp_year": timestamp and timestamp.year,
        "ingested_at": timestamp or NOW,
    }
    assert fields.keys() <= row.keys()
    return row | fields


def make_registration(ecid="v", timestamp=NOW, **fields):
    return make_event(
        ecid,
        timestamp,
        eventType="web.formFilledOut",
        name="user_registration",
        **fields,
    )


def make_form_start(ecid="v", timestamp=NOW, **fields):
    return make_event(
        ecid, timestamp, eventType="web.formStarted", name="user_registration", **fields
    )


def make_profile(profile_id=1, updated_at=NOW, **namespaces):
    return {
        "profile_id": profile_id,
        "updated_at": updated_at,
        "identityMap": identities(**namespaces),
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_events_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table(rows, EVENT_SCHEMA), EVENT_SCHEMA)


def create_profiles_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table(rows, PROFILE_SCHEMA), PROFILE_SCHEMA)


def create_feed_df(spark, *payloads):
    rows = [
        {"line_id": line_id, "received_at": NOW, "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(make_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def create_query_log_df(spark, *sql_texts):
    rows = [
        {"query_id": query_id, "sql": text, "submitted_at": NOW}
        for query_id, text in enumerate(sql_texts)
    ]
    return spark.createDataFrame(
        make_arrow_table(rows, QUERY_LOG_SCHEMA), QUERY_LOG_SCHEMA
    )


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to an input table, with a later modification time than the existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".writing"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table_name]), temp_path)
    os.utime(temp_path, (AS_OF.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:03d}.parquet")
