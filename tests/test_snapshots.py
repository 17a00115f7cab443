"""Tests for key-based table diffs, upserts and push/pull sync."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_profile, create_profiles_df
from tests.comparing import sort_nulls_first, rows, sorted_rows
from trailtally.operators.keyed import (
    content_diff,
    keyed_pull,
    keyed_upsert,
    snapshot_diff,
)
from trailtally.sources import sync
from trailtally.sources.readers import read_table

SCHEMA = pa.schema({"region": pa.string(), "code": pa.int64(), "version": pa.int64()})
KEYS = ["region", "code"]

snapshots = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a"]),
        st.sampled_from([None, 1, 2]),
        st.integers(0, 5),
    )
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def table(spark, values):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in values], SCHEMA)
    )


def newest(values):
    return {
        (region, code): version for region, code, version in sort_nulls_first(values)
    }


@few_examples
@given(source=snapshots, target=snapshots)
def test_snapshot_diff_assigns_one_status_per_key(spark, source, target):
    source_keys = newest(source).keys()
    target_keys = newest(target).keys()
    keys_by_status = {
        "MATCH": source_keys & target_keys,
        "NEW": source_keys - target_keys,
        "MISSING": target_keys - source_keys,
    }
    expected = [
        (*key, status) for status, keys in keys_by_status.items() for key in keys
    ]
    assert sorted_rows(
        snapshot_diff(table(spark, source), table(spark, target), KEYS)
    ) == sort_nulls_first(expected)


@few_examples
@given(source=snapshots, target=snapshots)
def test_upsert_overwrites_target_even_when_source_is_older(spark, source, target):
    source_versions = newest(source)
    target_versions = newest(target)
    actions = {
        key: "updated" if key in target_versions else "created"
        for key in source_versions
    }
    expected = sort_nulls_first(
        [
            (*key, version, actions.get(key))
            for key, version in (target_versions | source_versions).items()
        ]
    )
    args = (table(spark, source), table(spark, target), KEYS, ["version"])
    assert sorted_rows(keyed_upsert(*args)) == expected
    assert sorted_rows(keyed_pull(*args)) == [row[:-1] for row in expected]


def test_content_diff_ignores_map_key_order_but_not_array_order(spark):
    source = create_profiles_df(
        spark, make_profile(1, ECID="v", CRMID="c"), make_profile(2, ECID=["v", "w"])
    )
    target = create_profiles_df(
        spark, make_profile(1, CRMID="c", ECID="v"), make_profile(2, ECID=["w", "v"])
    )
    assert sorted_rows(content_diff(source, target, ["profile_id"])) == [
        (1, "MATCH", ""),
        (2, "CHANGED", "identityMap"),
    ]


def test_repeated_in_place_push_only_changes_action_to_updated(spark, tmp_path):
    source = table(spark, [("a", 1, 1)])
    target_path = str(tmp_path)
    assert sorted_rows(
        sync.push(source, table(spark, [("b", 1, 1)]), KEYS, target_path)
    ) == [
        ("a", 1, 1, "created"),
        ("b", 1, 1, None),
    ]
    sync.push(source, read_table(spark, target_path), KEYS, target_path)
    assert sorted_rows(read_table(spark, target_path)) == [
        ("a", 1, 1, "updated"),
        ("b", 1, 1, None),
    ]


def test_push_logs_error_for_empty_source(spark, tmp_path, caplog):
    result = sync.push(
        table(spark, []), table(spark, [("b", 1, 1)]), KEYS, str(tmp_path)
    )
    assert rows(result) == [("b", 1, 1, None)]
    assert [
        record.levelname
        for record in caplog.records
        if "source is empty" in record.message
    ] == ["ERROR"]


def test_upsert_rejects_existing_action_column(spark):
    conflicting_df = table(spark, [("a", 1, 1)]).withColumnRenamed("version", "action")
    with pytest.raises(ValueError, match="action"):
        keyed_upsert(conflicting_df, conflicting_df, KEYS)
