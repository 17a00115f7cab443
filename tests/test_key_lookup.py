"""Tests for looking up a batch's keys in a much larger table."""

import pytest

from tests.comparing import sorted_rows
from tests.shuffling import collect_shuffle_metrics
from trailtally.operators.keyed import build_key_filter, mark_unseen
from trailtally.operators.skew import BROADCAST_SETTING


def test_stored_keys_absent_from_batch_are_not_shuffled(spark):
    session = spark.newSession()
    for config_key in (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(config_key, "-1")
    flagged_df = mark_unseen(session.range(-50, 50), session.range(50_000), ["id"])
    assert sum(count for _, count in collect_shuffle_metrics(flagged_df)) < 1_000
    assert sorted_rows(flagged_df) == [(key, key < 0) for key in range(-50, 50)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("kind", ["int", "long"])
def test_key_filter_matches_null_keys_and_narrower_key_types(spark, kind):
    batch_df = spark.range(3).selectExpr(f"CAST(nullif(id, 0) AS {kind}) AS key")
    stored_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "id")
    assert sorted_rows(build_key_filter(batch_df, ["key"])(stored_df), "id") == [
        (0,),
        (1,),
        (2,),
    ]
