"""Tests that deduplication keeps each event's first delivery without shuffling non-duplicate events."""

import pytest

from tests.building import ago, make_event, create_events_df
from tests.comparing import sorted_rows
from tests.shuffling import collect_shuffle_metrics
from trailtally.operators.quality import deduplicate_by_event_id


@pytest.fixture
def deliveries(spark):
    unique_events = [make_event(_id=f"e{i:03d}", page="late") for i in range(300)]
    duplicate_events = [
        make_event(_id="e000", page="early", ingested_at=ago(days=1))
    ] * 2
    return create_events_df(
        spark, *unique_events, *duplicate_events, make_event(), make_event()
    )


def test_deduplication_shuffles_full_rows_only_for_duplicate_ids(deliveries):
    shuffle_metrics = collect_shuffle_metrics(deduplicate_by_event_id(deliveries))
    assert 0 < sum(count for columns, count in shuffle_metrics if "_id" in columns) <= 3


@pytest.mark.parametrize("words", [1, 2**19])
def test_saturated_bloom_filter_does_not_change_result(deliveries, monkeypatch, words):
    monkeypatch.setattr("trailtally.operators.screening.FILTER_WORDS", words)
    deduplicated_df = deduplicate_by_event_id(
        deliveries.union(deliveries.filter("_id >= 'e200'"))
    )
    other_expected_rows = [(f"e{i:03d}", "late", 1 + (i >= 200)) for i in range(1, 300)]
    assert sorted_rows(
        deduplicated_df.select("_id", "web.webPageDetails.name", "copies")
    ) == [("e000", "early", 3), *other_expected_rows]
