"""Tests for sketch-based estimates and sampling against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import NOW, make_event, create_events_df
from tests.comparing import query, rows
from trailtally.operators import sketches
from trailtally.operators.events import flatten_events, sample_visitors
from trailtally.plans import acquisition, engagement, ingestion, retention
from trailtally.plans.locations import load_events
from trailtally.plans.sql import load_statement
from trailtally.sources.readers import read_events


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def read_flattened_events(data_dir, *columns):
    return rows(query(data_dir, load_statement("event_rows")), *columns)


def test_approx_active_users_are_within_tolerance_per_day_week_and_month(
    spark, data_dir
):
    ecids_by_group = defaultdict(list)
    for ecid, event_ts, channel in read_flattened_events(
        data_dir, "ecid", "event_ts", "channel"
    ):
        if ecid is not None and event_ts is not None:
            day = event_ts.date()
            period_starts = {
                "day": day,
                "week": day - timedelta(days=day.weekday()),
                "month": day.replace(day=1),
            }
            for grain, period_start in period_starts.items():
                ecids_by_group[grain, period_start, channel].append(ecid)
    actual = {
        row[:3]: row[3:]
        for row in rows(engagement.approx_active_users(spark, data_dir))
    }
    assert actual == {
        key: (pytest.approx(len(set(ecids)), rel=0.03), len(ecids))
        for key, ecids in ecids_by_group.items()
    }


def test_audience_overlap_lists_every_pair_of_sources(spark, data_dir):
    audiences = defaultdict(set)
    for ecid, source in read_flattened_events(data_dir, "ecid", "utm_source"):
        if ecid is not None and source is not None:
            audiences[source].add(ecid)
    assert sorted(rows(acquisition.approx_audience_overlap(spark, data_dir))) == [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]


def test_sketch_estimates_stay_accurate_at_high_cardinality(spark):
    def create_audience_df(source, first_id, last_id):
        identity = F.struct(
            F.col("number").cast("string").alias("id"), F.lit(True).alias("primary")
        )
        numbered_df = create_events_df(spark, make_event(source=source)).withColumn(
            "number", F.explode(F.sequence(F.lit(first_id), F.lit(last_id)))
        )
        return numbered_df.withColumn(
            "identityMap", F.create_map(F.lit("ECID"), F.array(identity))
        )

    events_df = create_audience_df("a", 1, 200_000).union(
        create_audience_df("b", 150_001, 300_000)
    )
    ((_, _, union_size, intersection_size),) = rows(
        sketches.approx_audience_overlap(events_df)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (300_000, 50_000), abs=9_000
    )
    daily_sketches_df = sketches.daily_visitor_sketches(events_df)
    assert len(rows(daily_sketches_df, "sketch")[0][0]) < 20_000
    assert (
        rows(sketches.approx_active_users(daily_sketches_df), "approx_users")
        == [(pytest.approx(300_000, rel=0.03),)] * 3
    )


def test_return_gap_percentiles_are_within_rank_error_bounds(spark, data_dir):
    channels_by_ecid_and_ts = defaultdict(set)
    for ecid, event_ts, channel in read_flattened_events(
        data_dir, "ecid", "event_ts", "channel"
    ):
        if ecid is not None and event_ts is not None and event_ts < NOW:
            channels_by_ecid_and_ts[ecid, event_ts] |= {channel} - {None}
    gaps_by_channel = defaultdict(list)
    for (prev_ecid, prev_ts), (next_ecid, next_ts) in pairwise(
        sorted(channels_by_ecid_and_ts)
    ):
        if prev_ecid == next_ecid and next_ts - prev_ts > timedelta(minutes=30):
            gaps_by_channel[
                min(channels_by_ecid_and_ts[next_ecid, next_ts], default=None)
            ].append((next_ts - prev_ts).total_seconds())

    actual = rows(retention.approx_return_gaps(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        channel: len(gaps) for channel, gaps in gaps_by_channel.items()
    }
    for channel, gap_count, *estimates in actual:
        sorted_gaps = sorted(gaps_by_channel[channel])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.001) * gap_count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * gap_count) + 1, gap_count)
            assert sorted_gaps[min_rank - 1] <= estimate <= sorted_gaps[max_rank - 1]


def test_top_referrers_match_exact_counts_meeting_min_share(spark, data_dir):
    referrer_counts = Counter(
        url
        for (url,) in read_flattened_events(data_dir, "referrer_url")
        if url is not None
    )
    expected = {
        url: count
        for url, count in referrer_counts.items()
        if count >= 0.002 * referrer_counts.total()
    }
    assert dict(rows(acquisition.approx_top_referrers(spark, data_dir))) == expected


def test_top_referrers_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    long_tail_events = [make_event(referrer=f"rare{i}") for i in range(1_900)]
    events_df = create_events_df(
        spark,
        *[make_event(referrer="")] * 100,
        *long_tail_events,
        make_event(referrer=None),
    ).repartition(7)
    assert rows(sketches.approx_top_referrers(events_df, min_share=0.05)) == [("", 100)]


def test_visitor_sample_writes_full_histories_for_about_ten_percent_of_visitors(
    spark, data_dir, tmp_path
):
    event_counts = Counter(
        ecid for (ecid,) in read_flattened_events(data_dir, "ecid") if ecid is not None
    )
    sampled_counts = dict(
        rows(ingestion.visitor_sample(spark, data_dir, output_dir=str(tmp_path)))
    )
    assert sampled_counts.items() <= event_counts.items()
    assert abs(len(sampled_counts) - 0.1 * len(event_counts)) <= math.sqrt(
        len(event_counts)
    )
    assert read_events(spark, f"{tmp_path}/visitor_sample").count() == sum(
        sampled_counts.values()
    )


def test_visitor_sample_depends_only_on_visitor_id(spark, awkward_dir):
    def collect_ecids(df):
        return set(rows(flatten_events(df), "ecid"))

    events_df = load_events(spark, awkward_dir)
    page_views_df = events_df.filter("eventType = 'web.pageView'").repartition(5)
    assert collect_ecids(sample_visitors(page_views_df, 0.3)) == collect_ecids(
        sample_visitors(events_df, 0.3)
    ) & collect_ecids(page_views_df)
    assert collect_ecids(sample_visitors(events_df, 0.1)) < collect_ecids(
        sample_visitors(events_df, 0.3)
    )


@pytest.mark.parametrize(
    "job",
    [
        engagement.approx_active_users,
        acquisition.approx_audience_overlap,
        acquisition.approx_top_referrers,
        retention.approx_return_gaps,
        ingestion.visitor_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
