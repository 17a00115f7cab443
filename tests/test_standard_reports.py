"""Edge case tests for the five standard reports, one rule per test."""

from datetime import date, timedelta

import pytest

from tests.building import (
    NOW,
    ONE_MICROSECOND,
    ago,
    at,
    make_event,
    create_events_df,
    identities,
    make_profile,
    create_profiles_df,
    make_registration,
)
from tests.comparing import rows, sorted_rows
from trailtally.functions.clock import instant
from trailtally.functions.identity import identity_id, identity_is_primary
from trailtally.operators.acquisition import new_user_registrations
from trailtally.operators.engagement import daily_active_users
from trailtally.operators.events import event_preview
from trailtally.operators.identity import identity_resolution
from trailtally.operators.retention import churn_analysis, last_activity
from trailtally.operators.timeframe import trailing_window
from trailtally.plans.catalog import discover_jobs


def test_trailing_window_has_inclusive_start_and_optional_exclusive_end(spark):
    timestamps = {
        "before": ago(days=7) - ONE_MICROSECOND,
        "start": ago(days=7),
        "clock": NOW,
        "future": ago(days=-3),
    }
    events = create_events_df(
        spark,
        *(make_event(timestamp=ts, _id=event_id) for event_id, ts in timestamps.items())
    )
    assert sorted_rows(trailing_window(events, NOW, 7), "_id") == [
        ("clock",),
        ("future",),
        ("start",),
    ]
    assert rows(trailing_window(events, NOW, 7, until=NOW), "_id") == [("start",)]


def test_reference_time_defaults_to_current_time(spark):
    yesterday = instant() - timedelta(days=1)
    events = create_events_df(
        spark,
        make_event("recent", yesterday),
        make_event("old", yesterday - timedelta(days=40)),
    )
    assert rows(daily_active_users(events), "event_date") == [(yesterday.date(),)]


@pytest.mark.parametrize(
    "clock", ["2024-01-03 12:00", "2024-01-03T13:00:00+01:00", NOW]
)
def test_reference_time_is_normalized_to_utc(clock):
    assert instant(clock).isoformat() == "2024-01-03T12:00:00+00:00"


def test_identity_lookup_returns_first_entry_or_null_for_malformed_maps(spark):
    second_is_primary = {
        "ECID": [{"id": "first", "primary": False}, {"id": "second", "primary": True}]
    }
    identity_maps = [
        None,
        {},
        identities(ecid="v"),
        {"ECID": []},
        {"ECID": None},
        {"ECID": [None]},
        second_is_primary,
    ]
    events = create_events_df(
        spark, *(make_event(identityMap=value) for value in identity_maps)
    )
    assert sorted_rows(
        events.select(identity_id("ECID"), identity_is_primary("ECID"))
    ) == [
        *[(None, None)] * 6,
        ("first", False),
    ]


def test_daily_active_users_counts_per_device_and_excludes_anonymous_events(spark):
    events = create_events_df(
        spark,
        make_event(device_type="tv"),
        *[make_event(device_type="mobile")] * 2,
        make_event(None, device_type="tv")
    )
    assert sorted_rows(daily_active_users(events, NOW)) == [
        (date(2024, 1, 3), "mobile", None, 1, 2),
        (date(2024, 1, 3), "tv", None, 1, 1),
    ]


def test_december_registrations_require_previous_year_partition(spark):
    events = create_events_df(
        spark,
        make_registration("december", at("2023-12-30")),
        make_registration("january", at("2024-01-02")),
    )
    assert rows(new_user_registrations(events, NOW), "ecid") == [("january",)]
    assert rows(
        new_user_registrations(events, NOW, current_year_only=False), "ecid"
    ) == [("january",), ("december",)]


def test_acquisition_channels(spark):
    cases = {
        ("cpc", "https://www.google.example", "Paid Search"),
        ("email", None, "Email"),
        ("social", "", "Paid Social"),
        ("CPC", None, "Direct"),
        (None, "https://shop.example/?q=google", "Organic Search"),
        (None, "https://WWW.GOOGLE.EXAMPLE", "Other"),
        (None, "", "Other"),
    }
    events = create_events_df(
        spark,
        *(
            make_registration(medium=medium, referrer=referrer)
            for medium, referrer, _ in cases
        )
    )
    assert (
        set(
            rows(
                new_user_registrations(events, NOW),
                "utm_medium",
                "referrer_url",
                "acquisition_channel",
            )
        )
        == cases
    )


@pytest.mark.parametrize("order", [list, reversed])
def test_last_known_values_skip_nulls_and_break_ties_by_event_id(spark, order):
    history = [
        make_event(timestamp=ago(days=3), page="a", via="app"),
        make_event(timestamp=ago(days=2), page="z", _id=None),
        make_event(timestamp=ago(days=2), page="y", _id="1"),
        make_event(timestamp=ago(days=2), page="b", _id="2"),
        make_event(timestamp=ago(days=1)),
    ]
    assert rows(last_activity(create_events_df(spark, *order(history)))) == [
        ("v", ago(days=1), "b", "app")
    ]


def test_churn_segments_respect_lookback_and_inactivity_threshold(spark):
    last_seen_timestamps = [
        ago(days=60),
        ago(days=60) - ONE_MICROSECOND,
        *(ago(days=days) for days in (45, 90, 91, 180, 181)),
    ]
    events = create_events_df(
        spark, *(make_event(str(ts), ts) for ts in last_seen_timestamps)
    )
    columns = ("days_inactive", "churn_segment")
    assert rows(churn_analysis(events, NOW), *columns) == [
        (90, "at_risk"),
        (60, "at_risk"),
    ]
    assert rows(churn_analysis(events, NOW, lookback_days=365), *columns)[:3] == [
        (181, "deeply_churned"),
        (180, "churned"),
        (91, "churned"),
    ]
    assert rows(churn_analysis(events, NOW, inactive_days=30), *columns)[-1] == (
        45,
        "at_risk",
    )


def test_distinct_primary_flags_cause_join_fan_out_unless_links_are_deduplicated(spark):
    flagged_profiles = [make_profile(ECID="v", CRMID="c") for _ in range(4)]
    for row, flag in zip(flagged_profiles, (True, True, False, None)):
        row["identityMap"]["ECID"][0]["primary"] = flag
    profiles = create_profiles_df(
        spark, *flagged_profiles, make_profile(ECID="v", CRMID="d")
    )
    events = create_events_df(spark, make_event(), make_event())
    assert rows(
        identity_resolution(profiles, events, NOW), "crmid", "total_events"
    ) == [("c", 6), ("d", 2)]
    assert rows(
        identity_resolution(profiles, events, NOW, dedupe_links=True), "total_events"
    ) == [(2,), (2,)]


def test_identity_resolution_counts_events_in_wrong_partition_unless_years_are_pruned(
    spark,
):
    profiles = create_profiles_df(spark, make_profile(ECID="v", CRMID="c"))
    events = create_events_df(spark, make_event(), make_event(_acp_year=2021))
    assert rows(identity_resolution(profiles, events, NOW), "total_events") == [(2,)]
    assert rows(
        identity_resolution(profiles, events, NOW, prune_years=True), "total_events"
    ) == [(1,)]


def test_event_preview_returns_ten_events_from_reference_year(spark):
    current_year_events = [
        make_event(None, ago(hours=hours), _id=str(hours)) for hours in range(11)
    ]
    events = create_events_df(
        spark,
        make_event(timestamp=at("2023-12-31"), _id="last year"),
        *current_year_events
    )
    preview_ids = set(rows(event_preview(events, NOW), "_id"))
    assert len(preview_ids) == 10 and ("last year",) not in preview_ids
    assert rows(event_preview(events, NOW, earliest=True), "_id") == [
        (str(hours),) for hours in range(10, 0, -1)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_active_users", ["event_date", "unique_users"]),
        ("new_user_registrations", ["registration_ts"]),
        ("registrations_across_years", ["registration_ts"]),
        ("churn_analysis", ["days_inactive"]),
        ("churn_analysis_full_year", ["days_inactive"]),
        ("identity_resolution", ["total_events"]),
        ("identity_resolution_deduped", ["total_events"]),
        ("events_newest_first", ["event_ts"]),
        ("busiest_groups_by_day", ["event_date", "total_events"]),
    ],
)
def test_reports_are_sorted_in_descending_order(spark, awkward_dir, name, columns):
    result = discover_jobs()[name](spark, awkward_dir).toArrow()
    assert rows(result, *columns) == sorted_rows(result, *columns)[::-1]
