"""Tests of reports against hand-calculated results on small inputs with ties, nulls and boundary values."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.building import (
    NOW,
    ONE_MICROSECOND,
    append_parquet_file,
    ago,
    at,
    make_event,
    make_form_start,
    make_profile,
    make_registration,
)
from tests.comparing import sorted_rows
from trailtally.plans.catalog import discover_jobs

TODAY = NOW.date()
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@pytest.fixture
def report(spark, tmp_path_factory):
    def run(name, events=(), profiles=(), incoming=(), queries=()):
        data_dir = tmp_path_factory.mktemp(name)
        query_log = [
            {"query_id": query_id, "sql": sql, "submitted_at": ts}
            for query_id, (sql, ts) in enumerate(queries)
        ]
        tables = {
            "experience_events": events,
            "profile_snapshot_export": profiles,
            "profile_incoming": incoming,
        }
        for table, rows in (tables | {"query_log": query_log}).items():
            append_parquet_file(data_dir, table, rows)
        return sorted_rows(discover_jobs()[name](spark, str(data_dir)))

    return run


def set_primary_flag(row, primary):
    row["identityMap"]["ECID"][0]["primary"] = primary
    return row


def links(*pairs):
    return [
        make_profile(profile_id, ECID=ecid, CRMID=crmid)
        for profile_id, (ecid, crmid) in enumerate(pairs)
    ]


def test_identity_links_use_first_ids_and_distinguish_primary_flags(report):
    profiles = [
        set_primary_flag(make_profile(ECID=["v", "w"], CRMID="c"), primary)
        for primary in (True, True, None)
    ]
    profiles += [
        make_profile(ECID="", CRMID="", Email="m"),
        make_profile(ECID="x"),
        make_profile(ECID=[], CRMID="c"),
    ]
    expected = [("", "", "m", False), ("v", "c", None, None), ("v", "c", None, True)]
    assert report("identity_links", profiles=profiles) == expected


def test_each_event_joins_to_all_links_with_matching_ecid(report):
    events = [
        *[make_event("v", None, crmid="own")] * 2,
        make_event("V"),
        make_event(None),
    ]
    joined = report(
        "join_identities",
        events,
        links(("v", "c"), ("v", "c"), ("v", "d"), ("unseen", "e")),
    )
    assert joined == [
        (None, None, "web.pageView", "v", crmid, None, False) for crmid in "ccdd"
    ]


def test_link_is_valid_from_its_profile_version_until_next_version(report):
    existing = [
        make_profile(1, ago(days=4), ECID="v", CRMID="c"),
        make_profile(1, ago(days=2), ECID="v", CRMID="replaced"),
    ]
    existing += [
        make_profile(2, ago(days=3), ECID="v", CRMID="c"),
        make_profile(2, ago(days=1), ECID="v"),
    ]
    incoming = [make_profile(1, ago(days=2), ECID="v", CRMID="d")]
    timestamps = [
        None,
        ago(days=4) - ONE_MICROSECOND,
        ago(days=4),
        ago(days=3),
        ago(days=3),
        ago(days=2),
        ago(days=1),
    ]
    expected = [
        *zip(timestamps, [None, None, "c", "c", "c", "c"]),
        (timestamps[5], "d"),
        (timestamps[6], "d"),
    ]
    for later_versions in ([], [make_profile(1, NOW, ECID="v", CRMID="later")]):
        result = report(
            "customers_at_event_time",
            [make_event("v", ts) for ts in timestamps],
            existing,
            incoming + later_versions,
        )
        assert [(ts, crmid) for _, ts, _, crmid in result] == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_header_must_be_non_empty_and_on_its_own_line(report, line_end):
    lines = [
        "\t--name:>",
        "-- description: \t",
        "later",
        "SELECT 1 -- category: c",
        "-- Owner: o",
        "-- old_owner: o",
    ]
    missing = report(
        "audit_required_headers", queries=[(line_end.join(lines), NOW), (None, NOW)]
    )
    assert [field for query_id, field in missing if query_id == 0] == [
        "category",
        "description",
        "owner",
    ]
    assert [field for query_id, field in missing if query_id == 1] == [
        "category",
        "description",
        "name",
        "owner",
    ]


def test_compliance_counts_by_first_owner_and_month(report):
    unfiltered_sql = (
        "-- owner:  Ann \n-- owner: Bo\nSELECT backdrop FROM\texperience_events"
    )
    queries = [
        (unfiltered_sql, at("2024-01-01")),
        (f"{unfiltered_sql} -- drop _ACP_YEAR", NOW),
        (None, None),
    ]
    assert report(
        "query_compliance_by_owner",
        queries=[*queries, (unfiltered_sql, at("2024-01-01") - ONE_MICROSECOND)],
    ) == [
        (None, None, 1, 0, 0),
        ("Ann", DECEMBER, 1, 0, 1),
        ("Ann", JANUARY, 2, 1, 1),
    ]


def test_channel_shares_sum_to_one_per_month(report):
    events = [
        *[make_registration("a", medium="cpc", source="s")] * 2,
        make_registration("b", medium="CPC"),
    ]
    events += [
        make_registration("c", referrer=""),
        make_registration("d", at("2024-01-01") - ONE_MICROSECOND, referrer="x/google"),
    ]
    assert report(
        "acquisition_channel_summary", [*events, make_registration(None), make_event()]
    ) == [
        (DECEMBER, "Organic Search", None, None, 1, 1, 1),
        (JANUARY, "Direct", None, None, 1, 1, 0.25),
        (JANUARY, "Other", None, None, 1, 1, 0.25),
        (JANUARY, "Paid Search", "s", None, 2, 1, 0.5),
    ]


def test_subtotals_count_all_events_and_distinct_visitors(report):
    events = [
        make_event(device_type="tv"),
        make_event(),
        make_event(),
        make_event(timestamp=ago(days=30) - ONE_MICROSECOND),
        make_event(_acp_year=2022),
    ]
    device_totals = [(False, None, 3), (True, None, 2), (True, "tv", 1)]
    assert set(report("active_users_subtotals", events)) == {
        (
            by_date,
            by_device,
            by_channel,
            TODAY if by_date else None,
            device,
            None,
            1,
            total,
        )
        for by_date in (False, True)
        for by_channel in (False, True)
        for by_device, device, total in device_totals
    }


def test_trend_fills_inactive_days_with_zero(report):
    events = [
        make_event("a", at("2022-12-25")),
        *(make_event(ecid, at("2023-01-01")) for ecid in "aab"),
    ]
    trend = report("active_users_trend", events)
    assert len(trend) == 367 and trend[-1] == (None, date(2024, 1, 2), 0, 0, 0, None)
    assert trend[0] == (
        None,
        date(2023, 1, 1),
        2,
        1,
        approx(1 / 28),
        approx((2 - 1 / 28) * 28**0.5),
    )


def test_rolling_windows_span_seven_and_thirty_days(report):
    events = [
        make_event("a", at("2022-12-26")),
        make_event("b", at("2022-12-03")),
        *[make_event("c", at("2023-01-01"))] * 2,
    ]
    daily_rows = report("rolling_active_users", events)
    assert [daily_rows[i][1:] for i in (0, 1, 30)] == [
        (1, 2, 3, approx(1 / 3)),
        (0, 1, 2, 0),
        (0, 0, 0, None),
    ]
    assert all(dau <= wau <= mau for _, dau, wau, mau, _ in daily_rows)


def test_retained_plus_lapsed_equals_previous_week_visitors(report):
    visits = [
        ("a", "12-10 23:59"),
        ("a", "12-11"),
        ("a", "12-31"),
        ("b", "12-11"),
        ("b", "12-12"),
    ]
    events = [
        *(make_event(ecid, at(f"2023-{time}")) for ecid, time in visits),
        make_event("c", at("2024-01-01")),
    ]
    weekly_rows = report("growth_accounting", events)
    assert [(week.day, *counts) for week, *counts in weekly_rows] == [
        (4, 1, 0, 0, 0),
        (11, 1, 1, 0, 0),
        (18, 0, 0, 0, 2),
        (25, 0, 0, 1, 0),
    ]
    assert all(
        current[2] + current[4] == sum(previous[1:4])
        for previous, current in zip(weekly_rows, weekly_rows[1:])
    )


def test_heavy_visitors_must_exceed_percentile_threshold(report):
    bot_events = [
        make_event("bot", country="A"),
        make_event("bot"),
        make_event("bot", NOW - ONE_MICROSECOND, country="B"),
        make_event("bot", ago(days=1)),
    ]
    other_events = [make_event(f"v{i}") for i in range(99)]
    assert report("heavy_visitors", bot_events + other_events) == [
        ("bot", 4, approx(4 / 103), 2, 2, 2)
    ]
    assert report("heavy_visitors", bot_events + other_events[1:]) == []


def test_sessions_and_landing_pages_are_independent_of_row_order(report):
    start, end = ago(minutes=60), ago(minutes=30)
    events = [
        *(make_event("v", start, page=page) for page in ("b", "a", None)),
        make_registration("v", end),
    ]
    events.append(make_event("v", NOW + ONE_MICROSECOND))
    expected = [
        ("v", start, end, 4, "a", "b", True),
        ("v", NOW + ONE_MICROSECOND, NOW + ONE_MICROSECOND, 1, None, None, False),
    ]
    assert (
        report("visitor_sessions", events)
        == report("visitor_sessions", events[::-1])
        == expected
    )
    landing_pages = report("landing_pages", [*events, make_event("w", page="a")])
    assert landing_pages == [(None, 1, 1, 1, 0, 0), ("a", 2, 2, 0.5, 900, 0.5)]


def test_page_view_is_exit_unless_next_view_is_within_thirty_minutes(report):
    views = [
        (ago(minutes=60), "b"),
        (ago(minutes=60), "a"),
        (ago(minutes=60), "a"),
        (ago(minutes=30), "b"),
    ]
    events = [
        make_event("v", ts, page=page)
        for ts, page in [*views, (NOW + ONE_MICROSECOND, "a"), (NOW, None)]
    ]
    expected = [
        ("a", None, 1, 0.5),
        ("a", "b", 1, 0.5),
        ("b", None, 1, 0.5),
        ("b", "b", 1, 0.5),
    ]
    assert (
        report("page_transitions", [*events, make_registration("v", page="form")])
        == expected
    )


def test_top_pages_break_ties_by_views_and_then_by_name(report):
    views = [
        ("v", "y"),
        ("w", "y"),
        *[("v", "z")] * 3,
        *(("v", page) for page in "abcdefghI"),
    ]
    events = [
        *(make_event(ecid, ago(days=30), page=page) for ecid, page in views),
        make_event("w", NOW, page="a"),
    ]
    ranked = sorted(report("top_pages_by_country", events), key=lambda row: row[2])
    assert ranked[:2] == [(None, "y", 1, 2, 2), (None, "z", 2, 1, 3)]
    assert "".join(row[1] for row in ranked) == "yzIabcdefg"


def test_campaign_conversion_counts_registrations_within_seven_days_of_first_touch(
    report,
):
    first_touch_ts = ago(days=7)
    registration_ts_by_ecid = {
        "at once": first_touch_ts,
        "in time": NOW,
        "late": NOW + ONE_MICROSECOND,
        "before": first_touch_ts - ONE_MICROSECOND,
    }
    events = [
        make_event(ecid, ts, campaign="c")
        for ecid in [*registration_ts_by_ecid, "never"]
        for ts in (first_touch_ts, NOW)
    ]
    events += [make_registration(*entry) for entry in registration_ts_by_ecid.items()]
    assert report("campaign_conversion", events) == [(None, None, "c", 4, 2, 0.5)]


def test_first_last_touch_attribution_includes_both_window_boundaries(report):
    touches = [
        (ago(days=30) - ONE_MICROSECOND, "early"),
        (ago(days=30), "x"),
        (ago(days=30), None),
        (NOW, "y"),
        (NOW, "y"),
    ]
    events = [
        make_event("v", ts, medium="m", campaign=name)
        for ts, name in [*touches, (NOW + ONE_MICROSECOND, "late")]
    ]
    events += [
        make_registration("v"),
        make_registration("v", NOW + ONE_MICROSECOND),
        make_registration("w"),
        make_event("w", campaign="no medium"),
    ]
    expected = [
        ("v", NOW, 3, "m", None, "m", "y"),
        ("w", NOW, 0, None, None, None, None),
    ]
    assert report("first_last_touch_attribution", events) == expected


def test_multi_touch_attribution_splits_one_credit_per_registrant_with_seven_day_half_life(
    report,
):
    events = [
        make_event("v", ago(days=7), medium="m"),
        *[make_event("v", medium="m", campaign="c")] * 2,
    ]
    credits = report(
        "multi_touch_attribution",
        [*events, make_registration("v"), make_registration("w")],
    )
    assert credits == [
        (None, None, 1, 1),
        ("m", None, 0.5, approx(1 / 3)),
        ("m", "c", 0.5, approx(2 / 3)),
    ]


def test_repeat_registration_requires_strictly_earlier_registration(report):
    events = [make_registration(ecid, NOW - ONE_MICROSECOND) for ecid in "aab"] + [
        make_registration(ecid) for ecid in "acd"
    ]
    registrations = report(
        "net_new_registrations",
        events,
        links(("a", "x"), ("b", "x"), ("c", "x"), ("c", "y"), ("d", "y")),
    )
    assert [kind for *_, kind in registrations] == [
        "new",
        "same_browser",
        "new",
        "same_customer",
        "new",
    ]


def test_funnel_steps_require_non_decreasing_timestamps(report):
    events = [
        make_form_start("all", page="signup"),
        make_registration("all"),
        make_form_start("no view"),
        make_registration("no view"),
    ]
    events += [
        make_event("early start", page="signup"),
        make_form_start("early start", NOW - ONE_MICROSECOND),
        make_registration("early start"),
    ]
    events += [
        make_form_start("early end", page="signup"),
        make_registration("early end", NOW - ONE_MICROSECOND),
    ]
    assert report("registration_funnel", events) == [(JANUARY, 4, 3, 2, 1)]


def test_time_to_register_floors_durations_and_uses_discrete_quantiles(report):
    seconds_to_register = {"a": 0, "b": 1.999, "c": 5, "d": 60}
    events = [
        row
        for ecid, seconds in seconds_to_register.items()
        for row in (make_event(ecid, ago(seconds=seconds)), make_registration(ecid))
    ]
    assert report(
        "time_to_register", [*events, make_registration("a", medium="email")]
    ) == [("Direct", 4, 1, 60)]


def test_referrer_hosts_are_lowercased_and_stripped_of_userinfo_and_port(report):
    urls = [
        "HTTPS://a@b@WWW.Example.org:80/?google",
        "x://www.example.org:#",
        "example.org/google",
        "http:///",
        None,
    ]
    events = [
        *(make_event(referrer=url) for url in urls),
        make_registration("w", None, referrer="http://www.example.org?Google"),
    ]
    assert report("referrer_hosts", events) == [
        (None, 2, 1, 0, 1),
        ("www.example.org", 3, 2, 1, 1),
    ]


def test_churn_segment_boundaries(report):
    inactive_days = (90, 91, 180, 181, 365)
    timestamps = [
        ago(days=60),
        ago(days=60) - ONE_MICROSECOND,
        *(ago(days=days) for days in inactive_days),
        ago(days=365) - ONE_MICROSECOND,
        NOW,
    ]
    events = [make_event(f"v{i}", ts) for i, ts in enumerate(timestamps)]
    events += [
        make_event("tie", ago(days=1), via=channel, _id=event_id)
        for channel, event_id in (("z", None), ("b", "1"), ("a", "1"))
    ]
    assert report("churn_by_channel", events) == [
        ("b", 1, 0, 0, 0, 0),
        ("unknown", 7, 2, 2, 2, approx(6 / 7)),
    ]


def test_one_time_visitor_transitions_through_all_churn_segments(report):
    transitions = report(
        "churn_segment_transitions", [make_event("v", at("2023-06-01"))] * 2
    )
    segments = [
        "unseen",
        "active",
        "at_risk",
        "churned",
        "churned",
        "churned",
        "deeply_churned",
        "deeply_churned",
    ]
    assert transitions == [
        (date(2023, 6 + offset, 1), *segments[offset : offset + 2], 1)
        for offset in range(7)
    ]


def test_survival_probability_decreases_only_on_churn(report):
    activity_spans = {
        "a": (100, 100),
        "b": (61, 60),
        "c": (62, 60),
        "d": (72, 70),
        "e": (73, 70),
    }
    curve = report(
        "churn_survival",
        [
            make_event(ecid, ago(days=days))
            for ecid in activity_spans
            for days in activity_spans[ecid]
        ],
    )
    assert [row[1:5] for row in curve] == [
        (0, 5, 1, 0),
        (1, 4, 0, 1),
        (2, 3, 1, 1),
        (3, 1, 1, 0),
    ]
    assert [row[5] for row in curve] == approx([4 / 5, 4 / 5, 8 / 15, 0])


def test_cohort_has_full_retention_in_registration_month(report):
    registration_ts = at("2023-11-30")
    events = [
        make_registration("a", registration_ts),
        make_registration("a", registration_ts, medium="cpc"),
        make_registration("b", registration_ts),
    ]
    events += [
        make_event("a", at("2024-01-01")),
        make_event("a", at("2023-10-01")),
        make_event("b", NOW),
    ]
    cohort = (date(2023, 11, 1), "Direct")
    assert report("registration_cohort_retention", events) == [
        (*cohort, 0, 2, 2, 1),
        (*cohort, 2, 2, 1, 0.5),
    ]


def test_early_retention_is_null_for_incomplete_periods(report):
    monday = at("2023-12-18")
    return_delays = {
        "a": timedelta(hours=23),
        "b": timedelta(days=1),
        "c": timedelta(days=7),
        "d": timedelta(days=8),
    }
    events = [
        make_event(ecid, ts)
        for ecid, delay in return_delays.items()
        for ts in (monday, monday + delay)
    ]
    assert report("early_retention", events) == [(monday.date(), 4, 0.25, 0.5, None)]


def test_reactivation_requires_more_than_sixty_inactive_days(report):
    reactivation_ts = ago(days=1) + ONE_MICROSECOND
    events = [
        make_event("v", ago(days=121)),
        make_event("v", ago(days=61)),
        make_event("w", ago(days=99)),
        make_event("w", NOW),
    ]
    events += [
        make_event("v", reactivation_ts, campaign=name) for name in (None, "b", "a")
    ]
    assert report("reactivations", events) == [
        ("v", reactivation_ts, ago(days=61), 60, "a")
    ]


def test_tied_visitors_get_equal_recency_frequency_scores(report):
    visits = {
        "a": [365],
        "b": [9, 9],
        "c": [9],
        "d": [9, 2],
        "e": [3, 2, 1],
        "too new": [0],
    }
    scores = report(
        "recency_frequency_scores",
        [make_event(ecid, ago(days=n)) for ecid in visits for n in visits[ecid]],
    )
    assert [row[2:] for row in scores] == [
        (1, 1, 1),
        (1, 2, 1),
        (1, 2, 1),
        (2, 4, 4),
        (3, 5, 5),
    ]


def test_all_customers_linked_to_shared_browser_count_as_active(report):
    events = [
        make_event("shared"),
        make_event("shared"),
        make_event("own", crmid="x"),
        make_event("early", ago(days=30)),
    ]
    daily_rows = report(
        "daily_active_customers",
        events,
        links(("shared", "c"), ("shared", "d"), ("shared", "d")),
    )
    assert daily_rows == [(date(2023, 12, 4), 1, 0, 0, 0), (TODAY, 2, 1, 2, 0.5)]


def test_customer_is_active_if_any_linked_browser_is_active(report):
    events = [
        make_event("new", ago(days=60)),
        make_event("old", ago(days=60) - ONE_MICROSECOND),
        make_event("unseen", NOW),
    ]
    assert report(
        "customer_churn",
        events,
        links(("new", "a"), ("old", "a"), ("old", "b"), ("unseen", "c")),
    ) == [
        ("a", 2, 1, ago(days=60), 60, "active"),
        ("b", 1, 0, ago(days=60) - ONE_MICROSECOND, 60, "at_risk"),
        ("c", 1, 0, None, None, "never_seen"),
    ]


def test_customer_summary_counts_distinct_active_days_across_browsers(report):
    first_ts, last_ts = ago(days=2), ago(days=1)
    events = [
        make_event("v", first_ts, via="a", _id="2"),
        make_event("w", first_ts, via="z", _id="1"),
        *[make_registration("w", last_ts)] * 2,
    ]
    assert report(
        "customer_summary",
        [*events, make_event("x", NOW)],
        links(("v", "c"), ("w", "c"), ("x", "d")),
    ) == [
        ("c", 2, 4, 2, first_ts, last_ts, last_ts, "a"),
        ("d", 1, 0, 0, None, None, None, "unknown"),
    ]


def test_cross_device_overlap_counts_shared_customers(report):
    devices = [
        ("v", "tv"),
        ("v", None),
        ("w", "Phone"),
        ("x", "tv"),
        ("y", "kiosk"),
        ("unlinked", "Phone"),
    ]
    events = [make_event(ecid, None, device_type=device) for ecid, device in devices]
    pairs = report(
        "cross_device_overlap",
        events,
        links(("v", "c"), ("w", "c"), ("x", "d"), ("y", "e")),
    )
    assert pairs == [("Phone", "tv", 1, 2, 1)]


def test_identity_conflict_requires_two_distinct_first_crmids(report):
    profiles = [
        make_profile(1, CRMID="", ECID=["a", "b", "b"]),
        make_profile(1, ago(days=1), CRMID="c", ECID="b"),
    ]
    profiles += [
        make_profile(2, CRMID=["c", "d"], ECID="b", Email="m"),
        make_profile(3, ECID="a", Email="m"),
    ]
    assert report("identity_conflicts", profiles=profiles) == [("ECID", "b", 2, "", 2)]


def test_identity_link_changes_compare_by_content_not_profile_id(report):
    existing = [
        make_profile(1, ECID="moved", CRMID="c"),
        make_profile(2, ECID="gone", CRMID="c"),
    ]
    existing.append(make_profile(2, ago(days=1), ECID="outdated", CRMID="c"))
    incoming = [
        make_profile(1, ago(days=9), ECID="new", CRMID="c"),
        make_profile(2, ECID="moved", CRMID="c"),
        make_profile(3),
    ]
    changes = report("identity_link_changes", profiles=existing, incoming=incoming)
    assert changes == [
        ("gone", "c", None, "MISSING"),
        ("moved", "c", None, "MATCH"),
        ("new", "c", None, "NEW"),
    ]


def test_data_quality_issues_are_counted_by_ingestion_date(report):
    events = [
        make_event(_id="1", timestamp=ago(days=1)),
        *[make_event(_id="2")] * 2,
        make_event(None, None),
    ]
    events += [
        make_event("", ts, _id="1", ingested_at=NOW)
        for ts in (ago(days=1), ago(days=1) - ONE_MICROSECOND)
    ]
    events.append(
        make_event(timestamp=NOW + ONE_MICROSECOND, ingested_at=NOW, _acp_year=None)
    )
    assert report("event_quality_report", events) == [
        (date(2024, 1, 2), 1, 0, 0, 0, 0, 0, 0, 0),
        (TODAY, 6, 2, 1, 1, 1, 1, 1, 3),
    ]


def test_report_completeness_uses_earliest_ingestion_time_per_visitor(report):
    ingestion_times = [
        ("a", "01 23:59"),
        ("a", "21"),
        ("b", "02"),
        ("c", "08 23:59"),
        ("d", "09"),
    ]
    events = [
        make_event(ecid, at("2023-12-01"), ingested_at=at(f"2023-12-{time}"))
        for ecid, time in ingestion_times
    ]
    assert report("report_completeness", events) == [
        (DECEMBER, 4, 0.25, 0.5, 0.5, 0.75)
    ]
