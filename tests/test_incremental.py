"""Tests for incremental processing with late-arriving data, replayed batches and interrupted runs."""

from datetime import date, timedelta

import pytest

from tests.building import (
    NOW,
    ONE_MICROSECOND,
    append_parquet_file,
    ago,
    at,
    make_event,
    create_events_df,
    make_form_start,
    make_profile,
    create_profiles_df,
    make_registration,
)
from tests.comparing import assert_same_result, query, rows, sorted_rows
from trailtally.functions.clock import utc_date
from trailtally.incremental.activity import DailyActiveUsers, LastActivity
from trailtally.incremental.arrivals import ArrivalLog, SourceRewrittenError
from trailtally.incremental.backfill import backfill_daily_active_users
from trailtally.incremental.profiles import CurrentProfiles, ProfileHistory
from trailtally.incremental.registrations import AbandonedRegistrations
from trailtally.incremental.sessions import ChurnAlerts, Sessions
from trailtally.incremental.touched import MAX_RANGES, AffectedDateRanges
from trailtally.operators.profiles import flatten_profiles
from trailtally.plans.engagement import daily_active_users_refresh
from trailtally.plans.locations import load_events
from trailtally.plans.retention import last_activity_refresh
from trailtally.plans.sql import load_statement
from trailtally.plans.streams import TriggerConfig, stream_churn_alerts
from trailtally.sources.store import KeyedTable, StoredTable, event_table

MIDNIGHT = at("2024-01-03")


@pytest.mark.usefixtures("either_join")
def test_refresh_writes_only_affected_dates_and_is_idempotent(spark, tmp_path):
    daily_users = DailyActiveUsers(spark, str(tmp_path))
    daily_users.apply(
        create_events_df(
            spark, make_event("a", ago(days=9)), make_event("a", ago(days=1))
        ),
        "old",
    )
    for _ in range(2):
        daily_users.apply(
            create_events_df(
                spark, make_event("a", ago(days=1)), make_event("b", ago(days=1))
            ),
            "new",
        )
    columns = ("event_date", "unique_users", "total_events")
    assert sorted_rows(daily_users.read(), *columns) == [
        (date(2023, 12, 25), 1, 1),
        (date(2024, 1, 2), 2, 3),
    ]
    assert rows(daily_users.totals.read_batch("new"), "event_date") == [
        (date(2024, 1, 2),)
    ]


def test_refresh_restates_rows_only_when_new_data_arrives(spark, tmp_path):
    def refresh():
        return rows(
            daily_active_users_refresh(spark, str(tmp_path), output_dir=str(tmp_path))
        )

    append_parquet_file(tmp_path, "experience_events", [make_event("a", ago(days=9))])
    assert refresh() == []
    append_parquet_file(
        tmp_path, "experience_events", [make_event("b", ago(days=9), ingested_at=NOW)]
    )
    assert refresh() == [(date(2023, 12, 25), None, None, 2, 2, 1, 1)]
    assert refresh() == []


def test_interrupted_refresh_completes_pending_batch_before_new_files(
    spark, tmp_path, monkeypatch
):
    daily_users = DailyActiveUsers(spark, str(tmp_path))
    arrival_log = ArrivalLog(spark, str(tmp_path))

    def append_and_refresh(*new_events):
        append_parquet_file(tmp_path, "experience_events", new_events)
        arrival_log.catch_up(daily_users, load_events(spark, str(tmp_path)))

    append_and_refresh(make_event("a", ago(hours=3)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        append_and_refresh(make_event("b", ago(hours=2)))
    append_and_refresh(make_event("b", ago(hours=1)))
    append_and_refresh()
    assert rows(daily_users.read(), "unique_users", "total_events") == [(2, 3)]


def test_late_rows_are_counted_regardless_of_ingestion_timestamp(spark, tmp_path):
    data_dir = tmp_path / "a folder with blanks and %20"

    def refresh():
        restated_rows = rows(
            daily_active_users_refresh(spark, str(data_dir), output_dir=str(tmp_path))
        )
        activity_df = last_activity_refresh(
            spark, str(data_dir), output_dir=str(tmp_path)
        )
        return [row[3:] for row in restated_rows], sorted_rows(
            activity_df, "ecid", "total_events"
        )

    append_parquet_file(
        data_dir,
        "experience_events",
        [make_event("a", ago(days=9)), make_event("a", ago(days=9), ingested_at=NOW)],
    )
    assert refresh() == ([(1, 2, 1, 1)], [("a", 2)])
    append_parquet_file(
        data_dir,
        "experience_events",
        [make_event("b", ago(days=9)), make_event("a", ago(days=9), ingested_at=NOW)],
    )
    assert refresh() == ([(2, 4, 1, 2)], [("a", 3), ("b", 1)])
    assert refresh() == ([], [("a", 3), ("b", 1)])


def test_compacted_source_is_not_double_counted_and_rewritten_source_raises(
    spark, tmp_path
):
    source_table = event_table(spark, f"{tmp_path}/events")
    activity = LastActivity(spark, str(tmp_path))
    arrival_log = ArrivalLog(spark, str(tmp_path))
    source_table.append(create_events_df(spark, make_event(timestamp=ago(days=1))))
    arrival_log.catch_up(activity, source_table.read())
    source_table.append(create_events_df(spark, make_event()))
    source_table.compact()
    arrival_log.catch_up(activity, source_table.read())
    assert rows(activity.read(), "total_events") == [(2,)]
    source_table.replace(create_events_df(spark, make_event()))
    with pytest.raises(SourceRewrittenError):
        arrival_log.catch_up(activity, source_table.read())


@pytest.mark.usefixtures("either_join")
def test_late_event_fills_nulls_without_overwriting_newer_values(spark, tmp_path):
    activity = LastActivity(spark, str(tmp_path))
    activity.apply(
        create_events_df(
            spark,
            make_event(timestamp=ago(days=5), page="newer"),
            make_event(timestamp=NOW),
        ),
        "first",
    )
    activity.apply(
        create_events_df(
            spark, make_event(timestamp=ago(days=9), page="older", via="app")
        ),
        "second",
    )
    assert rows(activity.read()) == [("v", ago(days=9), NOW, "newer", "app", 3)]


@pytest.mark.usefixtures("either_join")
def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    half_hour = timedelta(minutes=30)
    sessions = Sessions(spark, str(tmp_path))
    sessions.apply(
        create_events_df(
            spark,
            make_event("v", MIDNIGHT - half_hour),
            make_event("v", MIDNIGHT + half_hour),
        ),
        "first",
    )
    assert sessions.read().count() == 2
    sessions.apply(create_events_df(spark, make_event("v", MIDNIGHT)), "late")
    assert rows(sessions.read()) == [
        ("v", MIDNIGHT - half_hour, MIDNIGHT + half_hour, 3)
    ]


def test_churn_alerts_fire_after_inactivity_and_are_retracted_by_late_events(
    spark, tmp_path
):
    def refresh_alerts(batch_id, as_of, *new_events):
        alerts = ChurnAlerts(spark, str(tmp_path), as_of)
        alerts.apply(create_events_df(spark, *new_events), batch_id)
        return sorted_rows(alerts.read(), "ecid", "last_event_ts")

    history = [
        make_event("gap", ago(days=100)),
        make_event("gap", ago(days=1)),
        make_event("quiet", ago(days=60)),
    ]
    assert refresh_alerts("first", NOW, *history) == [("gap", ago(days=100))]
    assert refresh_alerts("nothing", NOW + ONE_MICROSECOND) == [
        ("gap", ago(days=100)),
        ("quiet", ago(days=60)),
    ]
    assert refresh_alerts(
        "late", NOW + ONE_MICROSECOND, make_event("gap", ago(days=40))
    ) == [("quiet", ago(days=60))]


def test_restarted_alert_stream_advances_as_of_time_without_new_files(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    initial_count = stream_churn_alerts(
        spark, data_dir, "2023-12-01", str(tmp_path)
    ).count()
    restarted_df = stream_churn_alerts(spark, data_dir, output_dir=str(tmp_path))
    assert_same_result(
        restarted_df, query(data_dir, load_statement("stream_churn_alerts"))
    )
    assert initial_count < restarted_df.count()


def test_running_alert_stream_advances_as_of_time_at_each_trigger_interval(
    spark, tmp_path, monkeypatch
):
    advance_calls = []

    def fake_advance(alerts):
        advance_calls.append(alerts)
        if len(advance_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(ChurnAlerts, "advance", fake_advance)
    (tmp_path / "experience_events.parquet").mkdir()
    with pytest.raises(KeyboardInterrupt):
        stream_churn_alerts(
            spark, str(tmp_path), None, str(tmp_path), TriggerConfig(every="1 second")
        )
    assert not spark.streams.active


@pytest.mark.usefixtures("either_join")
def test_late_completion_clears_abandoned_flag_on_previous_day_form_start(
    spark, tmp_path
):
    started_at = MIDNIGHT - timedelta(minutes=30)
    forms = AbandonedRegistrations(spark, str(tmp_path))
    forms.apply(
        create_events_df(
            spark,
            make_form_start("v", started_at),
            make_form_start("v", started_at - ONE_MICROSECOND),
        ),
        "starts",
    )
    forms.apply(create_events_df(spark, make_registration("v", MIDNIGHT)), "completion")
    assert sorted_rows(forms.read()) == [
        ("v", started_at - ONE_MICROSECOND, None, True),
        ("v", started_at, MIDNIGHT, False),
    ]


@pytest.mark.usefixtures("either_join")
def test_profile_upsert_ignores_older_version_and_overwrites_on_equal_timestamp(
    spark, tmp_path
):
    profiles = CurrentProfiles(spark, str(tmp_path))
    profiles.apply(
        create_profiles_df(
            spark, make_profile(1, ECID="stored"), make_profile(2, ECID="stored")
        ),
        "first",
    )
    profiles.apply(
        create_profiles_df(
            spark,
            make_profile(1, ago(days=1), ECID="older"),
            make_profile(2, ECID="equal"),
        ),
        "second",
    )
    assert sorted_rows(flatten_profiles(profiles.read()), "profile_id", "ecid") == [
        (1, "stored"),
        (2, "equal"),
    ]


@pytest.mark.usefixtures("either_join")
def test_late_profile_version_restores_previously_deduplicated_version(spark, tmp_path):
    history = ProfileHistory(spark, str(tmp_path))
    history.apply(
        create_profiles_df(
            spark,
            make_profile(1, ago(days=3), ECID="a"),
            make_profile(1, ago(days=1), ECID="a"),
        ),
        "first",
    )
    assert history.read().count() == 1
    history.apply(
        create_profiles_df(spark, make_profile(1, ago(days=2), ECID="b")), "late"
    )
    assert sorted_rows(history.read(), "valid_from", "valid_to", "ecid") == [
        (ago(days=3), ago(days=2), "a"),
        (ago(days=2), ago(days=1), "b"),
        (ago(days=1), None, "a"),
    ]


def test_backfill_resumes_missing_months_and_reprocesses_only_requested_range(
    spark, tmp_path
):
    event_dates = [
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2023, 2, 20),
        date(2023, 3, 1),
    ]
    base_df = create_events_df(
        spark, *(make_event("v", at(day)) for day in event_dates)
    )

    def backfill(copies, start, end, reprocess=False):
        events_df = base_df if copies == 1 else base_df.union(base_df)
        history_df = backfill_daily_active_users(
            events_df, str(tmp_path), start, end, reprocess
        )
        return [
            total for _, total in sorted_rows(history_df, "event_date", "total_events")
        ]

    quarter = (date(2023, 1, 1), date(2023, 4, 1))
    assert backfill(1, date(2023, 1, 1), date(2023, 3, 1)) == [1, 1, 1]
    assert backfill(2, *quarter) == [1, 1, 1, 2]
    assert backfill(2, date(2023, 2, 10), date(2023, 3, 1), reprocess=True) == [2]
    february_df = StoredTable(spark, f"{tmp_path}/month=2023-02-01").read()
    assert sorted_rows(february_df, "event_date", "total_events") == [
        (event_dates[1], 1),
        (event_dates[2], 2),
    ]
    assert backfill(2, *quarter)[0] == 1


def test_affected_date_ranges_cover_sparse_batch_within_max_ranges(spark):
    batch_timestamps = [at("1970-01-01"), *(ago(days=2 * i) for i in range(40))]
    affected_dates = AffectedDateRanges(
        create_events_df(spark, *(make_event("v", ts) for ts in batch_timestamps)),
        utc_date("timestamp"),
    )
    stored_df = create_events_df(
        spark,
        *(
            make_event("v", ts)
            for ts in [*batch_timestamps, at("2000-01-01"), ago(days=-1)]
        ),
    )
    assert len(affected_dates.ranges) == MAX_RANGES
    assert sorted_rows(
        stored_df.filter(affected_dates.overlap("timestamp")), "timestamp"
    ) == [(ts,) for ts in sorted(batch_timestamps)]
