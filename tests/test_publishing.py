"""Tests for publishing standard reports and saved queries. The SQL statements are synthetic test data."""

import pytest

from tests.building import append_parquet_file, make_event, make_profile
from tests.comparing import rows, sorted_rows
from trailtally.plans.reports import run_all_reports
from trailtally.sources.readers import read_table


def make_saved_query(name, body):
    return f"-- name: {name}\n-- description: d\n-- category: c\n-- owner: o\n{body}"


@pytest.fixture
def data_dir(tmp_path):
    append_parquet_file(
        tmp_path,
        "experience_events",
        [make_event("v", page="a;--b"), make_event("v", page="home")],
    )
    return tmp_path


def test_report_failure_is_recorded_and_rerun_retries_only_failed_report(
    spark, data_dir, caplog
):
    output_dir = data_dir / "out"
    row_counts = dict(
        rows(run_all_reports(spark, str(data_dir), output_dir=str(output_dir)))
    )
    assert row_counts == {
        "daily_active_users": 1,
        "new_user_registrations": 0,
        "churn_analysis": 0,
        "identity_resolution": None,
        "event_preview": 2,
    }
    assert "identity_resolution failed" in caplog.text

    append_parquet_file(
        data_dir, "profile_snapshot_export", [make_profile(ECID="v", CRMID="c")]
    )
    rerun_df = run_all_reports(spark, str(data_dir), output_dir=str(output_dir))
    assert sorted_rows(rerun_df) == sorted(
        (row_counts | {"identity_resolution": 1}).items()
    )
    assert all(
        len(list(output_dir.glob(f"run_all_reports/{report}/*"))) == 1
        for report in row_counts
    )
    assert (
        rows(read_table(spark, f"{output_dir}/run_all_reports/published"), "error")
        == [(None,)] * 5
    )
