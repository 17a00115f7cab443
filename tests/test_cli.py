"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from tests.building import append_parquet_file, ago, make_event, make_profile
from tests.comparing import rows, sorted_rows
from trailtally.cli import main
from trailtally.functions.clock import instant
from trailtally.plans.catalog import discover_jobs
from trailtally.sources.readers import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_as_of_defaults_to_now_and_can_be_overridden(spark, tmp_path, capsys):
    yesterday = instant() - timedelta(days=1)
    append_parquet_file(
        tmp_path,
        "experience_events",
        [
            make_event("v", yesterday, via="recent"),
            make_event("v", ago(days=1), via="then"),
        ],
    )
    main(["daily_active_users", str(tmp_path)], spark)
    stdout = capsys.readouterr().out
    assert "recent" in stdout and "then" not in stdout

    options = [
        "--as-of",
        "2024-01-03",
        "--until",
        "2024-01-03",
        "--days",
        "2",
        "--format",
        "csv",
    ]
    main(
        [
            "daily_active_users",
            str(tmp_path),
            *options,
            "--export",
            f"{tmp_path}/report",
        ],
        spark,
    )
    assert rows(
        spark.read.csv(f"{tmp_path}/report", header=True), "event_date", "channel"
    ) == [("2024-01-02", "then")]


def test_exit_code_indicates_report_failure(spark, tmp_path, capsys):
    append_parquet_file(tmp_path, "experience_events", [make_event()])
    command = [
        "run_all_reports",
        str(tmp_path),
        "--as-of",
        "2024-01-03",
        "--output-dir",
        str(tmp_path),
    ]
    assert main(command, spark) == 1
    assert "identity_resolution failed" in capsys.readouterr().err
    append_parquet_file(tmp_path, "profile_snapshot_export", [])
    assert main(command, spark) == 0


def test_diff_push_and_pull_accept_arbitrary_tables_and_keys(spark, tmp_path):
    append_parquet_file(
        tmp_path, "profile_incoming", [make_profile(1, ago(days=1)), make_profile(2)]
    )
    append_parquet_file(
        tmp_path,
        "profile_snapshot_export",
        [make_profile(1, ago(days=3)), make_profile(1, ago(days=2))],
    )
    common_args = [
        f"{tmp_path}/profile_incoming.parquet",
        f"{tmp_path}/profile_snapshot_export.parquet",
        "--key",
        "profile_id",
    ]
    main(["diff", *common_args, "--export", f"{tmp_path}/diff"], spark)
    main(["push", *common_args, "--into", f"{tmp_path}/pushed"], spark)
    main(
        [
            "pull",
            *common_args,
            "--into",
            f"{tmp_path}/pulled",
            "--order-by",
            "updated_at",
        ],
        spark,
    )
    assert sorted_rows(read_table(spark, f"{tmp_path}/diff")) == [
        (1, "MATCH"),
        (2, "NEW"),
    ]
    assert sorted_rows(
        read_table(spark, f"{tmp_path}/pushed"), "profile_id", "action"
    ) == [(1, "updated"), (2, "created")]
    assert sorted_rows(read_table(spark, f"{tmp_path}/pulled"), "updated_at")[0] == (
        ago(days=2),
    )


def test_stream_processes_backlog_and_output_can_be_compacted(spark, tmp_path, capsys):
    for visitor in "ab":
        append_parquet_file(tmp_path, "experience_events", [make_event(visitor)])
    main(
        [
            "stream_sessions",
            str(tmp_path),
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    main(["compact", f"{tmp_path}/stream_sessions/sessions"], spark)
    removable = capsys.readouterr().out
    assert "stream-0" in removable and "stream-1" not in removable
    assert sorted_rows(
        read_table(spark, f"{tmp_path}/stream_sessions/sessions"), "ecid"
    ) == [("a",), ("b",)]
