"""A single job that runs all the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant, format_path_timestamp, instant
from trailtally.operators.acquisition import new_user_registrations
from trailtally.operators.engagement import daily_active_users
from trailtally.operators.events import event_preview
from trailtally.operators.identity import identity_resolution
from trailtally.operators.retention import churn_analysis
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import resolve_job_folder, load_events, load_profiles
from trailtally.sources.publishing import Report, publish_reports


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    redo: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the five standard reports for the same ``as_of`` time to separate folders and return their row counts.

    A failed report has a null ``row_count``; its error is logged and saved in the run record.
    """
    as_of_ts = instant(as_of)

    def get_events() -> DataFrame:
        return load_events(spark, data_dir)

    report_builders = {
        "daily_active_users": lambda: daily_active_users(get_events(), as_of_ts),
        "new_user_registrations": lambda: new_user_registrations(
            get_events(), as_of_ts
        ),
        "churn_analysis": lambda: churn_analysis(get_events(), as_of_ts),
        "identity_resolution": lambda: identity_resolution(
            load_profiles(spark, data_dir), get_events(), as_of_ts
        ),
        "event_preview": lambda: event_preview(get_events(), as_of_ts),
    }
    reports = [
        Report(name, format_path_timestamp(as_of_ts), builder)
        for name, builder in report_builders.items()
    ]
    run_record = publish_reports(
        spark, reports, resolve_job_folder(spark, output_dir, "run_all_reports"), redo
    )
    return run_record.select("report", "row_count")
