"""Jobs that audit and catalog the SQL in the query log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, instant
from trailtally.operators import audit
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import resolve_job_folder, load_query_log
from trailtally.sources.exports import publish


def audit_forbidden_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the write or destructive keywords found in each logged query."""
    return audit.audit_forbidden_statements(load_query_log(spark, data_dir))


def audit_partition_filters(
    spark: SparkSession, data_dir: str, include_joins: bool = True
) -> DataFrame:
    """Find logged queries that read the event table without referencing its year partition column."""
    return audit.audit_partition_filters(load_query_log(spark, data_dir), include_joins)


def audit_required_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required header fields that are missing or empty in each logged query."""
    return audit.audit_required_headers(load_query_log(spark, data_dir))


def audit_code_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the keyword and partition filter rules, ignoring SQL comments and quoted text."""
    return audit.audit_code_only(load_query_log(spark, data_dir))


def audit_unpruned_scans(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    first_year: int = 2000,
    sql_dir: str | None = None,
) -> DataFrame:
    """Find logged queries with at least one event table scan that prunes no year partitions.

    A predicate counts as pruning if it excludes any year from ``first_year`` up to the ``as_of`` year.
    """
    return audit.audit_unpruned_scans(
        load_query_log(spark, data_dir, sql_dir), first_year, instant(as_of).year
    )


def validate_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql_dir: str | None = None,
) -> DataFrame:
    """Validate every query against all rules and write the results and messages, partitioned by verdict.

    If ``sql_dir`` is set, validate the ``.sql`` files under it instead of the log and key the results by ``path``.
    """
    validated_df = audit.validate_queries(load_query_log(spark, data_dir, sql_dir))
    verdicts_df = validated_df.withColumn(
        "verdict", F.when(F.col("passed"), "accepted").otherwise("rejected")
    )
    published_df = publish(
        verdicts_df,
        resolve_job_folder(spark, output_dir, "validate_queries"),
        partition_by="verdict",
    )
    key_column = "query_id" if sql_dir is None else "path"
    return published_df.select(
        key_column, "forbidden", "missing_headers", "partition_warning", "passed"
    )


def query_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the header comments of logged queries into a searchable catalog of names, descriptions, owners and tags."""
    return audit.query_header_catalog(load_query_log(spark, data_dir))


def query_compliance_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted queries that write data or risk a full event table scan, by owner and month."""
    return audit.query_compliance_by_owner(load_query_log(spark, data_dir))
