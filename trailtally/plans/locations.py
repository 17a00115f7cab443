"""Input and output locations for jobs. Each input is a file or folder at ``<data_dir>/<table>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from trailtally.schemas import (
    EVENT_TABLE,
    FEED_TABLE,
    INCOMING_PROFILE_TABLE,
    PROFILE_TABLE,
    QUERY_FILE_TABLE,
    QUERY_LOG_TABLE,
    SIGHTING_TABLE,
    TABLE_SCHEMAS,
)
from trailtally.sources import folders
from trailtally.sources.readers import (
    read_events,
    read_feed,
    read_profiles,
    read_query_files,
    read_query_log,
    read_table,
)
from trailtally.workspace import generate_unique_path

_LOG = logging.getLogger(__name__)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nested event table."""
    return read_events(spark, table_path(data_dir, EVENT_TABLE))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed messages awaiting ingestion."""
    return read_feed(spark, table_path(data_dir, FEED_TABLE))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored profile export."""
    return read_profiles(spark, table_path(data_dir, PROFILE_TABLE))


def load_incoming_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming profile extract, which is newer than the stored export."""
    return read_profiles(spark, table_path(data_dir, INCOMING_PROFILE_TABLE))


def load_query_log(
    spark: SparkSession, data_dir: str, sql_dir: str | None = None
) -> DataFrame:
    """Load the log of submitted queries, or the ``.sql`` files under ``sql_dir`` if set."""
    if sql_dir is not None:
        return read_query_files(spark, sql_dir)
    return read_query_log(spark, table_path(data_dir, QUERY_LOG_TABLE))


def load_query_files(
    spark: SparkSession, data_dir: str, sql_dir: str | None = None
) -> DataFrame:
    """Load the ``path`` and ``sql`` of the teams' query files from the input table, or from ``sql_dir`` if set."""
    if sql_dir is not None:
        return read_query_files(spark, sql_dir)
    return read_table(
        spark, table_path(data_dir, QUERY_FILE_TABLE), TABLE_SCHEMAS[QUERY_FILE_TABLE]
    )


def load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the networks each visitor was seen on, or an empty DataFrame if this optional table does not exist."""
    path = table_path(data_dir, SIGHTING_TABLE)
    schema = TABLE_SCHEMAS[SIGHTING_TABLE]
    return (
        read_table(spark, path, schema)
        if folders.exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return a job's output folder. If ``output_dir`` is None, generate a unique path and log it."""
    if output_dir is not None:
        return f"{output_dir}/{job_name}"
    folder = generate_unique_path(spark, job_name)
    _LOG.warning(
        "No output folder was given, so %s stores its tables in %s", job_name, folder
    )
    return folder
