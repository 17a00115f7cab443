"""Batch readers. A source is treated as a path if it contains a slash, and as a catalog table name otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailtally.schemas import (
    EXTENSION,
    FEED_SCHEMA,
    PROFILE_SCHEMA,
    QUERY_LOG_SCHEMA,
    check_schema,
    event_schema,
)
from trailtally.sources.exports import resolve_published_folder
from trailtally.sources.store import is_stored_table, open_table


def read_table(
    spark: SparkSession,
    source: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a catalog table, plain files or the current snapshot of a ``StoredTable``."""
    if "/" in source and not is_stored_table(spark, source):
        return spark.read.load(
            resolve_published_folder(spark, source), file_format, schema
        )
    df = open_table(spark, source).read() if "/" in source else spark.table(source)
    if schema is None:
        return df
    check_schema(df.schema, schema)
    projected_df = df.select(*schema.names)
    void_columns = [name for name, dtype in projected_df.dtypes if dtype == "void"]
    return projected_df.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in void_columns}
    )


def read_events(
    spark: SparkSession,
    source: str,
    extension: str = EXTENSION,
    file_format: str = "parquet",
) -> DataFrame:
    """Read nested events. ``extension`` is the name of the source struct that holds site-specific fields."""
    events = read_table(spark, source, event_schema(extension), file_format)
    return (
        events
        if extension == EXTENSION
        else events.withColumnRenamed(extension, EXTENSION)
    )


def read_profiles(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a profile export or extract."""
    return read_table(spark, source, PROFILE_SCHEMA, file_format)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read raw feed messages."""
    return read_table(spark, source, FEED_SCHEMA)


def read_query_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the log of submitted SQL queries."""
    return read_table(spark, source, QUERY_LOG_SCHEMA)


def read_query_files(spark: SparkSession, query_dir: str) -> DataFrame:
    """Recursively read the ``.sql`` files in a directory into the query log schema, plus each file's ``path``."""
    files_df = spark.read.text(
        query_dir, wholetext=True, pathGlobFilter="*.sql", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("query_id"),
        F.col("value").alias("sql"),
        F.col("_metadata.file_modification_time").alias("submitted_at"),
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
    )
