"""Full-refresh exports, stored as plain Parquet directories that any tool can read.

Each export is written to a staging directory and renamed into place once complete::

    flat_events/                            current data only
    flat_events.versions/00000002-old/      data replaced by the second write

Nothing is deleted. Anything under ``.versions`` can be expired once the table directory exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailtally.schemas import YEAR_COLUMN
from trailtally.sources import folders
from trailtally.sources.store import EVENT_ORDER, is_stored_table, quoted, write_parquet

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the data at ``path`` with ``df`` and read it back. The result is valid until the next write.

    ``df`` may itself be read from ``path``. Raises ``FileExistsError`` if ``path`` holds unmanaged files.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    entries = folders.glob_paths(spark, path, "*")
    if (
        folders.is_file(spark, path)
        or entries
        and _PUBLISHED_MARKER not in entries
        and not is_stored_table(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that were not published there")
    versions = folders.glob_paths(spark, f"{path}.versions", "[0-9]*-*")
    version_prefix = f"{path}.versions/{int(versions[-1].partition('-')[0]) + 1 if versions else 1:08d}"
    write_parquet(df, f"{version_prefix}-new", partition_by, sort_by)
    folders.touch(spark, f"{version_prefix}-new/{_PUBLISHED_MARKER}")
    if folders.exists(spark, path):
        folders.rename(spark, path, f"{version_prefix}-old")
    folders.rename(spark, f"{version_prefix}-new", path)
    if entries:
        spark.catalog.refreshByPath(path)
    published_df = spark.read.load(
        folders.escape_glob(path), "parquet", df.schema, basePath=path
    )
    return published_df.select(*map(quoted, df.columns))


def publish_events(events: DataFrame, path: str) -> DataFrame:
    """Publish nested events, partitioned by year and sorted by time to enable data skipping on time filters."""
    return publish(events, path, YEAR_COLUMN, EVENT_ORDER)


def resolve_published_folder(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the latest complete staging directory if a job stopped just before the final rename."""
    if folders.exists(spark, path):
        return path
    versions_dir = f"{path.rstrip('/')}.versions"
    markers = folders.glob_paths(spark, versions_dir, f"*-new/{_PUBLISHED_MARKER}")
    return f"{versions_dir}/{markers[-1].partition('/')[0]}" if markers else path


def register_view(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace a catalog view over the published directory."""
    quoted_name = ".".join(map(quoted, name.split(".")))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{quoted(folders.escape_glob(path))}"
    )
