"""Commit-based Parquet tables that stay consistent when a job is interrupted or retried.

Every write goes to a new numbered subdirectory and is committed once Spark adds the ``_SUCCESS`` marker.
Readers load the latest full commit and all subsequent appends::

    sessions/_commit=00000001-full/
    sessions/_commit=00000002-add-<batch name>/

Files are never overwritten or deleted. A table supports one writer at a time and any number of readers.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailtally.operators.keyed import (
    build_key_filter,
    get_latest_per_key,
    anti_join_on_keys,
)
from trailtally.schemas import EVENT_SCHEMA, YEAR_COLUMN
from trailtally.sources import folders

COMPACTION_THRESHOLD = 0.2
COMPACTION_FOLDERS = 200
EVENT_ORDER = ("timestamp", "_id")
SORT_INPUT_SETTING = "spark.trailtally.maxSortInputBytes"
MAX_SORT_INPUT_BYTES = 16 * 2**20

_COMMIT_COLUMN = "_commit"
_TOMBSTONE_COLUMN = "_removed"
_FULL_COMMIT = "full"
_APPEND_COMMIT = "add"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_COMMIT_FOLDER_PATTERN = re.compile(rf"{_COMMIT_COLUMN}=(\d+)-([a-z]+)-?([^/]*)")


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str
    folder: str


class StoredTable:
    """A table that supports full replacement and appends.

    ``sort_by`` sorts the rows within each file to enable data skipping on those columns.
    ``schema`` specifies the columns to read; if omitted, it is inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | None = None,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._written_schema = None
        self._partition_by = partition_by
        self._sort_by = sort_by

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self._finished())

    def has_batch(self, batch_name: str | None) -> bool:
        """Return whether an append with this batch name has been committed."""
        return any(
            commit.kind == _APPEND_COMMIT and commit.batch == batch_name
            for commit in self._finished()
        )

    def version(self) -> str | None:
        """Return the version or batch name of the latest completed commit, if any."""
        commits = self._finished()
        return (commits[-1].batch or None) if commits else None

    def current_folders(self) -> list[str]:
        """Return the Parquet directories that make up the current snapshot, oldest first."""
        commits = self._finished()
        base_number = max(
            (commit.number for commit in commits if commit.kind == _FULL_COMMIT),
            default=0,
        )
        return [commit.folder for commit in commits if commit.number >= base_number]

    def superseded_folders(self) -> list[str]:
        """Return the directories older than the latest full commit, which a retention policy may delete.

        The last append is always excluded, because its batch may be replayed after a restart.
        """
        base_dir = min(self.current_folders(), default="")
        retained = [
            commit for commit in self._finished() if commit.kind == _APPEND_COMMIT
        ][-1:]
        return [
            commit.folder
            for commit in self._started()
            if commit.folder < base_dir and commit not in retained
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current_folders()).drop(_COMMIT_COLUMN)

    def read_batch(self, batch_name: str) -> DataFrame:
        """Return the rows appended by the given batch."""
        paths = [
            commit.folder
            for commit in self._finished()
            if commit.kind == _APPEND_COMMIT and commit.batch == batch_name
        ]
        return self._scan(paths).drop(_COMMIT_COLUMN)

    def replace(self, df: DataFrame, version: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the new snapshot."""
        self._write(df, _FULL_COMMIT, version, self._started())
        return self.read()

    def bring_to(
        self, version: str, build: Callable[[], DataFrame], force: bool = False
    ) -> str:
        """Rebuild the table with ``build`` if forced or not at ``version``, and return its Parquet directory."""
        all_commits = self._started()
        completed = self._finished() if all_commits and not force else []
        if completed and (completed[-1].kind, completed[-1].batch) == (
            _FULL_COMMIT,
            version,
        ):
            return completed[-1].folder
        return self._write(build(), _FULL_COMMIT, version, all_commits)

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows. The write is idempotent when a batch name is given."""
        if not self.has_batch(batch_name):
            self._write(df, _APPEND_COMMIT, batch_name, self._started())

    def is_worth_compacting(self) -> bool:
        """Return whether appends have reached the size ratio threshold or are numerous enough to slow down reads."""
        paths = self.current_folders()
        if len(paths) > COMPACTION_FOLDERS:
            return True
        sizes = [folders.size_in_bytes(self.spark, path) for path in paths]
        return len(sizes) > 1 and sum(sizes[1:]) >= COMPACTION_THRESHOLD * sum(sizes)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single full commit of well-sized files."""
        if len(self.current_folders()) > 1:
            df = self.read()
            sort_columns = _get_sort_columns(self._partition_by, self._sort_by)
            self.replace(
                df.repartitionByRange(*sort_columns)
                if sort_columns
                else df.hint("rebalance")
            )

    def _started(self) -> list[_Commit]:
        return self._writes(f"{_COMMIT_COLUMN}=*")

    def _finished(self) -> list[_Commit]:
        return self._writes(f"{_COMMIT_COLUMN}=*/_SUCCESS")

    def _writes(self, pattern: str) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.match,
            folders.glob_paths(self.spark, self.path, pattern),
        )
        return [
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch_name: str | None,
        all_commits: list[_Commit],
    ) -> str:
        if batch_name is not None and not re.fullmatch(r"[A-Za-z0-9._-]+", batch_name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '.', '_' and '-': {batch_name!r}"
            )
        next_number = max((commit.number for commit in all_commits), default=0) + 1
        commit_dir = f"{self.path}/{_COMMIT_COLUMN}={next_number:08d}-{kind}" + (
            f"-{batch_name}" if batch_name else ""
        )
        write_parquet(df, commit_dir, self._partition_by, self._sort_by)
        self._written_schema = df.schema
        return commit_dir

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"No finished write under {self.path}")
        schema = self._schema or self._written_schema
        df = self.spark.read.load(
            list(map(folders.escape_glob, paths)), "parquet", schema, basePath=self.path
        )
        return (
            df
            if schema is None
            else df.select(*map(quoted, schema.names), _COMMIT_COLUMN)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, sort_by=keys)
        self.keys = list(keys)

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``where`` is a predicate on key columns, and ``among`` holds lookup values for a subset of them. Both apply
        before versions are merged, so looking up a small batch does not shuffle the table.
        """
        key_filter = None if among is None else build_key_filter(among, among.columns)

        def scan_filtered(paths: Sequence[str]) -> DataFrame:
            df = self._scan(paths) if where is None else self._scan(paths).filter(where)
            return key_filter(df) if key_filter else df

        paths = self.current_folders()
        df = scan_filtered(paths[:1])
        if len(paths) > 1:
            changes = scan_filtered(paths[1:])
            df = anti_join_on_keys(df, changes, self.keys).unionByName(
                get_latest_per_key(changes, self.keys, [_COMMIT_COLUMN])
            )
        return df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(
            _COMMIT_COLUMN, _TOMBSTONE_COLUMN
        )

    def read_batch(self, batch_name: str, removed: bool = False) -> DataFrame:
        """Return the rows upserted by the given batch, or the rows it deleted if ``removed`` is true."""
        return (
            super()
            .read_batch(batch_name)
            .filter(F.col(_TOMBSTONE_COLUMN) == removed)
            .drop(_TOMBSTONE_COLUMN)
        )

    def upsert(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key, and write tombstones for keys that are in ``replacing`` but not in ``df``."""
        changes = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if replacing is not None:
            combined_df = changes.unionByName(
                replacing.withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            )
            changes = get_latest_per_key(
                combined_df, self.keys, [~F.col(_TOMBSTONE_COLUMN)]
            )
        self.append(changes, batch_name)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch_name: str | None,
        all_commits: list[_Commit],
    ) -> str:
        is_deleted = (
            F.col(_TOMBSTONE_COLUMN)
            if _TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        flagged_df = df.withColumn(_TOMBSTONE_COLUMN, is_deleted).withMetadata(
            _TOMBSTONE_COLUMN, {"keys": self.keys}
        )
        return super()._write(flagged_df, kind, batch_name, all_commits)


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains commit directories, completed or not, rather than plain files."""
    return bool(folders.glob_paths(spark, path, f"{_COMMIT_COLUMN}=*"))


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the existing table at ``path``, inferring its keys or partition column from the files."""
    table = StoredTable(spark, path)
    schema = table.read().schema
    if _TOMBSTONE_COLUMN in schema.names:
        return KeyedTable(spark, path, schema[_TOMBSTONE_COLUMN].metadata["keys"])
    partitions = folders.glob_paths(spark, table.current_folders()[0], "*=*")
    partition_col = partitions[0].partition("=")[0] if partitions else None
    return (
        event_table(spark, path, None)
        if partition_col == YEAR_COLUMN
        else StoredTable(spark, path, partition_by=partition_col)
    )


def event_table(
    spark: SparkSession, path: str, schema: StructType | None = EVENT_SCHEMA
) -> StoredTable:
    """Return a nested event table, partitioned by year and sorted by time to enable data skipping on time filters."""
    return StoredTable(
        spark, path, schema=schema, partition_by=YEAR_COLUMN, sort_by=EVENT_ORDER
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new Parquet directory, adding a ``_SUCCESS`` marker on completion."""
    if sort_columns := _get_sort_columns(partition_by, sort_by):
        df = df.sortWithinPartitions(*sort_columns)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with (
        sortable_splits(df.sparkSession)
        if sort_columns or partition_by
        else nullcontext()
    ):
        writer.parquet(path, partitionBy=partition_by)
    if partition_by and not folders.glob_paths(df.sparkSession, path, "*=*"):
        # An empty partitioned write produces no data files, so add an empty one for schema inference.
        df.limit(0).drop(partition_by).write.parquet(
            f"{path}/{partition_by}=__HIVE_DEFAULT_PARTITION__"
        )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits at ``SORT_INPUT_SETTING`` bytes so that each task can sort in memory.

    Nested events expand to about twenty times their Parquet size in a sort, so splits of Spark's default size would
    spill the table to disk before it is written. A row group is never split.
    """
    original_size = spark.conf.get(_SPLIT_SETTING)
    max_size = spark.conf.get(SORT_INPUT_SETTING, str(MAX_SORT_INPUT_BYTES))
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(original_size) <= to_bytes(max_size):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, max_size)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_size)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _get_sort_columns(partition_by: str | None, sort_by: Sequence[str]) -> list[str]:
    return [partition_by, *sort_by] if partition_by and sort_by else list(sort_by)
