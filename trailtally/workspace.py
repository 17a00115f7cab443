"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from pathlib import PurePosixPath
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_STAGING_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # The session config may be set after the SparkContext already has a different checkpoint directory.
        if current_dir is None or not _is_child_dir(current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailtally-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputation when a plan uses it multiple times."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a shared staging directory and read it back to truncate lineage between iterations.

    A checkpoint preserves the optimizer's size estimate, which multiplies with every join in every
    iteration. Reading the data back from Parquet lets Spark plan from its actual size.
    """
    spark = df.sparkSession
    path = generate_unique_path(spark, "stage")
    df.write.parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _STAGING_DIRS[staged_df] = path
    return staged_df


def delete_staging_dirs(*staged_dfs: DataFrame) -> None:
    """Delete the staging directories of the given DataFrames, skipping any not created by ``staged``.

    Call this only once nothing will read these DataFrames again.
    """
    for staged_df in staged_dfs:
        if path := _STAGING_DIRS.pop(staged_df, None):
            spark = staged_df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def _is_child_dir(path: str, parent_dir: str) -> bool:
    parent_parts = PurePosixPath(urlsplit(parent_dir).path or "/").parts
    return (
        PurePosixPath(urlsplit(path).path).parent.parts[-len(parent_parts) :]
        == parent_parts
    )
