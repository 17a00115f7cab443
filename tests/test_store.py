"""Tests for stored tables, readers and the shared staging and checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import make_event, create_events_df
from tests.comparing import rows, sorted_rows
from trailtally.plans import ingestion
from trailtally.plans.locations import load_events
from trailtally.schemas import EVENT_SCHEMA, SchemaMismatchError
from trailtally.sources import folders
from trailtally.sources.exports import publish
from trailtally.sources.readers import read_events, read_table
from trailtally.sources.store import KeyedTable, StoredTable
from trailtally.workspace import delete_staging_dirs, get_app_checkpoint_dir, staged


@pytest.fixture
def pairs(spark):
    def create_df(*values):
        return spark.createDataFrame(
            pa.table(list(zip(*values)), ["key", "value"]), "key string, value long"
        )

    return create_df


def collect_json_rows(events):
    return sorted_rows(
        events.select(
            F.to_json(F.struct(*EVENT_SCHEMA.names, F.unix_micros("timestamp")))
        )
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("stopped for the test").cast("long")
            )
        )
    assert rows(table.read()) == [("a", 1)]
    assert rows(
        table.replace(table.read().withColumn("value", F.col("value") + 1))
    ) == [("a", 2)]
    assert len(table.superseded_folders()) == 2


def test_commit_without_success_marker_is_ignored(spark, tmp_path, pairs):
    writer = pairs(("partial", 0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{tmp_path}/_commit=00000001-add-first")
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(pairs(("a", 1)), "first")
    assert rows(table.read()) == [("a", 1)]


def test_named_batch_append_is_idempotent_even_after_compaction(spark, tmp_path, pairs):
    table = StoredTable(spark, f"{tmp_path}/odd name [1]")
    for batch in ("first", "second", "first"):
        table.append(pairs((batch, 1)), batch)
    table.compact()
    table.append(pairs(("second", 1)), "second")
    assert sorted_rows(table.read()) == [("first", 1), ("second", 1)]
    assert len(table.current_folders()) == 1


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path, pairs):
    with pytest.raises(ValueError, match="batch name"):
        StoredTable(spark, str(tmp_path)).append(pairs(("a", 1)), "../elsewhere")


def test_read_table_applies_keyed_table_upserts_and_deletes(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((None, 1), ("kept", 1), ("removed", 1), ("back", 1)))
    table.upsert(
        pairs((None, 2), ("new", 2)),
        replacing=pairs((None, 1), ("removed", 1), ("back", 1)),
    )
    table.upsert(pairs(("back", 3)))
    expected = [(None, 2), ("back", 3), ("kept", 1), ("new", 2)]
    assert sorted_rows(read_table(spark, str(tmp_path))) == expected
    table.compact()
    assert sorted_rows(read_table(spark, str(tmp_path))) == expected


def test_year_partitioned_table_round_trips_by_path_and_table_name(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingestion.event_table_by_year(
            spark, awkward_dir, table_name="events_by_year", output_dir=str(tmp_path)
        )
    path = f"{tmp_path}/event_table_by_year"
    expected = collect_json_rows(load_events(spark, awkward_dir))
    assert collect_json_rows(read_events(spark, path)) == expected
    assert collect_json_rows(read_events(spark, "events_by_year")) == expected
    assert collect_json_rows(spark.read.parquet(path)) == expected
    assert (Path(path) / "_acp_year=2023").is_dir()


def test_flatten_events_rerun_exposes_no_duplicates_to_external_readers(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        flattened_df = ingestion.flatten_events(spark, awkward_dir, str(tmp_path))
    path = f"{tmp_path}/flatten_events"
    assert (
        sorted_rows(pq.read_table(path))
        == sorted_rows(spark.read.parquet(path))
        == sorted_rows(flattened_df)
    )
    assert flattened_df.count() == load_events(spark, awkward_dir).count()


def test_publish_recovers_from_failed_write_and_interruption_between_renames(
    spark, tmp_path, pairs, monkeypatch
):
    path = f"{tmp_path}/table"
    original_rename = folders.rename
    published_df = publish(pairs(("a", 1)), path)
    with pytest.raises(PySparkException):
        publish(
            published_df.withColumn(
                "value", F.raise_error("stopped for the test").cast("long")
            ),
            path,
        )
    assert rows(spark.read.parquet(path)) == [("a", 1)]

    def interrupt_final_rename(spark, source, destination):
        if destination == path:
            raise KeyboardInterrupt
        original_rename(spark, source, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "rename", interrupt_final_rename)
        publish(pairs(("b", 2)), path)
    publish(read_table(spark, path).union(pairs(("c", 3))), path)
    assert sorted_rows(spark.read.parquet(path)) == [("b", 2), ("c", 3)]


def test_external_files_are_not_overwritten_or_deleted(spark, tmp_path, pairs):
    pairs(("a", 1)).write.parquet(f"{tmp_path}/foreign")
    external_df = spark.read.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError):
        publish(pairs(("b", 2)), f"{tmp_path}/foreign")
    staged_df = staged(external_df)
    delete_staging_dirs(external_df, staged_df)
    assert rows(external_df) == [("a", 1)] and not any(
        folders.exists(spark, file) for file in staged_df.inputFiles()
    )


def test_many_small_appends_make_large_table_eligible_for_compaction(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(200_000))
    for _ in range(3):
        table.append(spark.range(1))
    assert not table.is_worth_compacting()
    monkeypatch.setattr("trailtally.sources.store.COMPACTION_FOLDERS", 3)
    assert table.is_worth_compacting()


def test_empty_event_table_can_be_read_back(spark, empty_dir, tmp_path):
    summary = ingestion.event_table_by_year(
        spark, empty_dir, table_name="no_events", output_dir=str(tmp_path)
    )
    assert (
        rows(summary)
        == rows(read_events(spark, f"{tmp_path}/event_table_by_year"))
        == []
    )


def test_event_table_by_year_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = create_events_df(spark, make_event()).withColumns(
        {"web": F.col("web").dropFields("webReferrer"), "_id": F.lit(1)}
    )
    invalid_df.write.parquet(f"{tmp_path}/experience_events.parquet")
    with pytest.raises(
        SchemaMismatchError, match="_id is int, not string; web.webReferrer is missing"
    ):
        ingestion.event_table_by_year(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_read_events_supports_multiple_formats_and_custom_extension_column(
    spark, tmp_path, file_format
):
    events = create_events_df(spark, make_event(campaign="spring"))
    events.withColumnRenamed("_myorg", "_shop").write.save(
        f"{tmp_path}/events", file_format, partitionBy="_acp_year"
    )
    assert collect_json_rows(
        read_events(spark, f"{tmp_path}/events", "_shop", file_format)
    ) == collect_json_rows(events)


def test_redelivery_cleanup_writes_full_deduplicated_rows_and_separates_null_ids(
    spark, awkward_dir, tmp_path
):
    report = ingestion.event_redelivery_cleanup(spark, awkward_dir, str(tmp_path))
    events = load_events(spark, awkward_dir)
    output_dir = f"{tmp_path}/event_redelivery_cleanup"
    deduplicated_rows = collect_json_rows(read_events(spark, f"{output_dir}/events"))
    assert len(deduplicated_rows) == report.count() and set(deduplicated_rows) < set(
        collect_json_rows(events)
    )
    assert collect_json_rows(
        read_events(spark, f"{output_dir}/without_id")
    ) == collect_json_rows(events.filter("_id IS NULL"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("current", "is_moved"),
    [
        (None, True),
        ("file:/tmp/other/app", True),
        ("hdfs://host:8020/shared/app", False),
    ],
)
def test_session_checkpoint_dir_takes_precedence(current, is_moved):
    set_dir_calls = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: current,
        setCheckpointDir=set_dir_calls.append,
    )
    get_app_checkpoint_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
        )
    )
    assert set_dir_calls == (["hdfs:///shared/"] if is_moved else [])
