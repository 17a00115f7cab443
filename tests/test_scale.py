"""Tests for scalability on large tables: scan pruning, query plans without cross joins, and data skew handling."""

import math
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import NOW, ago, make_event, create_events_df
from tests.comparing import assert_same_result, query, sorted_rows
from trailtally.operators.acquisition import form_outcomes
from trailtally.operators.events import visitor_events
from trailtally.operators.neighbours import with_next, with_previous
from trailtally.operators.quantiles import exact_quantiles
from trailtally.operators.retention import churn_analysis
from trailtally.operators.skew import salted_join
from trailtally.operators.stitching import event_identity_stitching
from trailtally.plans.catalog import discover_jobs
from trailtally.plans.locations import load_events, load_profiles
from trailtally.plans.sql import load_statement
from trailtally.sources.exports import publish
from trailtally.sources.store import event_table


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    event_table(spark, f"{data_dir}/experience_events.parquet").replace(
        load_events(spark, awkward_dir)
    )
    publish(
        load_profiles(spark, awkward_dir), f"{data_dir}/profile_snapshot_export.parquet"
    )
    return data_dir


@pytest.fixture
def shuffled_joins(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = spark.newSession()
    for config_key, value in settings.items():
        session.conf.set(config_key, value)
    return session


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_rows(df):
    # Reference every column so the optimizer does not prune the window functions that compute them.
    unpruned_df = df.filter(F.xxhash64("*") != 0)
    return (
        unpruned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def extract_scan_detail(plan, label):
    return " ".join(re.findall(rf"{label}: (.*)", plan))


@pytest.mark.parametrize(
    "name",
    [
        "daily_active_users",
        "new_user_registrations",
        "registrations_across_years",
        "active_users_subtotals",
        "churn",
    ],
)
def test_time_range_scans_prune_partitions_row_groups_and_nested_columns(
    spark, partitioned_dir, capsys, name
):
    data_dir = str(partitioned_dir)
    result_df = (
        churn_analysis(load_events(spark, data_dir), NOW)
        if name == "churn"
        else discover_jobs()[name](spark, data_dir)
    )
    plan = get_query_plan(result_df, capsys)
    assert "_acp_year" in extract_scan_detail(plan, "PartitionFilters")
    assert "GreaterThanOrEqual(timestamp" in extract_scan_detail(plan, "PushedFilters")
    read_schema = extract_scan_detail(plan, "ReadSchema")
    assert "primary" not in read_schema and not (
        "webPageDetails" in read_schema and "webReferrer" in read_schema
    )


def test_standard_reports_skip_earlier_year_partitions(spark, awkward_dir, tmp_path):
    event_table(spark, f"{tmp_path}/experience_events.parquet").replace(
        load_events(spark, awkward_dir)
    )
    old_files = list(tmp_path.glob("*/*/_acp_year=2022/*.parquet"))
    assert old_files
    for file in old_files:
        file.write_text("made unreadable for the test")
    for name in (
        "daily_active_users",
        "new_user_registrations",
        "churn_analysis",
        "earliest_events_of_year",
    ):
        assert_same_result(
            discover_jobs()[name](spark, str(tmp_path)),
            discover_jobs()[name](spark, awkward_dir),
        )


@pytest.mark.parametrize(
    "name",
    [
        "identity_resolution",
        "join_identities",
        "rolling_active_users",
        "active_users_trend",
        "heavy_visitors",
        "recency_frequency_scores",
        "churn_segment_transitions",
        "cross_device_overlap",
        "approx_audience_overlap",
        "event_identity_stitching",
    ],
)
def test_query_plans_have_no_cross_joins_or_python_udfs(
    spark, partitioned_dir, capsys, name
):
    plan = get_query_plan(discover_jobs()[name](spark, str(partitioned_dir)), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_identity_links_are_broadcast_only_when_small(
    spark, awkward_dir, capsys, either_join
):
    joined_df = discover_jobs()["join_identities"](spark, awkward_dir)
    assert ("_salt" in get_query_plan(joined_df, capsys)) == (either_join == "salted")
    assert_same_result(joined_df, query(awkward_dir, load_statement("join_identities")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffled_joins, how):
    skewed_df = shuffled_joins.range(3_000).selectExpr(
        "id", "CASE WHEN id < 900 THEN NULL ELSE pmod(id * id, 40) END AS key"
    )
    lookup_df = shuffled_joins.range(50).selectExpr(
        "id AS other", "nullif(pmod(id, 20), 3) AS key"
    )
    assert_same_result(
        salted_join(skewed_df, lookup_df, "key", how, rows_per_slice=100),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("payload", ["id", "'exact copy'"])
def test_salted_join_distributes_hot_key_across_partitions(shuffled_joins, payload):
    skewed_df = shuffled_joins.range(80_000, numPartitions=64).selectExpr(
        f"{payload} AS payload", "greatest(id, 60000) AS key"
    )
    joined_df = salted_join(
        skewed_df, shuffled_joins.range(80_000).toDF("key"), "key", rows_per_slice=500
    )
    assert get_max_partition_rows(joined_df) < 20_000


def test_stitching_distributes_duplicate_events_and_resolves_their_sign_in(
    shuffled_joins,
):
    def create_duplicates_df(minutes):
        duplicates_df = create_events_df(
            shuffled_joins, *[make_event(timestamp=ago(minutes=minutes))] * 40
        ).repartition(40)
        return duplicates_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(1_500)))
        ).drop("copy")

    sign_ins = [
        make_event(timestamp=ago(minutes=minutes), crmid=crmid)
        for minutes, crmid in ((900, "a"), (30, "c"), (30, "b"))
    ]
    stitched_df = event_identity_stitching(
        create_events_df(shuffled_joins, *sign_ins)
        .union(create_duplicates_df(40))
        .union(create_duplicates_df(30))
    )
    assert sorted_rows(stitched_df.groupBy("basis", "crmid").count()) == [
        *[("own", crmid, 1) for crmid in "abc"],
        ("previous", "a", 60_000),
        ("previous", "b", 60_000),
    ]
    assert get_max_partition_rows(stitched_df) < 60_000


def test_stitching_distributes_events_from_shared_device_with_frequent_sign_ins(
    shuffled_joins,
):
    def make_identity_array(id_col):
        return F.array(F.struct(id_col.alias("id"), F.lit(False).alias("primary")))

    crmid = F.when(F.col("n") % 8 == 0, F.col("n").cast("string"))
    burst_df = create_events_df(shuffled_joins, make_event()).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(299_999)))
    )
    identity_map = F.create_map(
        F.lit("ECID"),
        make_identity_array(F.lit("kiosk")),
        F.lit("CRMID"),
        make_identity_array(crmid),
    )
    columns = {
        "_id": F.col("n").cast("string"),
        "timestamp": F.timestamp_millis(F.col("n") * 12),
    }
    stitched_df = event_identity_stitching(
        burst_df.withColumns(columns | {"identityMap": identity_map})
    )
    assert (
        stitched_df.filter("int(crmid) = int(event_id) - int(event_id) % 8").count()
        == 300_000
    )
    assert get_max_partition_rows(stitched_df) <= 150_000


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    "name", ["daily_active_users_backfill", "daily_active_customers", "join_identities"]
)
def test_events_are_scanned_once(spark, awkward_dir, monkeypatch, name):
    events_df = load_events(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = events_df.mapInArrow(count_rows, events_df.schema)
    monkeypatch.setattr(
        f"{discover_jobs()[name].__module__}.load_events", lambda *_: instrumented_df
    )
    assert (
        discover_jobs()[name](spark, awkward_dir).collect()
        and rows_read.value == events_df.count()
    )


@pytest.mark.parametrize("rows_per_window", [1, 6, 50_000])
def test_previous_and_next_rows_across_time_slices_match_lag_and_lead(
    spark, awkward_dir, rows_per_window
):
    order_cols = ["event_ts", "page"]
    views_df = (
        visitor_events(load_events(spark, awkward_dir))
        .select("ecid", *order_cols)
        .distinct()
    )
    for sliced_fn, window_fn in ((with_previous, F.lag), (with_next, F.lead)):
        expected_df = views_df.withColumn(
            "other",
            window_fn(F.struct(*order_cols)).over(
                Window.partitionBy("ecid").orderBy(*order_cols)
            ),
        )
        actual_df = sliced_fn(views_df, "ecid", order_cols, "other", rows_per_window)
        assert_same_result(
            *(
                df.withColumn("other", F.col("other").cast("string"))
                for df in (actual_df, expected_df)
            )
        )


def test_single_hour_burst_is_distributed_across_partitions(shuffled_joins):
    burst_df = shuffled_joins.range(600_000).selectExpr(
        "'v' AS ecid",
        "timestamp_millis(6 * id) AS event_ts",
        "id = 599999 AS is_completion",
    )
    assert (
        get_max_partition_rows(
            with_next(burst_df, "ecid", ["event_ts"], "next").dropna()
        )
        <= 250_000
    )
    completed_df = form_outcomes(burst_df).filter("NOT abandoned")
    assert (
        completed_df.count() == 300_000
        and get_max_partition_rows(completed_df) <= 150_000
    )


@pytest.mark.parametrize("band_width", [1, 7, 1_000])
def test_exact_quantiles_are_independent_of_bucket_width(spark, band_width):
    rng = random.Random(4)
    groups = {
        size: sorted(rng.randrange(-20, 60) for _ in range(size))
        for size in (1, 2, 10, 100, 301)
    }
    records = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in values
    ]
    quantiles = {"low": Fraction(7, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    bucket = F.floor(F.col("value") / band_width)
    actual_df = exact_quantiles(
        spark.createDataFrame(pa.Table.from_pylist(records)),
        "value",
        quantiles,
        bucket,
        ["group"],
    )
    assert sorted_rows(actual_df) == [
        (
            size,
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]
