import os

import pytest

from tests.awkward import write_edge_case_tables
from tests.building import append_parquet_file
from trailtally import build_session
from trailtally.operators.skew import BROADCAST_SETTING
from trailtally.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving time to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with both join strategies: broadcast (small batches) and salted (batches too large to broadcast)."""
    if request.param == "salted":
        spark.conf.set(BROADCAST_SETTING, "-1")
    yield request.param
    spark.conf.unset(BROADCAST_SETTING)
