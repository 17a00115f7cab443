import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: Hypothesis examples run alongside a busy Spark session, so their timings are unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the rows of the documents table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
