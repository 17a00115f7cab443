"""DuckDB reference queries defining the expected output of some corpus jobs, over views named after the tables."""

from importlib.resources import files


def load_statement(job_name: str) -> str:
    """Load the SQL statement for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
