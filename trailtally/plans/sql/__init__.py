"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements define the expected results and are not optimised for scale. Tests compare each job with
its reference statement, if it has one. Timestamps are returned as timezone-naive UTC.
"""

import re
from importlib.resources import files

# CTEs that statements can reference without defining them. Each must be listed after its dependencies.
SHARED_CTES = (
    "flat_events",
    "visitor_events",
    "export_rows",
    "incoming_rows",
    "links",
    "feed_lines",
    "query_findings",
)


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement and prepend the shared CTEs it depends on."""
    body = _read_resource(f"{job_name}.sql")
    cte_definitions = []
    for cte_name in reversed(SHARED_CTES):
        if re.search(rf"\b{cte_name}\b", " ".join([body, *cte_definitions])):
            cte_definitions.insert(
                0, f"{cte_name} AS (\n{_read_resource('shared', f'{cte_name}.sql')})"
            )
    return (
        f"WITH {', '.join(cte_definitions)}\nSELECT * FROM (\n{body})"
        if cte_definitions
        else body
    )


def _read_resource(*path_parts: str) -> str:
    return files(__name__).joinpath(*path_parts).read_text(encoding="utf-8")
