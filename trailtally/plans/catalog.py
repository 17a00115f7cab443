"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailtally.plans import (
    acquisition,
    engagement,
    exploration,
    governance,
    identity,
    ingestion,
    predictions,
    reports,
    retention,
    saved_sql,
    snapshots,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    engagement,
    acquisition,
    retention,
    identity,
    reports,
    snapshots,
    ingestion,
    governance,
    exploration,
    predictions,
    streams,
    saved_sql,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
