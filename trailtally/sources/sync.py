"""Push and pull operations that sync keyed snapshots into stored tables.

The result is a single write that becomes visible only once complete. An interrupted run therefore leaves
the stored table intact, and the destination may be the same table that the target was read from.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailtally.operators.keyed import keyed_pull, keyed_upsert
from trailtally.sources.exports import publish

_LOG = logging.getLogger(__name__)


def push(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    destination: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the source into the target and publish the result, replacing any previous ``action`` for each key.

    An empty source usually means that an upstream export failed, so it is logged as an error.
    """
    if source.isEmpty():
        _LOG.error("The source is empty, so no key changes in %s", destination)
    return publish(
        keyed_upsert(source, target.drop("action"), keys, order_by), destination
    )


def pull(
    snapshot: DataFrame,
    working_copy: DataFrame,
    keys: Sequence[str],
    destination: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Update the working copy from the stored snapshot and publish it, omitting the actions of a previous push."""
    return publish(
        keyed_pull(
            snapshot.select(*working_copy.columns), working_copy, keys, order_by
        ),
        destination,
    )
