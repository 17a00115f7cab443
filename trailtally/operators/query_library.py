"""Operators for the named query library derived from the query log, including upserts from pushed SQL files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from trailtally.operators.keyed import get_latest_per_key

SUBMISSION_ORDER = ("submitted_at", "query_id")
SQL_SUFFIX = ".sql"


def compute_push_outcome(files: DataFrame, library: DataFrame) -> DataFrame:
    """Return the pre-push ``status`` and post-push ``entry`` for each name in the ``checked_files`` or the library.

    For each name, the last valid file in path order is pushed, even if its SQL is unchanged. Nothing is deleted.
    """
    candidate = F.struct(
        F.split("path", "/").alias("segments"), "query_id", "path", "sql"
    )
    incoming = files.groupBy("name").agg(
        F.max(F.when(F.col("passed"), candidate)).alias("file"),
        F.count_if(~F.col("passed")).alias("rejected"),
    )
    stored = library.select("name", F.struct("sql", "path", "action").alias("stored"))
    is_new = F.col("stored").isNull()
    is_pushed = F.col("file").isNotNull()
    action = F.when(is_pushed, F.when(is_new, "created").otherwise("updated")).alias(
        "action"
    )
    return incoming.join(stored, "name", "full").select(
        "name",
        F.when(is_new, "NEW")
        .when(F.col("rejected").isNull(), "MISSING")
        .otherwise("MATCH")
        .alias("status"),
        action,
        "file.path",
        F.coalesce("rejected", F.lit(0)).alias("rejected_files"),
        F.when(is_pushed, F.struct("file.sql", "file.path", action))
        .otherwise(F.col("stored"))
        .alias("entry"),
    )


def find_referenced_columns(queries: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` referenced by any ``statement``. A ``*`` outside ``count(*)`` matches every column."""
    normalised_sql = F.regexp_replace(
        F.lower("statement"), r"\bcount\s*\(\s*\*\s*\)", ""
    )
    matches = queries.agg(
        *(
            F.bool_or(normalised_sql.rlike(rf"\*|\b{column.lower()}\b"))
            for column in columns
        )
    ).first()
    return [column for column, is_referenced in zip(columns, matches) if is_referenced]
