"""Read-only execution of saved SQL queries."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant, instant
from trailtally.functions.sql_text import STRING_LITERAL
from trailtally.schemas import EVENT_TABLE, TABLE_SCHEMAS, YEAR_COLUMN
from trailtally.sources.readers import read_table
from trailtally.sources.store import EVENT_ORDER, sortable_splits
from trailtally.workspace import delete_staging_dirs, staged

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Saved queries use identityMap['ECID'][0], which fails on an empty array in ANSI mode.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Many queries run concurrently, so small scans do not need to be split to keep all cores busy.
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.ui.explainMode": "simple",
    # Each query is short and runs once, so generating a dedicated hash map is not worth the codegen cost.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}
_COPY_ORDER = (YEAR_COLUMN, "eventType", *EVENT_ORDER)
# Constructs that let a SELECT call arbitrary Java methods or shell commands. Matched after masking string literals.
_CODE_EXECUTION_PATTERN = re.compile(
    r"(?i)\b(?:java_method|(?:try_)?reflect|identifier)\s*\(|using\s*r?''"
)
_QUOTED_PATTERN = re.compile(rf"{STRING_LITERAL}|`(?P<name>[^`]*+)`")
# Raw strings and comments can change how Spark parses quotes. If they may be present, bare keywords are rejected too.
_ESCAPE_OR_COMMENT_PATTERN = re.compile(r"""\\['"]|--|/\*""")
_CODE_KEYWORD_PATTERN = re.compile(
    r"(?is)\b(java_method|(try_)?reflect|identifier)\b|\b(transform|map|reduce)\b.*using\b"
)
_CURRENT_TIME_PATTERN = re.compile(
    rf"(?i){STRING_LITERAL}|`[^`]*`|(?<![\w.])current_(date|timestamp)\b(?:\s*\(\s*\))?"
)


class ReadOnlySql:
    """An isolated session that exposes input tables as temp views and only accepts read-only queries.

    ``CURRENT_DATE`` and ``CURRENT_TIMESTAMP`` are pinned to ``as_of``, so all queries see the same time and can be
    backfilled. This only guards against accidental misuse. Access control for other tables is left to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, str],
        as_of: Instant | None = None,
    ) -> None:
        as_of_ts = instant(as_of)
        self._clock = {
            "date": f"DATE '{as_of_ts.date()}'",
            "timestamp": f"TIMESTAMP '{as_of_ts}'",
        }
        self._session = spark.newSession()
        for setting, value in _SETTINGS.items():
            self._session.conf.set(setting, value)
        self._tables = {
            name: read_table(self._session, sources[name], TABLE_SCHEMAS[name])
            for name in sources
        }
        for name, table in self._tables.items():
            table.createTempView(name)

    @contextmanager
    def staged_events(self, columns: Sequence[str]) -> Iterator[None]:
        """Temporarily point the event view at a staged copy of these columns, sorted for data skipping.

        The copy is range-partitioned by year, event type and time. This costs one shuffle, but avoids the small files
        that every query would have to scan if each input partition wrote to each year.
        """
        events = self._tables[EVENT_TABLE]
        selected_columns = [
            name
            for name in events.columns
            if name in (*columns, YEAR_COLUMN, "timestamp")
        ]
        with sortable_splits(self._session):
            num_partitions = max(
                1, events.select(*selected_columns).rdd.getNumPartitions()
            )
            sorted_df = events.repartitionByRange(
                num_partitions, *_COPY_ORDER
            ).sortWithinPartitions(*_COPY_ORDER)
            staged_df = staged(sorted_df.select(*selected_columns), YEAR_COLUMN)
        staged_df.select(*selected_columns).createOrReplaceTempView(EVENT_TABLE)
        try:
            yield
        finally:
            events.createOrReplaceTempView(EVENT_TABLE)
            delete_staging_dirs(staged_df)

    def query(self, sql: str) -> DataFrame:
        """Validate and plan a single query, which must not have comments or a trailing semicolon."""
        masked_sql = _QUOTED_PATTERN.sub(
            lambda match: "''" if match["name"] is None else f" {match['name']} ", sql
        )
        if (
            _CODE_EXECUTION_PATTERN.search(masked_sql)
            or _ESCAPE_OR_COMMENT_PATTERN.search(sql)
            and _CODE_KEYWORD_PATTERN.search(sql)
        ):
            raise ValueError("A stored query may not call Java methods or scripts")
        sql = _CURRENT_TIME_PATTERN.sub(
            lambda match: self._clock[match[1].lower()] if match[1] else match[0], sql
        )
        # Spark executes commands eagerly, so wrap the statement in a FROM clause, where only a query parses.
        return self._session.sql(f"SELECT * FROM (\n{sql}\n)")
