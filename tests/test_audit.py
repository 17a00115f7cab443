"""Tests for the stored SQL audit rules. The queries are synthetic and never executed."""

from tests.comparing import rows, sorted_rows
from trailtally.plans import governance
from trailtally.sources.readers import read_table

HEADER = "-- name: q\n-- description: d\n-- category: c\n-- owner: o\n"

# Query templates grouped by expected verdict. E is the event table and Y is its year column.
QUERIES_BY_VERDICT = {
    None: [
        "SELECT 1 FROM {E} WHERE {Y} = 2024",
        "SELECT 1 FROM lake.`{E}` AS e WHERE 2023 <= e.{Y} AND x",
        "SELECT 1 FROM {E} WHERE {E}.{Y} BETWEEN 2022 AND 2023",
        "SELECT 1 FROM {E} WHERE x AND ({Y} = 2022 OR {Y} IN (2023, '2024'))",
        "SELECT 1 FROM {E} e WHERE e.{Y} = 2024 OR (e.{Y} = 2023 AND month(timestamp) = 12) GROUP BY 1",
        "SELECT 1 FROM {E} WHERE {Y} > year(current_date - INTERVAL 2 WEEK) AND (a OR b)",
        "SELECT 1 FROM {E} WHERE ({Y}) = 2024",
        "SELECT 1 FROM {E} WHERE CAST({Y} AS int) = 2024",
        "SELECT 1 FROM (SELECT * FROM {E}) e WHERE e.{Y} = 2024",
        "SELECT 1 FROM (SELECT * FROM (SELECT _id, e.{Y} FROM {E} e WHERE x = 1)) WHERE {Y} = 2024",
        "WITH a AS (SELECT k FROM {E} WHERE {Y} < 2024) SELECT count(*) FROM a",
        "SELECT 1 FROM p LEFT JOIN {E} e ON e.k = p.k AND e.{Y} = 2024",
        "SELECT 1 FROM {E} e INNER JOIN p ON e.k = p.k AND e.{Y} = 2024",
        "SELECT 1 FROM {E} e LEFT JOIN p ON e.k = p.k WHERE e.{Y} = 2024",
        "SELECT '{E}' FROM {E}_archive /* FROM {E} */",
        "SELECT 1 FROM {E} WHERE " + "(" * 600 + "{Y} = 2024" + ")" * 600,
        "SELECT 1 FROM {E} WHERE " + "x = 1 AND " * 20_000 + "{Y} = 2024",
    ],
    "unrestricted": [
        "SELECT {Y} FROM /* raw */ {E} GROUP BY {Y}",
        "SELECT 1 FROM {E} -- WHERE {Y} = 2024",
        "SELECT 1 FROM {E} WHERE x = '{Y} = 2024'",
        "SELECT 1 FROM {E} WHERE x = 'it\\'s AND {Y} = 2024 --'",
        "SELECT 1 FROM {E} WHERE {Y} = 2024 OR x",
        "SELECT 1 FROM {E} WHERE a AND (x OR {Y} = 2024)",
        "SELECT 1 FROM {E} WHERE {Y} >= 0",
        "SELECT 1 FROM {E} WHERE {Y} <= 9999 AND 1970 < {Y} AND {Y} IS NOT NULL AND {Y} BETWEEN 1900 AND 2100",
        "SELECT 1 FROM (SELECT 2024 AS {Y}, _id FROM {E}) t WHERE {Y} = 2024",
        "SELECT 1 FROM p, {E} e WHERE p.{Y} = 2024",
        "SELECT 1 FROM {E} a JOIN {E} b USING (k) WHERE a.{Y} = 2024",
        "SELECT 1 FROM {E} WHERE {Y} = 2024 AND k IN (SELECT k FROM {E})",
        "SELECT 1 FROM {E} UNION ALL SELECT 1 FROM {E} WHERE {Y} = 2024",
        "SELECT 1 FROM {E}; SELECT (1 FROM {E}",
        "SELECT 1 FROM " + "(" * 5_000 + "{E}",
    ],
    "undecided": [
        "SELECT 1 FROM (SELECT max({Y}) AS {Y} FROM {E}) t WHERE {Y} = 2024",
        "SELECT 1 FROM (SELECT {Y} AS filed FROM {E}) t WHERE filed = 2024",
        "SELECT 1 FROM (SELECT * FROM {E} LIMIT 5) WHERE {Y} = 2024",
        "SELECT 1 FROM {E} WHERE CASE WHEN a = 1 AND {Y} = 2024 AND b = 1 THEN true ELSE true END",
        "SELECT 1 FROM {E} WHERE {Y} <> 2020 AND {Y} NOT IN (2021) AND NOT {Y} = 2022",
        "SELECT 1 FROM {E} WHERE NOT (a AND {Y} = 2024)",
        "SELECT 1 FROM {E} WHERE {Y} = year(timestamp)",
        "SELECT 1 FROM {E} e LEFT OUTER JOIN p ON e.{Y} = 2024",
        "SELECT 1 FROM {E} a, {E} b WHERE a.{Y} = 2024 OR b.{Y} = 2024",
        "WITH a AS (SELECT * FROM {E}) SELECT 1 FROM a x JOIN a y ON x.{Y} = 2024",
        "SELECT 1 FROM ({E} e JOIN p ON e.k = p.k)",
    ],
}


def test_unpruned_scan_audit_handles_invalid_sql(spark, awkward_dir):
    count_columns = ("event_reads", "unpruned_reads", "undecided_reads")
    findings = rows(governance.audit_unpruned_scans(spark, awkward_dir), *count_columns)
    assert findings and all(
        0 < unpruned + undecided <= reads for reads, unpruned, undecided in findings
    )


def test_validation_results_are_partitioned_by_verdict(spark, awkward_dir, tmp_path):
    results_df = governance.validate_queries(spark, awkward_dir, str(tmp_path))
    (rejected_path,) = tmp_path.glob("validate_queries/verdict=rejected")
    rejected_df = read_table(spark, str(rejected_path))
    assert sorted_rows(rejected_df, "query_id") == sorted_rows(
        results_df.filter("NOT passed"), "query_id"
    )
    assert all(messages for (messages,) in rows(rejected_df, "messages"))


def test_validates_directory_of_sql_files(spark, tmp_path):
    files = {
        "good.sql": f"{HEADER}SELECT 1",
        "bad.sql": "SELECT 1",
        "notes.txt": "not a query",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    results = rows(
        governance.validate_queries(spark, str(tmp_path), sql_dir=str(tmp_path)),
        "path",
        "passed",
    )
    assert {path.rpartition("/")[2]: passed for path, passed in results} == {
        "good.sql": True,
        "bad.sql": False,
    }
