"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket count digest fingerprint host ids kept key kind label line line_no lines n n_shingles node owner place "
    "removed row score section seed size token _salt"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, adding any missing ``CONFLICTING_COLUMN_NAMES`` to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def apply_random_edits(words, num_edits, rng):
    """Return a copy of ``words`` with ``num_edits`` random deletions, insertions or substitutions applied."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[index : index + num_removed] = generate_random_words(
            num_added, rng.random()
        )
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def run_duckdb_query(corpus_dir, sql, **tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        for name, table in tables.items():
            connection.register(name, table)
        return sorted(connection.sql(sql).fetchall())


def sorted_rows(df):
    """Collect the rows as tuples, sorted in ascending order with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
