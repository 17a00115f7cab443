"""Remove lines that repeat an earlier line, exactly or nearly, by an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008): prefix, length and positional filters leave few candidates, and
those are verified on their tokens. By default it uses built-in functions only. With ``vectorised`` the filters run
in NumPy instead, which gives the same result for less CPU.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.llm import line_filter_arrays, line_filters
from trailtally.llm.line_filters import (
    LINE_KEY_COLUMNS,
    SUMMARY_COLUMNS,
    is_candidate_pair,
)
from trailtally.operators.skew import lookup_join
from trailtally.workspace import delete_staging_dirs, staged

FIRST_ROUND_CANDIDATES = 4
ROUND_GROWTH_FACTOR = 32


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    vectorised: bool = False,
    count_column: str = "n_removed",
) -> DataFrame:
    """``docs`` without the ``repeated_lines`` of their ``text``, and with the number removed in ``count_column``.

    Every row and every other column stays; a column already named ``count_column`` is replaced. A null text
    stays null, and a text that loses all its lines becomes empty.
    """
    repeats = find_duplicate_lines(docs, threshold, vectorised)
    removals = repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
    rows = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        staged(removals),
        "doc_id",
        "left",
    )
    rows = rows.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    rebuilt = F.array_join(
        F.transform(kept, lambda line_no: F.get("lines", line_no)), "\n"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(rebuilt),
        count_column: F.coalesce(F.array_size("removed"), F.lit(0)),
    }
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, vectorised: bool = False
) -> DataFrame:
    """The ``(doc_id, line_no)`` of every line whose Jaccard similarity to an earlier one reaches ``threshold``.

    Lines end at line feeds and count from 0. Tokens are lower-cased and parted by white space. A line is earlier
    by ``doc_id``, then by position, whether or not it stays itself. Lines without tokens, null texts and rows
    without an id match nothing. Rows that share an id are taken as copies of one document. Length is no limit.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    filters = line_filter_arrays if vectorised else line_filters
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    summaries = _flag_exact_duplicates(
        staged(
            filters.summarise(
                texts.withColumn("text", _normalize_text(F.col("text"))), ratio
            )
        )
    )
    postings = filters.postings_with_partners(
        summaries.filter(~F.col("is_copy")), ratio
    )
    placed = staged(
        postings.select(
            F.struct(*LINE_KEY_COLUMNS).alias("place"),
            *SUMMARY_COLUMNS,
            "position",
            "token",
        )
    )
    repeats = (
        summaries.filter("is_copy")
        .select(*LINE_KEY_COLUMNS)
        .unionByName(_find_verified_matches(placed, texts, ratio))
    )
    return repeats.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        F.col("line_no").cast("int"),
    )


def _normalize_text(text: Column) -> Column:
    """The text in lower case, with spaces for all white space but line feeds. Splitting at one character is fast."""
    spaced, has_others = text, F.lit(False)
    for space in "\t\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
        has_others = has_others | text.contains(space)
    # Looking for a character is several times cheaper than a replacement that finds none.
    return F.lower(F.when(has_others, spaced).otherwise(text))


def _flag_exact_duplicates(summaries: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether an earlier document has a line with the same set. Copies need not enter the join."""
    firsts = (
        summaries.groupBy("fingerprint", *SUMMARY_COLUMNS)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .select("fingerprint", "first", F.struct(*SUMMARY_COLUMNS).alias("summary"))
    )
    is_copy = (F.col("first") < F.col("doc_id")) & (
        F.col("summary") == F.struct(*SUMMARY_COLUMNS)
    )
    marked = lookup_join(summaries, staged(firsts), "fingerprint", "left")
    return marked.select(
        *summaries.columns, F.coalesce(is_copy, F.lit(False)).alias("is_copy")
    )


def _assign_rounds(postings: DataFrame) -> DataFrame:
    """Add a ``wave``: 0 for a token's earliest line and a few others, then ``WAVE_GROWTH`` times as many in each."""
    tokens = postings.groupBy("token").agg(
        F.count("*").alias("lines"), F.min("place").alias("earliest")
    )
    rank = F.col("lines") * ((F.pmod(F.xxhash64("place"), 2**40) + 1) / 2**40)
    drawn = F.greatest(
        F.ceil(F.log(float(ROUND_GROWTH_FACTOR), rank / FIRST_ROUND_CANDIDATES)),
        F.lit(0),
    )
    crowded = lookup_join(
        postings,
        staged(tokens.filter(F.col("lines") > FIRST_ROUND_CANDIDATES)),
        "token",
        "left",
    )
    wave = F.when(F.col("place") != F.col("earliest"), drawn).otherwise(0)
    return crowded.select(*postings.columns, wave.alias("wave"))


def _lookup_line_text(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``line`` at every ``place`` that has a posting. Only the texts that have such a line are split."""
    wanted = staged(
        postings.groupBy("place.doc_id").agg(
            F.collect_set("place.line_no").alias("wanted")
        )
    )
    split = lookup_join(texts, wanted, "doc_id").withColumn(
        "lines", F.explode(F.array(F.split("text", "\n")))
    )
    numbered = split.withColumn("line_no", F.explode("wanted"))
    return numbered.select(
        F.struct(*LINE_KEY_COLUMNS).alias("place"),
        _normalize_text(F.get("lines", F.col("line_no"))).alias("line"),
    )


def _find_verified_matches(
    postings: DataFrame, texts: DataFrame, ratio: Fraction
) -> DataFrame:
    """The lines that have a similar earlier line.

    One match settles a line, so partners are offered in waves and only lines without a match go on to the next.
    A large group of similar lines then costs a few comparisons per line, and no line stays before it has met
    all of its candidates.
    """
    lines = staged(_lookup_line_text(postings, texts).distinct())
    partners = _assign_rounds(postings)
    shared = F.size(
        F.array_intersect(
            F.array_remove(F.split("line", " "), ""), F.split("other_line", " ")
        )
    )
    is_similar = (
        shared.cast("long") * (ratio.numerator + ratio.denominator)
        >= F.col("sizes") * ratio.numerator
    )

    matched = postings.select("place").limit(0)
    unsettled = postings
    (last_wave,) = partners.agg(F.coalesce(F.max("wave"), F.lit(-1))).first()
    for wave in range(last_wave + 1):
        if wave:
            unsettled = staged(lookup_join(unsettled, matched, "place", "left_anti"))
        offered = partners.filter(F.col("wave") == wave).alias("b")
        candidates = (
            unsettled.alias("a")
            .join(
                offered,
                is_candidate_pair(ratio) & (F.col("b.place") < F.col("a.place")),
            )
            .select(
                "a.place",
                F.col("b.place").alias("other"),
                (F.col("a.size") + F.col("b.size")).alias("sizes"),
            )
            .distinct()
        )
        compared = candidates.join(lines.toDF("other", "other_line"), "other").join(
            lines, "place"
        )
        matched = matched.unionByName(
            staged(compared.filter(is_similar).select("place").distinct())
        )
    delete_staging_dirs(lines)
    return matched.select("place.*")
