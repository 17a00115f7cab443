"""Extract the main text of web pages using wrapper induction over pages from the same host."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.dom import parse_page
from trailtally.llm.rows import map_rows
from trailtally.llm.wrappers import extract_main_texts
from trailtally.operators.skew import HotKeys

COHORT_PAGES = 50
COHORT_CHARS = 8 * 2**20

_COHORTS_PER_SLICE = 2
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)|^\s*([^/?#:]*)"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` from the full ``html``, and ``n_chars`` for each input row.

    Each host's pages are split into cohorts of about ``cohort_pages``, and one wrapper is induced per cohort.
    Every page therefore contributes to a wrapper, large hosts are spread over many tasks, and a task holds at most
    two cohorts in memory. Pages without a host are grouped together. A host with a single page has no detectable
    template text, so extraction relies on markup alone.

    Null or empty HTML produces empty text. Ids may be null or duplicated, and other columns are ignored.
    """
    host = F.concat(
        *(F.regexp_extract(F.lower("url"), _HOST_PATTERN, group) for group in (1, 2))
    )
    hash_fraction = F.pmod(F.xxhash64("page_id", "url"), 2**40) / 2**40
    keyed_df = pages.select(
        host.alias("host"), hash_fraction.alias("draw"), "page_id", "url", "html"
    )
    hot_hosts = HotKeys(
        keyed_df, ["host"], F.count("*") / (_COHORTS_PER_SLICE * cohort_pages)
    )
    sorted_df = (
        hot_hosts.cut(keyed_df, F.col("draw"))
        .repartition("host", "_salt")
        .sortWithinPartitions("host", "draw")
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, host_pages in groupby(rows, itemgetter(0)):
            for cohort in _split_into_cohorts(host_pages, cohort_pages):
                texts = extract_main_texts([parse_page(html) for *_, html in cohort])
                yield from (
                    (page_id, url, text, len(text))
                    for (_, page_id, url, _), text in zip(cohort, texts)
                )

    schema = "page_id long, url string, text string, n_chars long"
    return map_rows(
        sorted_df.select("host", "page_id", "url", "html"), extract_partition, schema
    )


def _split_into_cohorts(
    pages: Iterable[tuple], cohort_size: int
) -> Iterator[list[tuple]]:
    """Batch pages by ``cohort_size`` or ``COHORT_CHARS``, whichever is reached first.

    Any remainder is appended to the last cohort.
    """
    previous_cohort = []
    current_cohort = []
    num_chars = 0
    for page in pages:
        current_cohort.append(page)
        num_chars += len(page[-1] or "")
        if len(current_cohort) == cohort_size or num_chars >= COHORT_CHARS:
            if previous_cohort:
                yield previous_cohort
            previous_cohort = current_cohort
            current_cohort = []
            num_chars = 0
    yield previous_cohort + current_cohort
