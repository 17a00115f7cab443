"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import create_documents_df, generate_random_words, sorted_rows
from trailtally.llm.dom import parse_page
from trailtally.llm.html_extraction import extract_main_text
from trailtally.llm.queries import page_texts
from trailtally.llm.wrappers import extract_main_texts

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = st.from_regex(
    r"</?(p|div|li|td|h1|a|b|nav|svg|article)>|[a<&] ", fullmatch=True
)
LAYOUTS = {
    "nameless boxes": (
        "<div>The Daily Example</div><div><a href=/>{noise}</a></div>{sometimes}"
        "<div><h1>{title}</h1><div>Print this page</div>{body}<p>Thanks for reading.</p></div><div>Imprint</div>"
    ),
    "semantic": (
        "<header><h1>Site</h1><p>{noise}</p></header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{noise}</aside><form>{noise}</form></article><section id=comments><article><p>{noise}</article></main>"
    ),
    "classes": (
        "<form><div class='page has-sidebar'><div class=cookieNotice>{noise}</div><div class=title><h1>{title}</h1>"
        "</div><div class=story>{body}<div class=ad-300>{noise}</div></div><div id=sidebar>{noise}</div></div></form>"
    ),
    "blog": (
        "<div class=entry-header><h1>{title}</h1></div><div class='entry has-ads'>{body}</div>"
        "<ol class=comment-list><li>{body}<li>{noise}</ol>"
    ),
    "table": "<table><tr><td>Welcome<td>Contact<tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{body}</table>",
}


def extract_texts(*pages):
    return extract_main_texts([parse_page(page) for page in pages])


def make_page_and_expected_text(layout, seed):
    title, noise = (
        " ".join(generate_random_words(4, f"{part} {seed}"))
        for part in ("title", "noise")
    )
    paragraphs = [
        " ".join(generate_random_words(30, f"{seed} {index}"))
        for index in range(1 + seed % 4)
    ]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    optional_banner = "<div>Breaking news</div>" * (seed % 2)
    page = LAYOUTS[layout].format(
        title=title, noise=noise, body=body, sometimes=optional_banner
    )
    return page, "\n\n".join([title, *paragraphs])


def test_extracts_article_blocks_from_every_page(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(page_texts(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_template_nodes_and_keeps_variable_content(layout):
    pages, expected_texts = zip(
        *(make_page_and_expected_text(layout, seed) for seed in range(8))
    )
    assert extract_texts(*pages) == list(expected_texts)


def test_single_page_keeps_boilerplate_only_detectable_across_pages():
    assert (
        "Thanks for reading."
        in extract_texts(make_page_and_expected_text("nameless boxes", 1)[0])[0]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page, expected_text = make_page_and_expected_text("semantic", 3)
    assert extract_texts(*[page] * 6) == [expected_text] * 6


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d<br>e<p>f", "a &lt; bcé d e\n\nf"),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- no --><title>t</title>bare",
            "bare",
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e</p><div style='display: none'><p>f</div>",
            "ae",
        ),
        (
            "<article>a<ul><li>b<li>c<ul><li>d</ul></ul>e</p></div><h2>f</h2><p>g</article>",
            "\n\n".join("abcdefg"),
        ),
        ("<![odd]><p>a <a href=x>link</a></p>", "a link"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "unread", "hidden", "order", "marked section", "deep"],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_texts(page) == [text]


@given(st.lists(st.lists(HTML_FRAGMENTS), max_size=4))
def test_handles_malformed_html(pages):
    assert len(extract_texts(*map("".join, pages))) == len(pages)


def test_large_host_spans_partitions_and_each_cohort_detects_template(spark):
    pages, expected_texts = zip(
        *(make_page_and_expected_text("nameless boxes", seed) for seed in range(400))
    )
    rows = [
        (page_id, f"https://User@Example.org:80/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    extracted_df = extract_main_text(
        create_documents_df(session, rows, PAGE_SCHEMA), cohort_pages=10
    )
    actual = sorted_rows(extracted_df.select("page_id", "text", F.spark_partition_id()))
    assert [text for _, text, _ in actual] == list(expected_texts)
    assert len({partition_id for *_, partition_id in actual}) > 4


def test_handles_edge_case_rows(spark):
    long_html = "<p>" + "<p>".join(map(str, range(50_000)))
    pages = [
        *[(1, None, "<p>a")] * 2,
        (2, "", None),
        (3, "no url", ""),
        (4, "x/y", long_html),
        (None, "//[", "b"),
    ]
    rows = sorted_rows(
        extract_main_text(create_documents_df(spark, pages, PAGE_SCHEMA)).select(
            "page_id", "text"
        )
    )
    assert rows == [
        (1, "a"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (4, "\n\n".join(map(str, range(50_000)))),
        (None, "b"),
    ]
    assert (
        extract_main_text(create_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
    )
