"""Tests for main text extraction using synthetic pages, some with deliberately malformed HTML."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countinghouse.llm import queries
from countinghouse.llm.html_blocks import Element, Page
from countinghouse.llm.main_text import extract_main_text
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import corpus

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = "Words that are no part of the article. " * 20
ARTICLE_HTML = "<h1>Title</h1><p>First paragraph.</p><p>Second paragraph.</p>"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a>" * 5 + "</ul>"


def extract_top_container_text(html: str) -> str:
    page = Page(html)
    return page.text_of(max(page.containers, key=Element.score))


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{BOILERPLATE_TEXT}</nav><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
        f"<div id=cookie-bar>{BOILERPLATE_TEXT}</div><div class='post p-17'>{ARTICLE_HTML}</div><div class='comments'><p>{BOILERPLATE_TEXT}</div>",
        f"<article>{ARTICLE_HTML}<div class=ad>{BOILERPLATE_TEXT}</div><section id='comments'><article>{BOILERPLATE_TEXT}</article></section>",
        f"<title>Tab</title><style>p {{}}</style>{LINKS_HTML}{ARTICLE_HTML}<script>x = '</p>{BOILERPLATE_TEXT}'</script><!-- <p>{BOILERPLATE_TEXT} -->",
        f"<form action='/a>b'><div class='wrap has-sidebar'><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div></form>",
        f"<ARTICLE>{ARTICLE_HTML}<form><label>Name</label><input><button>Go</button></form><p hidden>{BOILERPLATE_TEXT}</ARTICLE>",
        "<article><header><h1>Title</h1><p>By someone</header><section>First paragraph.</section><p>Second paragraph.",
        "<div class=post><h1>Title</h1><div class=post-body><p><b>First\n  para</b>graph.<p>Second<br>paragraph.",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td class='footer'>{BOILERPLATE_TEXT}</table>",
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert (
        extract_top_container_text(html) == "Title\nFirst paragraph.\nSecond paragraph."
    )


def test_html_entities_are_decoded_once():
    assert (
        extract_top_container_text(
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp; 1 < 2 &am</p>"
        )
        == "a <b> &amp; é😀 1 < 2 &am"
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert (
        extract_top_container_text(
            "<div>" * 5000 + "<p>line" * 20_000 + "&#" + "1" * 5000
        ).count("line")
        == 20_000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ div p a td li b svg header class=ad main <!-- " = x &#'.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_parses_with_normalized_whitespace(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_top_container_text("".join(parts)).splitlines()
    )


def test_host_layout_overrides_page_level_score(shuffling_spark):
    def make_page(page_id: int, article_text: str) -> str:
        return f"<div class='left box{page_id}'><p>{article_text}</div><div class=right><p>Some standing blurb</div>"

    rows = [
        (page_id, f"https://a.example/{page_id}", make_page(page_id, BOILERPLATE_TEXT))
        for page_id in (1, 2, 3, 3)
    ]
    rows += [
        (4, "http://u@A.example:80", make_page(4, "Brief")),
        (5, "https://b.example", make_page(5, "Brief")),
    ]
    rows += [
        (6, "https://a.example/6", "<main>Other layout</main>"),
        (7, "https://a.example", None),
        (None, None, "x"),
    ]
    assert collect_sorted_rows(
        extract_main_text(corpus(shuffling_spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
    ) == [
        *[(page_id, BOILERPLATE_TEXT.strip()) for page_id in (1, 2, 3, 3)],
        *[
            (4, "Brief"),
            (5, "Some standing blurb"),
            (6, "Other layout"),
            (7, ""),
            (None, "x"),
        ],
    ]


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(corpus(spark, [], PAGES_SCHEMA)).collect() == []
