"""Tests for main-text extraction. All inline HTML pages, including the malformed ones, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrank.llm import queries
from payrank.llm.html_text import extract, extract_pages
from payrank.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_tuples

FIRST_PARAGRAPH = (
    "The harbour opened in spring, and by autumn, against all forecasts, it was full."
)
SECOND_PARAGRAPH = (
    "Ships waited outside for days, some for weeks, while the town built another quay."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f"<p><a href='/{n}'>Another headline, long, with commas, number {n}</a></p>"
    for n in range(9)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> <form> </form> <main> <br/> <! <![ &# < > x".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div></div><div>{LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div>",
        f"<section><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div><p>{SECOND_PARAGRAPH}</p></section>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<article>{ARTICLE_HTML}<ul><li><a href=a>More</a><li><a href=b>News</a></ul></article><div>{ARTICLE_HTML}</div>",
        f"<main>{ARTICLE_HTML}<form><p>Sign up, today</p></form><div class='userComments'>{ARTICLE_HTML * 9}</div></main>",
        f"<header><h1>Site</h1></header><div class='has-sidebar'>{ARTICLE_HTML}</div><aside>{ARTICLE_HTML}</aside>",
        f"<body class=menu-open><div id=cookie-notice>{ARTICLE_HTML}</div><p>{FIRST_PARAGRAPH}<span hidden>x</span><p>{SECOND_PARAGRAPH}",
        f"<p>{FIRST_PARAGRAPH}<script>a = '</p>'</script><!-- <p>x --><p style='display: none'>x<p>{SECOND_PARAGRAPH}<style>b {{}}",
        f"<form id=page><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
        f"<form><div class=menu>Home</div><div id=content>{ARTICLE_HTML}</div></form><form><p>Sign up, today</form>",
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{ARTICLE_HTML}</div></div>",
        f"<div class=sidebar-left><div class=sidebar>{ARTICLE_HTML}</div><main>{ARTICLE_HTML}</main></div>",
        f"<article class='post tag-social category-ads'>{ARTICLE_HTML}</article>",
        f"<div>{ARTICLE_HTML}</div><section id=comments><article>{ARTICLE_HTML * 3}</article></section>",
        f"<div>{ARTICLE_HTML}</div><ol class=commentlist><li>{FIRST_PARAGRAPH}</ol><div id=side-bar>{ARTICLE_HTML}</div>",
        f"<article>{ARTICLE_HTML}</article><div class=related-content><article><h1>Next</h1>{ARTICLE_HTML}</article></div>",
    ],
)
def test_removes_boilerplate(page):
    assert extract(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><header><h1>Title</h1></header><p>a<b>b</b> <i>c</i><br>d</article>",
            "Title ab c d",
        ),
        (
            "<p> caf&eacute;\n\t&amp;amp; &#x1F600;&nbsp;&lt;p&gt; </p>",
            "café &amp; \U0001f600 <p>",
        ),
        ("<article><p><b>open<br><p>again</b></i></div></article>", "open again"),
        ("no markup at all", "no markup at all"),
        ("<![odd]><p>1 < 2", "1 < 2"),
        ("<title>Only a title</title><nav>Home</nav><div><a href=x>Link</a></div>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<main><header><h1>Title</h1></header><h2 id=social-life>Social life</h2></main>",
            "Title Social life",
        ),
        (
            f"<div class=entry-header><h1>Title</h1></div><div class=entry-content>{FIRST_PARAGRAPH}</div>",
            f"Title {FIRST_PARAGRAPH}",
        ),
        (
            "<article><pre>x = 1 <span class=comment># one</span></pre></article>",
            "x = 1 # one",
        ),
    ],
    ids=range(10),
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract("".join(fragments)), str)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (None, "<p>x"),
        (3, f"<article>{ARTICLE_HTML * 5000}</article>"),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, html string"), "text"
    )
    long_text = " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)
    assert collect_tuples(extract_pages(pages_df)) == [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, long_text),
    ]
    assert extract_pages(pages_df.limit(0)).count() == 0


def test_page_texts_match_article_text_on_shared_dataset(spark, data_root):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page in pages
        for text in [extract_article_text(page["html"])]
    ]
    assert sorted(
        collect_tuples(queries.page_texts(spark, str(data_root / "sf0.01")))
    ) == sorted(expected)
