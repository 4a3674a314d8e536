"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import PAGES, generate_text, stored, table, with_extra_columns
from tests.tables import get_physical_plan, collect_sorted_rows
from wattwarden.llm.main_text import extract_main_text, find_text_spans, main_text
from wattwarden.llm.queries import page_main_texts

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
BODY = f"<h1>Headline</h1><p>{FIRST}</p><p>No.</p><ul><li>One<li>Two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = "\n".join(["Headline", FIRST, "No.", "One", "Two", SECOND, "End."])
LINKS = "<ul>" + '<li><a href="/x">Another page of this site</a></li>' * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article><p>{OTHER}</p></main>"
    f"<aside><article><h1>Teaser</h1><p>{OTHER}</p></article></aside><footer>{OTHER}</footer>",
    "named boxes": f'<div id="siteHeader">Site</div><div class="cookie-notice">{OTHER}</div>'
    f'<div class="post">{BODY}</div><div class="comments"><div><p>{OTHER}</p></div><p>{OTHER}</p></div>',
    "nameless boxes": f"<div>We use cookies.</div><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>© Us</div>",
    "nested nameless boxes": f"<div><div><p>Welcome</p>{LINKS}</div><div>{BODY}</div><div><p>© Us</p></div></div>",
    "nameless comments": f"<div><div>{BODY}</div><div><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div></div>",
    "comments as articles": f'<article>{BODY}<article>{OTHER}</article></article><article class="comment">{OTHER}',
    "site headline": f"<div><div><h1>Site</h1><p>Motto</p></div><div>{BODY}</div><div><p>{OTHER}</p></div></div>",
    "mentioned sidebar": f'<div class="page has-sidebar"><div>{BODY}</div><div class="sidebar">{OTHER}</div></div>',
    "text in cells": f"<table><tr><td>Welcome<td>{ARTICLE.replace(chr(10), '<br>')}<tr><td>Call us</table>",
    "layout table": f"<table><tr><td>Welcome{LINKS}<td>{BODY}<td>{LINKS}Call us</table>",
    "bare lines": f"Welcome{LINKS}{BODY}{LINKS}Goodbye",
    "form around the page": f"<form><div>{LINKS}</div><div>{BODY}</div><button>Send</button></form>",
    "misnamed wrapper": f'<div class="with-sidebar"><article>{BODY}</article><div class="sidebar">{OTHER}</div></div>',
    "advert in the article": "<article>"
    + BODY.replace("<p>End", f'<div class="ad"><p>{OTHER}</div><p>End'),
    "hidden parts": f'<article>{BODY}<p hidden>x<p style="display: none">y</p><noscript><p>z</p></noscript></article>',
    "teaser beside main": f"<main>{BODY}</main><article><p>Also today: a teaser of another story.</p></article>",
    "teaser before a box": f"<article><h2>A teaser of another story</h2></article><div>{BODY}</div>",
    "wrapper named for its sidebar": f'<div class="layout sidebar-right">{BODY}</div><footer>{OTHER}</footer>',
    "wrapper named for its topic": f'<div class="post category-social">{BODY}</div><div class="social">Like us</div>',
    "more comments than story": f'<div>{BODY}</div><div id="comment-list">{f"<p>{OTHER}</p>" * 30}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p><p>x";</script></head>'
    assert main_text(f"{head}<body><!-- <p>{OTHER}</p> -->{LAYOUTS[layout]}") == ARTICLE


def test_keeps_short_spans_between_density_peaks_and_drops_links():
    page = f"Hello{LINKS}<p>{FIRST}</p>{LINKS}<p>A caption</p>{LINKS}<p>{SECOND}</p>{LINKS}Bye"
    assert main_text(page).split("\n") == [FIRST, "A caption", SECOND]


def test_keeps_short_ending_after_nested_container():
    page = f"<div><p>{FIRST}</p><div><p>A quote</p></div><p>End.</p></div><div>Call us</div>"
    assert main_text(page).split("\n") == [FIRST, "A quote", "End."]


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_embedded_link_lists_do_not_truncate_article(box):
    page = f"<div>Hello</div><{box}><h1>Title</h1><p>Lead.</p>{LINKS}<p>{FIRST}</p>{LINKS}<p>End.</p></{box}>Bye"
    lines = [
        line
        for line in main_text(page).split("\n")
        if line != "Another page of this site"
    ]
    assert lines == ["Title", "Lead.", FIRST, "End."]


@pytest.mark.parametrize("name", ["related-work", "social-impact", "market-share"])
def test_keeps_prose_with_boilerplate_keyword_in_id_or_class(name):
    sections = f'<section id="{name}"><h2>Part</h2><p>Short.</p></section><div class="{name}"><p>{OTHER}</p></div>'
    page = f'<article>{BODY}{sections}<div class="{name}">Like us</div></article>'
    assert main_text(page) == f"{ARTICLE}\nPart\nShort.\n{OTHER}"


@pytest.mark.parametrize(
    "box", ["<main>", "<div>", '<div class="layout sidebar-right">']
)
def test_prefers_article_without_headline_over_teaser(box):
    assert (
        main_text(f"<article>A teaser.</article>{box}<p>{FIRST}</p><p>{SECOND}</p>")
        == f"{FIRST}\n{SECOND}"
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 0, 5, 90]), max_size=30),
    st.sets(st.integers(0, 30)),
    st.integers(1, 4),
)
def test_text_spans_match_naive_sliding_window(lengths, boundaries, window):
    expected = []
    for index in (index for index, length in enumerate(lengths) if length):
        boundary = max([0, *(boundary for boundary in boundaries if boundary <= index)])
        if not sum(lengths[max(boundary, index - window) : index]):
            expected.append((index, 0, 0, 0))
        start, _, peak, total = expected[-1]
        window_sum = sum(lengths[max(boundary, index + 1 - window) : index + 1])
        expected[-1] = start, index + 1, max(peak, window_sum), total + lengths[index]
    assert find_text_spans(lengths, boundaries, window) == expected


def test_window_size_determines_where_spans_end():
    page = f'<p>{FIRST}</p><p><a href="/">Read on</a></p><p>Bye</p>'
    assert main_text(page, window=1) == FIRST
    assert main_text(page, window=2) == f"{FIRST}\nRead on\nBye"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x20AC; &nope;</p>", "a &amp; <b> é€ &nope;"),
        ("<P>  one\n\ttwo<B>three</B> <br>four</P>", "one twothree\nfour"),
        ("<p title=\"a > b\" data-x='>'>1 < 2</p>", "1 < 2"),
        (
            "<article><header><h1><a href=/>Title</a></h1></header>Text<footer>Tags</footer>",
            "Title\nText",
        ),
        ('<pre><span class="comment"># kept</span></pre>', "# kept"),
        (
            '<p>Per <span class="share-price">share it was 12</span> today.</p>',
            "Per share it was 12 today.",
        ),
        ("<p>cut off <a href=", "cut off"),
        ("</div></p>stray<!-- open", "stray"),
        ("<nav>Menu</nav><div class=ad>Buy</div>", ""),
        pytest.param(
            "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;",
            "\ufffdA",
            id="endless numbers",
        ),
    ],
)
def test_decodes_entities_and_normalises_whitespace(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '< > / <p> </p> <div> </div> <li> <main> <h1> <a = " <!-- <script> x &'.split()
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(parts):
    text = main_text(" ".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "part", ["<div>x", "<", "<a b='", "</b>", "<li><b>", "<script ", "<nav><h1>", "&#1"]
)
def test_pathological_pages_parse_in_linear_time(part):
    start_time = time.process_time()
    main_text("<article>" + part * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{FIRST}</p>" * 5_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, None, "<p>x"),
        (3, "u", "<p>y"),
        (3, "u", "<p>y"),
        (4, "u", long_page),
    ]
    result = extract_main_text(
        with_extra_columns(spark.createDataFrame(table(PAGES, rows)), "text")
    )
    assert "Exchange" not in get_physical_plan(result)
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "y"),
        (3, "y"),
        (4, "\n".join([FIRST] * 5_000)),
    ]
    assert collect_sorted_rows(result, "page_id", "text") == expected
    assert not extract_main_text(spark.createDataFrame(table(PAGES, []))).collect()


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, "pages"):
        article = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_texts(spark, sample_dir)) == sorted(expected)
