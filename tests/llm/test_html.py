"""Tests for main text extraction from synthetic HTML pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from heliolake.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_article_text,
    page_texts,
)
from tests.llm.corpus import random_text, sample_rows
from tests.support import collect_sorted_rows, sample_folder

PARAGRAPHS = [random_text(0, 60), "Short.", random_text(1, 90), random_text(2, 40)]
ARTICLE = "\n".join(["The headline", *PARAGRAPHS])
HTML_FRAGMENTS = {
    "h1": "<h1>The headline</h1>",
    "first": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "second": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[2:]),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
    + "</ul>",
    "notice": "<div>We use cookies to make this site better. <a href=/ok>Agree</a></div>",
    "comments": "".join(
        f"<div><a href=/u>u{n}</a><p>{random_text(n, 25)}</p></div>" for n in range(6)
    ),
    "rant": f"<p>{random_text(9, 900)}</p>" * 3,
    "foot": "<div>&copy; Example <a href=/terms>Terms</a> <a href=/about>About</a></div>",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header>{h1}</header>{first}
        <aside>{rant}</aside><div class="ad-slot">Buy</div>{second}<footer>Tags</footer></article>
        <section id=comments>{rant}</section></main><form><p>Write to us</p></form>""",
    "no hints at all": """<div>{menu}</div>{notice}<div><div>{h1}{first}{second}</div>
        <div>{menu}</div><div>{comments}</div></div>{foot}""",
    "headline apart": "{notice}<div><div>{h1}</div><div>{first}{second}</div></div>{menu}{foot}",
    "split by links": """{menu}<div>{h1}<div class=t>{first}</div><div>{menu}</div>
        <div class=t>{second}</div></div>{foot}""",
    "sections": "{menu}<div>{h1}<section>{first}</section><section>{second}</section></div>{foot}",
    "table": "<table><tr><td>{menu}<td>{h1}{breaks}<tr><td>{foot}</table>",
    "divs as paragraphs": "{menu}<div>{h1}{divs}</div>{notice}",
    "in a form": '<form><div class="has-sidebar"><div>{h1}{first}{second}</div>{menu}</form>',
    "announced comments": "<div>{h1}{first}{second}<div><h3>3 Comments</h3>{rant}</div></div>",
    "hidden": '<div>{h1}{first}<p hidden>x</p><p style="display: none">y</p>{second}</div>',
    "head box": "{menu}<div><div>{h1}<p class=share>Share</p></div>{divs}</div>{foot}",
    "logo and title": """<title>The headline | Daily Example</title><div><h1>Daily</h1><p>News</p>
        </div>{notice}<div><h2>The headline</h2><div>{first}{second}</div></div>""",
    "long thread": "<div>{h1}{first}{second}</div><div>" + "{comments}" * 12 + "</div>",
    "misleading classes": """<title>The headline</title><div class=sidebar-layout><div
        class="post tag-ads"><header><h2>The headline</h2></header>{first}{second}</div></div>
        <div id=comments>{rant}</div>""",
    "unclosed menu": "<nav>{menu}<article>{h1}{first}{second}</article>{foot}",
    "bare": "{h1}{first}{second}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout].format(**HTML_FRAGMENTS)) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t c<b>d</b> <i>e</i></p>",
            "a &lt; b! é cd e",
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p><b>open<br>line<p>next<ul><li>one<li>two</ul></span>",
            "open\nline\nnext\none\ntwo",
        ),
        ("<div><p>see</p><p><a href=x>only a link</a></p></div>", "see\nonly a link"),
        ("<nav><a>Home</a></nav><footer>Bye</footer>", ""),
        ("<p>cut off<a href='x", "cut off"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(7),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_article_text(page) == text


def test_links_reduce_composite_density():
    densities = [
        composite_density(300, 3, chars, links, 0.2)
        for chars, links in [(0, 0), (60, 1)]
    ]
    assert densities[0] > densities[1] > composite_density(300, 3, 300, 3, 0.2) == 0


@pytest.mark.parametrize(
    "piece", ["<h1>x", "<a x='", "<!--", "</p>", '<p a="b" ', "<style ", "<"]
)
def test_pathological_pages_take_linear_time(piece):
    assert extract_article_text("<p>text</p>" + piece * 50_000).startswith("text")


@given(
    st.lists(
        st.sampled_from("< > / p a li h1 h2 td div article nav = ' x &".split() + [" "])
    )
)
def test_arbitrary_markup_produces_nonempty_trimmed_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_extracts_article_text_from_sample_pages(spark):
    def extract_expected_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = sorted(
        (row["page_id"], extract_expected_text(row["html"]))
        for row in sample_rows("pages")
    )
    actual = collect_sorted_rows(
        page_texts(spark, sample_folder("sf0.01")), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]


def test_handles_null_pages_duplicates_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None,), ("",), ("<p>😀",), ("<p>😀",)], "html string"
    )
    result_df = extract_main_text(pages_df.withColumn("text", lit(5)))
    assert collect_sorted_rows(result_df, "text", "n_chars") == [
        ("", 0),
        ("", 0),
        ("😀", 1),
        ("😀", 1),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
