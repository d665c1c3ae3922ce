"""Test main-text extraction on synthetic HTML pages, some intentionally malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm import queries
from meterline.llm.extraction import extract_page_text
from meterline.llm.tables import read_table
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import quick_settings

FIRST_PARAGRAPH = "The river rose on Monday, and by noon the bridge was closed. Nobody was hurt, police said."
SECOND_PARAGRAPH = "Repairs will take weeks, according to the council. A ferry runs meanwhile, twice an hour."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Next steps</h2><ul><li>Sand<li>Pumps</ul>"
    f"<div><table><tr><td>Level<td>4 m</table></div><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nNext steps\nSand\nPumps\nLevel\n4 m\n{SECOND_PARAGRAPH}\nEnd."
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>All the news of the day, and more.</a></ul>"
COMMENT_HTML = (
    "<p>Reader</p><p>I said so years ago, but nobody listened. Typical, really.</p>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"<footer>Filed under weather.</footer></article><aside><p>{FIRST_PARAGRAPH * 9}</aside></main>"
    "<form><p>Sign up, today.<input></form><footer>© Gazette</footer>",
    "named boxes": f"<div class='page has-sidebar'><div id=topMenu>{NAV_LINKS_HTML}</div>"
    f"<div class=cookie-notice><p>{SECOND_PARAGRAPH}</div><div class=post>{ARTICLE_HTML}<div class=ad>Buy!</div>"
    f"</div><div id=comments>{COMMENT_HTML * 30}</div></div>",
    "meaningless names": f"<div class=a1>{NAV_LINKS_HTML}</div><div class=a2><div class=a3>{ARTICLE_HTML}"
    f"<div class=a4><p>Buy now, and save.</div></div><div class=a5>"
    f"{f'<div class=a6>{COMMENT_HTML}</div>' * 30}</div></div><div class=a7><p>© Gazette, 2024.</div>",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}{NAV_LINKS_HTML}</div><div>{f'<div>{COMMENT_HTML}</div>' * 9}"
    "</div><div><p>All rights reserved.<p>Contact us.</div>",
    "sections": f"<main><section>{ARTICLE_HTML}</section><section>{COMMENT_HTML * 2}</section></main>",
    "table": f"<table><tr><td colspan=2>Gazette<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{COMMENT_HTML}"
    "<tr><td>© Gazette</table>",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}<div>© Gazette</div>",
    "wrapped in a form": f"<form><div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{COMMENT_HTML}</div></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>"
    assert extract_page_text(f"{head}{LAYOUTS[layout]}</body></html>") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "box", ["section", "div", "div class=part", "div class=part id=p{}"]
)
def test_extracts_article_split_across_containers(box):
    parts = [
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
        [SECOND_PARAGRAPH, FIRST_PARAGRAPH],
        [FIRST_PARAGRAPH] * 3,
    ]
    advert = f"</{box.split()[0]}><div class=x9><p>Buy now.</div>"
    body = "".join(
        f"<{box.format(n)}><p>{'<p>'.join(paragraphs)}{advert}"
        for n, paragraphs in enumerate(parts)
    )
    page = f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{body}</div><div>{COMMENT_HTML}</div>"
    assert extract_page_text(page).split("\n") == sum(parts, ["Flood"])


def test_prefers_short_article_with_h2_over_longer_boilerplate():
    masthead = "<div><h1><a href=/>Gazette</a></h1><p>News, daily.</div>"
    page = f"{masthead}<div><h2>Flood</h2><p>{FIRST_PARAGRAPH}</div><div>{COMMENT_HTML * 4}</div>"
    assert extract_page_text(page) == f"Flood\n{FIRST_PARAGRAPH}"


def test_keeps_short_sections_before_long_section():
    parts = [["Yes.", "No."], ["Well.", "So."], [FIRST_PARAGRAPH] * 40]
    sections = "".join(
        f"<section><p>{'<p>'.join(paragraphs)}</section>" for paragraphs in parts
    )
    assert extract_page_text(f"<div><h1>Flood</h1>{sections}</div>").split("\n") == sum(
        parts, ["Flood"]
    )


@pytest.mark.parametrize(
    "page",
    [
        "<header><h1>Gazette</h1></header><div class=post><header><h1>Flood</h1></header>{}</div>",
        "<header>Gazette</header><section><header><h1>Flood</h1></header>{}</section>",
        "<article><h2><a href=/flood>Flood</a></h2>{}</article>",
        "<article class='post comments-open'><h2>Flood</h2>{}</article><div>© Gazette</div>",
    ],
)
def test_keeps_headline_that_resembles_boilerplate(page):
    assert (
        extract_page_text(page.format(f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"))
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("inset", "kept"),
    [
        ("<h2><a href=#next>Next steps</a></h2>", ["Next steps"]),
        ("<h2 id=side-effects>Side effects</h2>", ["Side effects"]),
        (
            "<p><a href=a>Ely</a>, <a href=b>Rye</a>, <a href=c>Usk</a>.</p>",
            ["Ely, Rye, Usk."],
        ),
        ("<p>Wet. <span class=sponsored>Buy boots.</span></p>", ["Wet."]),
        ("<ins class=advert>Buy now, and save.</ins>", []),
        ("<p><a href=a>Home</a> | <a href=b>News</a> | <a href=c>Sport</a></p>", []),
        ("<h2 id=comments>Comments</h2>", []),
        (
            f"<section><h2>Replies</h2>{f'<article>{COMMENT_HTML}</article>' * 2}</section>",
            [],
        ),
    ],
)
def test_keeps_content_and_drops_boilerplate_between_paragraphs(inset, kept):
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{inset}<p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *kept,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy.</div><article></article><footer>Bye.</footer>",
            "",
        ),
        (
            "<p>a &amp;lt; b &#233;&#x41;&nbsp;&bogus; 1 < 2",
            "a &lt; b éA &bogus; 1 < 2",
        ),
        (
            "<p> un<b>broken\n\t<a href=x title='>'>word</a> <br>next<p>x",
            "unbroken word\nnext\nx",
        ),
        ("<p>a<script>'</p>'</script><!-- <p>b --><span hidden>c</span>d<![x]>", "ad"),
        ("<p>a<noscript><p>Turn it on.</p></noscript>b</div></b>", "ab"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("cut off" + '<a b="' * 200_000, "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>Again." * 20_000, "\n".join(["Again."] * 20_000)),
    ],
    ids=lambda value: value[:20],
)
def test_handles_edge_case_html(page, text):
    assert extract_page_text(page) == text


@quick_settings
@given(
    st.lists(st.sampled_from(re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())))),
    st.text(),
)
def test_normalizes_whitespace_in_arbitrary_markup(fragments, noise):
    text = extract_page_text(noise.join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_match_article_elements_on_sample(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        read_table(spark, sample_dir, "pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == expected
