"""Tests for HTML main text extraction and tree model marginals. All page content is synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from holdshort.llm import dom, queries
from holdshort.llm.html_extraction import (
    extract_main_text,
    fit_extraction,
    train_extraction,
)
from holdshort.llm.page_examples import generate_starter_pages
from holdshort.llm.tree_model import Forest, pair_marginals
from holdshort.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = (
    "The ferry left at dawn, and by noon the island had sunk below the horizon. " * 3
    + "Fine."
)
SECOND_PARAGRAPH = (
    "Nobody on board had expected the storm that came up in the afternoon."
)
ARTICLE_HTML = f"<h1>A crossing</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"A crossing\n{FIRST_PARAGRAPH}\nYes.\nLater\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About</a></ul>'
COMMENTS_HTML = (
    "<p>I took that ferry last year and must say that it was nothing like this at all.</p>"
    * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><aside><h3>Weather</h3><p>Sunny all week.</p></aside></main>
        <footer>© Us</footer>""",
    "class names": f"""<div id="masthead">The Daily</div><div class="navbar">{NAV_LINKS_HTML}</div>
        <div class="container"><div class="post">{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div>
        </div><div class="cookie-notice">We use cookies.</div><div id="footer">All rights</div>""",
    "site name as headline": f"""<header><h1>The Daily</h1></header>
        <div id="content">{ARTICLE_HTML.replace("h1>", "h2>")}</div>
        <div class="comments">{COMMENTS_HTML * 3}</div>""",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div>",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>
        {f'<article class="comment">{COMMENTS_HTML}</article>' * 6}</section>""",
    "interrupted": f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad">Buy a boat</div><h2>')}
        <div class="share">{NAV_LINKS_HTML}</div><form><p>Get our newsletter</p><input></form>
        <div class="commentList">{COMMENTS_HTML}</div><footer>Filed under travel</footer></article>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model():
    return fit_extraction(generate_starter_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    page = f"<html><head><title>The Daily</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert model.main_texts([page]) == [ARTICLE_TEXT]


def test_high_block_accuracy_on_unseen_pages(model):
    pages, texts = zip(*generate_starter_pages(200, seed=99), strict=True)
    is_correct = [
        (probability > 0.5) == (block in text.split("\n"))
        for blocks, text in zip(model.block_marginals(pages), texts, strict=True)
        for block, probability in blocks
    ]
    assert np.mean(is_correct) > 0.99


def test_query_extracts_article_blocks(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, block_texts))

    pages = (
        read_table(spark, medium_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    expected = [
        (*metadata, extract_article(page), len(extract_article(page)))
        for *metadata, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d <p>e", ["a bc d", "e"]),
        ("&lt;e&gt; &amp;amp; &#x1F600;&eacute;", ["<e> &amp; 😀é"]),
        ("<p>a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ('<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes', ["yes"]),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes<button>no</button>",
            ["yes"],
        ),
        ("<div><svg><title>no</div></span></ul>yes<svg/> too", ["yes too"]),
        ("<![oddly marked]>a < b &#" + "9" * 5000 + ";", ["a < b \ufffd"]),
    ],
)
def test_parsed_text_matches_browser_rendering(markup, blocks):
    assert [node.text for node in dom.parse(markup) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1])
    weights = np.random.default_rng(0).normal(size=(6, 3, 3))
    forest = Forest(
        parents, np.array([0, 1, 2, 2, 1, 0]), np.arange(6), np.ones(6, int)
    )
    expected = np.zeros_like(weights)
    for states in product(range(3), repeat=6):
        indices = np.arange(6), np.array([*states, 0])[parents], np.array(states)
        expected[indices] += np.exp(weights[indices].sum())
    assert pair_marginals(forest, weights) == pytest.approx(
        expected / expected[0].sum()
    )


def test_returns_one_text_per_edge_case_page(spark, model):
    lines = [f"Paragraph {i} 😀 of a very long article." for i in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>All rights reserved</footer>", ""),
        (SECOND_PARAGRAPH, SECOND_PARAGRAPH),
        ("<article><p>a</p></article>", "a"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><p>{SECOND_PARAGRAPH}</p><footer>Us</footer>",
            SECOND_PARAGRAPH,
        ),
        (f"<article><p>{'<p>'.join(lines)}", "\n".join(lines)),
        *[("<div>" * 3000 + ARTICLE_HTML, ARTICLE_TEXT)] * 2,
    ]
    pages = create_small_dataframe(
        spark, [(page, "old") for page, _ in cases], "html string, text string"
    )
    extracted = extract_main_text(with_conflicting_columns(pages), model)
    assert_rows_equal(
        extracted.select("text", "n_chars"), [(text, len(text)) for _, text in cases]
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_learns_custom_layout_from_labelled_pages(spark):
    def make_page(content, boilerplate):
        return f'<div class="zzz"><p>{boilerplate}</div><div class="qqq"><p>{content}</div>'

    rows = [(make_page(f"yes {n}", f"not {n}"), f"yes {n}") for n in range(20)] + [
        (None, "x")
    ]
    labelled = create_small_dataframe(spark, rows, "html string, text string")
    assert train_extraction(labelled).main_texts([make_page("keep", "drop")]) == [
        "keep"
    ]
    assert train_extraction(labelled.limit(0)).main_texts(
        [make_page("keep", "drop")]
    ) == [""]
