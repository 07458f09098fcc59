"""Test main text extraction on hand-written pages, held-out layouts and malformed HTML."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.llm.decision_tree import Split, fit_tree
from monthcast.llm.html_blocks import FEATURES, extract_block_features
from monthcast.llm.html_extraction import extract_main_text, train_block_tree
from monthcast.llm.html_layouts import generate_labelled_pages
from tests.llm.corpus import (
    collect_sorted_by_id,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import make_df, rows_of

# These pages are synthetic.
FIRST_PARAGRAPH = "The river rose for three days, and by Friday the lower town had moved its shops to the school on the hill."
SECOND_PARAGRAPH = "Engineers say that the old wall held only because the eastern fields took the water first, as in 1962."
ASIDE = "Our newsroom has covered the valley since 1901 and depends on readers like you to keep on doing so every day."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>It held.</p><h2>What next</h2><p>{SECOND_PARAGRAPH} <a href=/m>A map</a>.</p>"
MAIN_TEXT = (
    f"High water\n{FIRST_PARAGRAPH}\nIt held.\nWhat next\n{SECOND_PARAGRAPH} A map."
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
LAYOUTS = {
    "elements": f"""<header><h1><a href="/">Valley News</a></h1><nav>{MENU}</nav></header>
        <main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{ASIDE}</p></article></section></main><aside><p>{ASIDE}</p></aside>
        <form><label>{ASIDE}</label><button>Join</button></form><footer>{ASIDE}</footer>""",
    "names": f"""<body class="has-sidebar"><div class="cookieBanner">{ASIDE}</div><div id="nav">{MENU}</div>
        <div class="post tag-social">{ARTICLE}<div class="ad-slot">{ASIDE}</div></div>
        <div class="comment"><div class="content">{ASIDE * 9}</div></div><div id="footer">{ASIDE}</div>""",
    "no names": f"""<div class="x1">{MENU}</div><div class="x2">{ARTICLE}</div>
        <div class="x3"><h3>More</h3>{MENU}</div><div class="x4">© 2024 Valley News. All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>© 2024 Valley News</table>",
    "form around all": f"<form><nav>{MENU}</nav><div id=content>{ARTICLE}</div><footer>Imprint</footer></form>",
    "inside a frame": f"<div class='sidebar-layout'><article>{ARTICLE}</article><aside>{ASIDE}</aside></div>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def run_extraction(spark, tree, pages) -> list[str]:
    df = make_df(spark, enumerate(pages), "page_id int, html string")
    return [
        row["text"]
        for row in collect_sorted_by_id(extract_main_text(df, tree), "page_id")
    ]


def test_extracts_same_article_from_every_layout(spark, tree):
    assert dict(
        zip(LAYOUTS, run_extraction(spark, tree, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_extracts_article_despite_site_name_or_second_title(spark, tree):
    section = f"<section><h1>Part</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></section>"
    site_name_page = f"<div><h1>Valley News</h1><p>{ASIDE}</p></div><article>{f'<p>{FIRST_PARAGRAPH}' * 9}</article>"
    expected = [
        "\n".join(["Part", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2),
        "\n".join([FIRST_PARAGRAPH] * 9),
    ]
    assert (
        run_extraction(
            spark, tree, [f"<article>{section * 2}</article>", site_name_page]
        )
        == expected
    )


def test_precision_and_recall_on_held_out_pages(spark, tree):
    rows = rows_of(extract_main_text(generate_labelled_pages(spark, 300, seed=1), tree))
    actual, expected = (
        Counter(
            (page, word) for page, row in enumerate(rows) for word in row[name].split()
        )
        for name in ("text", "main_text")
    )
    assert (actual & expected).total() > 0.97 * max(actual.total(), expected.total())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a\n\t b&nbsp;&amp;&#233;&#x1F600; &lt;i&gt; <b>c</b>d<br>e",
            ["a b &é\U0001f600 <i> cd", "e"],
        ),
        (
            "<title>t</title><script>x = '</p><p>y'</script><style>p{}</style><!-- <p>z -->1 < 2",
            ["1 < 2"],
        ),
        (
            '<P TITLE="a>b">x</P></div></p><p hidden>y<p style="display: none">y</p>z<a href="',
            ["x", "z"],
        ),
        (
            "﻿<![if x]><?php y ?><svg/><select><option>o</select>x<script>never closed",
            ["x"],
        ),
        (f"&#{'9' * 5000};&#0000000065;", ["�A"]),
    ],
)
def test_html_parsing_matches_browser_behavior(page, blocks):
    assert [text for text, _ in extract_block_features(page)] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))
            + ["<", ">", "&", " word ", "<!--"]
        )
    )
)
def test_malformed_html_produces_finite_features(fragments):
    for text, features in extract_block_features("".join(fragments)):
        assert text and len(features) == len(FEATURES) and np.isfinite(features).all()


def test_handles_empty_deeply_nested_and_long_pages(spark, tree):
    long_page = f"<nav>{MENU}</nav><article><h1>Log</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}<p>The end.</article>"
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav><footer>{ASIDE}</footer>",
        "<div>" * 20_000 + LAYOUTS["elements"],
        long_page,
    ]
    assert run_extraction(spark, tree, pages) == [
        "",
        "",
        "",
        MAIN_TEXT,
        "\n".join(["Log", *[FIRST_PARAGRAPH] * 20_000, "The end."]),
    ]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark, tree):
    pages = with_clashing_columns(
        make_df(spark, [(LAYOUTS["names"],)] * 2, "html string"), "text", "features"
    )
    rows = rows_of(extract_main_text(pages, tree))
    assert [row["text"] for row in rows] == [
        MAIN_TEXT
    ] * 2 and preserves_clashing_columns(rows)
    assert extract_main_text(pages.limit(0), tree).isEmpty()
    assert train_block_tree(generate_labelled_pages(spark, 1).limit(0)) is True


def test_fit_tree_recovers_ground_truth_splits():
    features = np.array(
        [(n_words, density) for n_words in range(20) for density in (0, 0.25, 0.5, 1)]
    )
    labels = (features[:, 0] > 9) & (features[:, 1] < 0.75)
    assert fit_tree(features, labels, max_depth=5, leaf_cost=1) == Split(
        0, 9.5, False, Split(1, 0.75, True, False)
    )
