"""Test main-text extraction on hand-written pages and held-out layouts. All pages are synthetic."""

import time

import numpy as np
import pytest

from deskclock.llm.decision_tree import DecisionTree
from deskclock.llm.html_blocks import FEATURES, extract_block_features, flatten
from deskclock.llm.html_examples import generate_labelled_blocks
from deskclock.llm.html_extraction import default_tree
from tests.llm.corpora import prose

FIRST, SECOND, ASIDE = (
    prose(*args).replace("\n", " ") for args in enumerate([70, 45, 30])
)
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND} <a href=/x>See</a>.</p>"
)
ARTICLE_TEXT = f"The title {FIRST} Short. {SECOND} See."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
ASIDE_HTML = f"<p>{ASIDE}</p>"

PAGES = {
    "nothing else": ARTICLE_HTML,
    "only an article": f"<article>{ARTICLE_HTML}</article>",
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div>{ASIDE}</div>
        <main><article>{ARTICLE_HTML}<aside>{ASIDE_HTML}</aside><footer>Posted today</footer></article>
        <section id=comments>{f"<article>{ASIDE_HTML}</article>" * 9}</section></main>
        <form><label>Your mail</label><button>Send</button></form><footer>{ASIDE_HTML}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="topbar">{MENU_HTML}</div>
        <div class="cookieNotice">{ASIDE}</div><div class="post has-comments">{ARTICLE_HTML}
        <div class="ad-slot">{ASIDE}</div></div><div class="sidebar">{ASIDE_HTML * 6}</div>
        <div class="comment-list">{f'<div class="content">{ASIDE_HTML}</div>' * 8}</div>""",
    "meaningless names": f"""<div class=c1>{MENU_HTML}</div><div class=c2><div class=c3>{ARTICLE_HTML}</div>
        <div class=c4>{ASIDE_HTML}{MENU_HTML}</div></div><div class=c5>© Example</div>""",
    "split by a box": f"""<div class=a>{MENU_HTML}</div><div class=b><h1>The title</h1><p>{FIRST}</div>
        <div class=c>{ASIDE_HTML}</div><div class=b><p>Short.<p>{SECOND} <a href=/x>See</a>.</div>""",
    "unnamed comments": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{ASIDE_HTML * 8}</div>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div>{f'<article>{ASIDE_HTML}</article>' * 2}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE}<tr><td>© Example</table>",
    "in one form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>© Example</div></form>",
    "flat": f"<div>{MENU_HTML}</div><div>Welcome, guest</div>{ARTICLE_HTML}<div>© Example</div>",
}


def extract_main_text(html: str) -> str:
    page = flatten(html)
    predictions = default_tree().predict(extract_block_features(page))
    return " ".join(
        block.text for block, is_main in zip(page.blocks, predictions) if is_main
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_main_text(PAGES[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "before", ["", f"<nav>{MENU_HTML}</nav>", f"<div>{ASIDE}</div>"]
)
@pytest.mark.parametrize(
    "inside", ["Hi.", "<p>Hi.</p>", "<div><h2>Hi.</h2></div>", "<li>Hi."]
)
def test_keeps_short_text_in_article_tag(before, inside):
    assert (
        extract_main_text(
            f"{before}<article>{inside}</article><footer>{ASIDE}</footer>"
        )
        == "Hi."
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>un<b>bro</b>ken \n\t text<br>next", ["unbroken text", "next"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy &#0000000065;",
            ["<p> &amp; 😀 © A"],
        ),
        (
            "<script>x='</p><p>'</SCRIPT >a<style>p{}</style>b<!-- <p>c --><title>d</title>",
            ["ab"],
        ),
        ("""<p title="a > b" data-x='>' alt="<b>">1 < 2 <3</p>""", ["1 < 2 <3"]),
        ("<p hidden>a</p><p style='display: none'>b<p aria-hidden=false>c", ["c"]),
        (
            "</div>a</p></p><![if x]>b<svg/>c<svg><text>d</text></svg><p class='cut",
            ["a", "b", "c"],
        ),
        ("&#" + "9" * 5000 + ";<!-- never closed <p>a", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_flatten_matches_browser_rendering(html, blocks):
    assert [block.text for block in flatten(html).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>a", "<a b='", '<p a="<', "</b>", "<!--", "<", "<script "]
)
def test_adversarial_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_keeps_low_link_density_article_blocks_regardless_of_context():
    features = np.random.default_rng(0).permuted(
        generate_labelled_blocks(pages=200)[0], axis=0
    )
    feature_columns = dict(zip(FEATURES, features.T))
    feature_columns["link_density"] *= 0.3
    feature_columns["declared"][:] = feature_columns["in_densest"][:] = 2
    assert default_tree().predict(features).all()
    feature_columns["declared"][:], feature_columns["in_densest"][:] = -1, 0
    assert not default_tree().predict(features).any()


def test_accuracy_on_held_out_blocks():
    features, labels = generate_labelled_blocks(seed=1)
    assert (default_tree().predict(features) == labels).mean() >= 0.98


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (500, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 2] < 2)
    tree = DecisionTree.fit(features[:400], labels[:400], max_depth=2)
    assert (tree.predict(features) == labels).all()
