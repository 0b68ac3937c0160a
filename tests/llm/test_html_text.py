"""Main text of pages: whole small pages, pages that the tree has not seen, and broken markup."""

import time

import pytest

from kargo.llm import html_text
from kargo.llm.page_samples import PAGES

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No &amp; text</title><style>p{}</style><script>var t = "</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Paper</a></header><nav><ul><li><a href="/a">One<li><a href="/b">Two</a></ul></nav>
<!-- <p>no</p> --><article><header><h1>Head&shy;line</h1></header><p><b>Bold</b>ly   said&nbsp;&lt;this&gt;<br>and that.<p>Short.
<form><label>Mail</label><button>Go</button></form><p title="a > b">Caf&eacute; &#x1F600;</p><div class='comment-list'><p>I agree with all of this.</p></div></article>
<footer>Write to us.</footer>"""


def test_page():
    tree = html_text.trained_tree()
    assert html_text.page_text(PAGE, tree).replace("\xad", "") == "Headline\nBoldly said <this> and that.\nShort.\nCafé 😀"


@pytest.mark.parametrize("page", ["", " \n ", "<p>", "<!-- open <p>x</p>", "<script>x", "<p class='x", "</p></div>", "<>"])
def test_pages_without_text(page):
    assert html_text.page_text(page, html_text.trained_tree()) in ("", "<>")


def test_unseen_layouts():
    """Each labelled page judged by a tree that learned from the others."""
    right = words = 0
    for i, parts in enumerate(PAGES):
        tree = html_text.trained_tree(PAGES[:i] + PAGES[i + 1 :])
        found = html_text.page_text("".join(part for _, part in parts), tree).split("\n")
        for main, part in parts:
            for block in html_text.blocks_of(part):
                words += block.words
                right += block.words * ((block.text in found) == main)
    assert right > 0.85 * words


@pytest.mark.parametrize("part", ["<div>", "<p><b>x", "<", '<a "', "<!--", "<div class='ad'><p>x</p>", "</div>", "<a b=\"", "&"])
def test_time_grows_with_length(part):
    start = time.monotonic()
    html_text.page_text(part * (400_000 // len(part)), html_text.trained_tree())
    assert time.monotonic() - start < 10


def test_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<main><p>" + "long text " * 50_000)], "page_id long, html string")
    got = dict(df.select("page_id", html_text.main_text(df.html)).collect())
    assert got[2] == got[3] == "" and got[1].startswith("Head") and got[4] == ("long text " * 50_000).strip()
    assert df.limit(0).select(html_text.main_text(df.html)).collect() == []
