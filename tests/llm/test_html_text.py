"""Main text of made-up pages: linked article text stays, whatever surrounds the article goes, and broken markup stays cheap."""

from __future__ import annotations

from time import process_time

import pytest

from cardiolens.llm.html_text import labelled_pages, main_text, page_nodes, train

LONG = "KEEP a passage of the story that goes on for a while, as they do. " * 4
SIDE = "DROP a long remark that stands beside the story and is none of it. " * 4


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


@pytest.mark.parametrize(
    "body",
    [
        f"<nav><ul><li><a>DROP</a></li></ul></nav><article><h1>KEEP</h1><p>{LONG}</p><h2><a href='#2'>KEEP part</a></h2><p>{LONG}</p></article>",
        f"<article><p>{LONG}</p><ul><li><a href='/1'>KEEP one</a></li><li><a href='/2'>KEEP two</a></li></ul></article><footer>DROP</footer>",
        f"<header><a>DROP</a></header><article><p><a href='/'>{LONG}</a></p></article>",
        f"<div class=menu><a>DROP</a></div><div class=content><h1><a>KEEP</a></h1><p>{LONG}</p><p><a>KEEP</a></p></div>",
        "<article><ul><li><a>KEEP</a></li><li><a>KEEP</a></li><li><a>KEEP</a></li></ul></article><nav><a>DROP</a></nav>",
        f"<article><h1>KEEP</h1><p>{LONG}</p><div class=comments><p>{SIDE}</p></div><form><p>{SIDE}</p></form></article>",
        f"<article><p>{LONG}</p></article><section id=comments><h2>DROP</h2><article class=comment><p>{SIDE}</p></article></section>",
        f"<h1>KEEP</h1>{f'<p>{LONG}</p>' * 5}<footer>DROP</footer>",
        f"<table><tr><td class=sidebar>DROP</td><td class=content><p>{LONG}</p><p>KEEP</p></td></tr></table>",
    ],
)
def test_article_stays_whole_and_alone(model, body):
    text = main_text(f"<html><body>{body}</body></html>", model)
    assert text.count("KEEP") == body.count("KEEP") and "DROP" not in text


@pytest.mark.parametrize("piece", ["<a b='", "<a b=\"'", "<a b='>", "<a <", "</", "<!", "<div></p>", "<title>", "<p class='", "<b>'\""])
def test_broken_markup_takes_linear_time(piece):
    """A megabyte takes about a second; reading it again from every tag would take many minutes."""
    begin = process_time()
    page_nodes(piece * (1_000_000 // len(piece)))
    assert process_time() - begin < 30


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p title='a > b'>one</p>", ["one"]),
        ("<p title=\"<b>\">one</p>", ["one"]),
        ("<p title='open>one</p><p>two</p>", ["one", "two"]),
        ("1 < 2 and 3 <b", ["1 < 2 and 3 <b"]),
        ("<!-- <p>no</p> --><p>a&amp;b<script>'<p>'</script></p>", ["a&b"]),
    ],
)
def test_tags_end_where_quotes_allow(html, texts):
    assert [node.text for node in page_nodes(html) if node.text] == texts
