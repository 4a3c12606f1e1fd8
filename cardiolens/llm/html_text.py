"""Main text of web pages, by message passing over the tree of page elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, a tag that holds no other angle bracket, or the start of any other markup.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"<>]*+"|'[^'<>]*+')*+)>|<(?=[a-z!?/])""", re.I | re.S)
TAG_NAME = re.compile(r"(/?)([a-z][^\s/>]*)", re.I)
TAG_STOP = re.compile(r"""[>"']""")
NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+")
LABEL = re.compile(r'data-main="([01])"')

# Elements whose content is never page text.
SKIPPED = frozenset("script style head title noscript template svg math iframe object canvas audio video select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var".split()
)
# Open elements that a new one of the key's kind ends, up to the nearest container.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ENDS = {tag: frozenset((ends + " p").split()) for tag, ends in ENDS.items()}
PARAGRAPH_STAYS = frozenset(("p",))


@dataclass(slots=True)
class Node:
    """An element, or a run of text (tag ``#text``); ``label`` is known on labelled pages only."""

    parent: int
    tag: str
    names: str
    label: int
    text: str = ""
    linked: int = 0

    def features(self) -> list[str]:
        if self.tag == "#text":
            size = len(self.text)
            length = "text short" if size < 40 else "text medium" if size < 150 else "text long"
            return [length, "linked" if 2 * self.linked > size else "not linked"]
        return [self.tag, *("." + w.lower() for w in set(WORDS.findall(self.names)))]


@lru_cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}(?![a-z0-9])[^>]*>", re.I)


def _tag_end(html: str, start: int, dead: set[int]) -> int:
    """Index of the ``>`` that ends the tag open at ``start``; quoted ones don't, unless a quote stays open.

    ``dead`` collects quotes after which no tag ends, so that no stretch of broken markup is read twice.
    """
    at, quotes = start, []
    while (stop := TAG_STOP.search(html, at)) and stop.start() not in dead:
        if stop[0] == ">":
            return stop.start()
        quotes.append(stop.start())
        at = html.find(stop[0], stop.end()) + 1
        if not at:
            break
    dead.update(quotes)
    return html.find(">", start)


def page_nodes(html: str) -> list[Node]:
    """Elements and text runs of a page, parents before children and texts in page order.

    Inline elements belong to the text around them.  Unclosed and misnested elements are closed as browsers do in the
    common cases: a new block ends an open paragraph, and an end tag ends everything opened since its start tag.
    """
    nodes = [Node(-1, "#page", "", 0)]
    stack, run, linked, in_link, at = [0], [], 0, False, 0
    opened, endless, dead, last = Counter(), set(), set(), html.rfind(">")

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            nodes.append(Node(stack[-1], "#text", "", nodes[stack[-1]].label, text, linked))
        run.clear()
        linked = 0

    def close() -> str:
        tag = nodes[stack.pop()].tag
        opened[tag] -= 1
        return tag

    while found := MARKUP.search(html, at):
        if found.start() > at:
            piece = unescape(html[at : found.start()])
            run.append(piece)
            linked += len(piece) if in_link else 0
        at = found.end()
        closing, tag, attributes = found.groups()
        if found[0] == "<":
            if at > last:  # never ends, so it is text
                run.append("<")
                continue
            name = TAG_NAME.match(html, at)
            end = _tag_end(html, name.end(), dead) if name else html.find(">", at)
            closing, tag, attributes = (*name.groups(), html[name.end() : end]) if name else ("", "", "")
            at = end + 1
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            run.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in SKIPPED:
            end = None if closing or tag in endless else _end_of(tag).search(html, at)
            if end:
                at = end.end()
            elif not closing:
                endless.add(tag)
                at = len(html) if tag in ("script", "style") else at
        elif tag in INLINE or tag in VOID:
            continue
        elif closing:
            flush()
            in_link = False
            if opened[tag]:
                while close() != tag:
                    pass
        else:
            flush()
            in_link = False
            ended = ENDS.get(tag, PARAGRAPH_STAYS)
            while len(stack) > 1 and nodes[stack[-1]].tag in ended:
                close()
            names = " ".join(NAMES.findall(attributes)) if attributes else ""
            label = LABEL.search(attributes) if attributes else None
            nodes.append(Node(stack[-1], tag, names, int(label[1]) if label else nodes[stack[-1]].label))
            stack.append(len(nodes) - 1)
            opened[tag] += 1
    run.append(unescape(html[at:]))
    flush()
    return nodes


@dataclass(frozen=True)
class PageModel:
    """Potentials of a two-state tree model: state 1 is main text, state 0 anything else.

    ``children`` holds a table of parent and child states for elements and another for runs of text, which mostly share
    the state of their element.
    """

    features: dict[str, tuple[float, float]]
    children: tuple[tuple[tuple[float, float], tuple[float, float]], ...]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of being main text for each node, by one pass up the tree and one down."""
        own = []
        for node in nodes:
            zero, one = (1.0, 0.02) if node.parent < 0 else (1.0, 1.0)
            for name in node.features():
                if name in self.features:
                    z, o = self.features[name]
                    zero, one = zero * z, one * o
            own.append([zero, one])
        up = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            zero, one = own[i]  # holds the messages of all its children by now
            (zz, zo), (oz, oo) = self.children[nodes[i].tag == "#text"]
            a, b = zz * zero + zo * one, oz * zero + oo * one
            up[i] = a, b = a / (a + b), b / (a + b)
            above = own[nodes[i].parent]
            above[0], above[1] = above[0] * a, above[1] * b
            scale = above[0] + above[1]
            above[0], above[1] = above[0] / scale, above[1] / scale
        out = [own[0][1] / (own[0][0] + own[0][1])]
        for i in range(1, len(nodes)):
            (zz, zo), (oz, oo) = self.children[nodes[i].tag == "#text"]
            one = out[nodes[i].parent]
            a, b = (1 - one) / up[i][0], one / up[i][1]  # the parent's belief without this child
            zero, one = own[i][0] * (a * zz + b * oz), own[i][1] * (a * zo + b * oo)
            out.append(one / (zero + one))
        return out


def train(pages: Iterable[str]) -> PageModel:
    """Count potentials on labelled pages, where ``data-main="1"`` or ``"0"`` marks an element and all below it."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    links, totals = Counter(), Counter()
    for html in pages:
        nodes = page_nodes(html)
        for node in nodes[1:]:
            totals[node.label, node.tag == "#text"] += 1
            links[node.tag == "#text", nodes[node.parent].label, node.label] += 1
            seen[node.label].update(node.features())
    features = {}
    for name in seen[0] | seen[1]:
        text = "text" in name or "linked" in name
        features[name] = tuple((seen[y][name] + 0.05) / (totals[y, text] + 0.1) for y in (0, 1))
    rows = [[[links[text, p, y] + 1 for y in (0, 1)] for p in (0, 1)] for text in (False, True)]
    return PageModel(features, tuple(tuple(tuple(n / sum(row) for n in row) for row in table) for table in rows))


# Wrappers of main text and of everything else, as sites commonly write them.
MAIN = (
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-content"', 'div class="entry-content"',
    'div class="article-body"', 'section class="story"', 'div class="text"', 'div role="main"', 'div class="page"', "section", "div", "p", "body",
)
ASIDE = (
    "nav", "aside", "footer", "header", "form", "menu", "dialog", 'div class="ad"', 'div class="ads banner"', 'div class="advert"',
    'div class="advertisement"', 'div class="sponsored promo"', 'div id="sidebar"', 'div class="sidebar widget"', 'div class="cookie-notice"',
    'div class="notice consent"', 'div class="alert"', 'div class="comments"', 'section id="comments"', 'div class="comment reply"',
    'ol class="comment-list"', 'div class="menu"', 'ul class="nav navbar"', 'div class="navigation breadcrumb"', 'div class="footer"',
    'div id="header"', 'div class="newsletter subscribe signup"', 'div class="related recommended"', 'div class="share social"',
    'div class="popup modal overlay"', 'div class="login search"', 'div class="copyright legal"', 'div class="toolbar pagination"',
    'td class="menu"', 'td class="sidebar"', 'div role="navigation"', 'div role="complementary"', 'div role="banner"', 'div role="contentinfo"',
)


def labelled_pages() -> Iterator[str]:
    """Small pages with known main text, for each wrapper of main text among all the others; their sentences are made up."""
    short, medium, long = "A few words.", "One sentence of usual length that tells a little more. " * 2, "A longer passage goes on. " * 12
    menu = f"<ul>{f"<li><a href='/'>{short}</a></li>" * 6}</ul>"
    linked = f"<h2><a href='/'>{short}</a></h2><p><a href='/'>{medium}</a></p>{menu}"  # links alone don't make a menu
    body = (
        f"<h1>{short}</h1>{f'<p>{long}</p>' * 4}<p>{medium}</p><h2>{short}</h2><p>{short}</p><ul><li>{short}</li><li>{medium}</li></ul><blockquote>{medium}"
        f"</blockquote><p>{long}</p><table><tr><td>{short}</td><td>{short}</td></tr></table><figure><figcaption>{short}</figcaption></figure><pre>{medium}</pre>"
    )
    fillings = (menu, medium, f"<p>{short}</p>", f"<h2>{short}</h2><p>{medium}</p>", f"<h3>{short}</h3><p>{long}</p>")
    for i, main in enumerate(main for main in MAIN for _ in ASIDE):
        others = []
        for k in range(4):
            aside = ASIDE[(i + 7 * k) % len(ASIDE)]
            others.append(f'<{aside} data-main="0">{fillings[(i // 5 + k) % 5]}</{aside.split()[0]}>')
        if main == "body":
            yield f'<html><body data-main="1">{others[0]}{body}{linked}{"".join(others[1:])}</body></html>'
            continue
        within = "" if main == "p" else "".join(others[: i % 5])
        outside = "".join(others[i % 5 :])
        text = f'<{main} data-main="1">{long if main == "p" else body + linked}{within}</{main.split()[0]}>'
        yield f"<html><body>{outside}<div>{text}</div></body></html>" if i % 2 else f"<html><body>{text}{outside}</body></html>"


def main_text(html: str | None, model: PageModel) -> str:
    """Texts of the nodes that are more likely main text than not, in page order, joined by one blank."""
    nodes = page_nodes(html or "")
    return " ".join(n.text for n, p in zip(nodes, model.marginals(nodes), strict=True) if p > 0.5 and n.text)


def extract_main_text(html: Column, model: PageModel | None = None) -> Column:
    """Main text of each page: the article without what surrounds it.

    Character references are decoded and each run of white space is one blank.  A null or empty page gives an empty
    text.  ``model`` comes from ``train``; by default it is trained on ``labelled_pages``.
    """
    model = model or train(labelled_pages())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in pages], pa.string())

    return extract(html)
