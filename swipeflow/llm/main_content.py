"""Main text of web pages: boosted trees over page elements, decoded as a tree.

Every block element gets features of its subtree (text, links, markup,
punctuation), of its place (depth, siblings, parent) and of its tag and class
names, with those of its ancestors.  Boosted trees give the chance that it
belongs to the article.  Elements are not judged one by one: within a dropped
element everything is dropped, and of all labellings that respect this the
most likely one is taken, by one pass up and one pass down the page.

The trees are fitted on the fly to ``TRAINING_PAGES`` invented layouts, whose
blocks are known to be article or not.  Pages are handled inside Arrow
batches, without a shuffle.

Defined results: null or empty pages, and pages without an article, have an
empty text; unclosed or stray tags are read as browsers do in simple cases.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING_PAGES = 500
JUDGED_AT_ONCE = 100
TREES, DEPTH, BINS, RATE = 40, 3, 16, 0.3

UNSEEN = frozenset("head title script style noscript template svg iframe object canvas select textarea".split())
#: Elements that may stand in a page's head; any other start tag ends a head left open.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dt dd li td th tr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article main nav header footer aside form ul ol dl table tbody thead figure fieldset "
    "address details summary dialog menu".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
ARTICLE_NAMES = re.compile(r"article|content|post|entry|story|main|text|body", re.I)
FURNITURE_NAMES = re.compile(
    r"nav|menu|foot|head(?!line)|side|comment|repl(?:y|ies)|discuss|share|social|relat|recommend|promo|sponsor|advert|"
    r"\bads?\b|banner|cookie|consent|notice|popup|modal|newsletter|subscri|signup|login|search|breadcrumb|widget|"
    r"copyright|legal|tags|author-box|pag(?:er|ination)",
    re.I,
)


class Page(HTMLParser):
    """Block elements of a page in order, and its runs of text with their block."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.marked = [-1], ["html"], [""], [None]
        self.runs: list[tuple[int, list[str]]] = []
        self.links, self.elements = [0], [1]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.open_tags = Counter()
        self.hidden, self.in_link, self.fresh = 0, 0, True
        self.feed(html)
        self.close()

    def parse_comment(self, i: int, report: int = 1) -> int:
        """End of a comment; one that is never closed runs to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.close_until("head")
        if tag in ("html", "body") and not self.hidden:
            return
        if tag == "br" or tag == "hr":
            self.fresh = True
        self.elements[self.open[-1][1]] += 1
        if tag in VOID:
            return
        block = self.open[-1][1]
        if tag in BLOCKS:
            self.close_until("p")
            if tag in ("li", "tr", "td", "th", "dt", "dd"):
                self.close_until(tag, within=("ul", "ol", "table", "dl"))
            named = dict(attrs)
            self.parent.append(self.open[-1][1])
            self.tag.append(tag)
            self.names.append(" ".join(str(named.get(k) or "") for k in ("class", "id", "role")))
            self.marked.append(named.get("data-article"))
            self.links.append(0)
            self.elements.append(1)
            block, self.fresh = len(self.tag) - 1, True
        self.open.append((tag, block))
        self.open_tags[tag] += 1
        self.hidden += tag in UNSEEN
        self.in_link += tag == "a"

    def close_until(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the nearest open ``tag``, unless one of ``within`` encloses it more closely."""
        if not self.open_tags[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            name = self.open[place][0]
            if name == tag:
                for gone, _ in self.open[place:]:
                    self.open_tags[gone] -= 1
                    self.hidden -= gone in UNSEEN
                    self.in_link -= gone == "a"
                del self.open[place:]
                self.fresh = True
                return
            if name in within or (tag == "p" and name in BLOCKS - PARAGRAPHS):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            inline = tag not in BLOCKS
            fresh = self.fresh
            self.close_until(tag)
            self.fresh = fresh if inline else True

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_until("head")
        if self.hidden:
            return
        block = self.open[-1][1]
        if self.in_link:
            self.links[block] += len(data)
        if self.fresh or not self.runs or self.runs[-1][0] != block:
            self.runs.append((block, []))
            self.fresh = False
        self.runs[-1][1].append(data)


def features(page: Page) -> np.ndarray:
    """One row of numbers for each block element."""
    n = len(page.tag)
    chars, stops = np.zeros(n), np.zeros(n)
    for block, parts in page.runs:
        text = "".join(parts)
        chars[block] += len(text.strip())
        stops[block] += sum(map(text.count, ".,;"))
    own, links, elements = chars.copy(), np.array(page.links, float), np.array(page.elements, float)
    parent = np.array(page.parent)
    depth, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    good, bad = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        up = parent[i]
        depth[i], place[i] = depth[up] + 1, siblings[up]
        siblings[up] += 1
        good[i] = good[up] + (page.tag[i] in ARTICLE_TAGS or bool(ARTICLE_NAMES.search(page.names[i])))
        bad[i] = bad[up] + (page.tag[i] in FURNITURE_TAGS or bool(FURNITURE_NAMES.search(page.names[i])))
    for i in range(n - 1, 0, -1):
        for sums in (chars, stops, links, elements):
            sums[parent[i]] += sums[i]
    up = np.maximum(parent, 0)
    size = np.maximum(chars, 1)
    kinds = [[tag in group for tag in page.tag] for group in (PARAGRAPHS, ARTICLE_TAGS, FURNITURE_TAGS, {"li", "ul", "ol"})]
    return np.column_stack(
        [
            np.log1p(chars), np.log1p(own), links / size, elements / size, stops / size, chars / max(chars[0], 1),
            depth, siblings[up], place / np.maximum(siblings[up], 1), np.log1p(chars[up]), (links / size)[up],
            np.minimum(good, 3), np.minimum(bad, 3), *np.array(kinds, float),
        ]
    )


def invented_page(rng: random.Random) -> str:
    """A made-up page for training; ``data-article`` tells which blocks are the article."""

    def words(low: int, high: int) -> str:
        some = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(word + rng.choices(("", ",", "."), (8, 1, 1))[0] for word in some).capitalize() + "."

    def block(tag: str, inside: str, article: int, names: str = "") -> str:
        named = f' class="{names}"' if names and rng.random() < 0.8 else ""
        return f'<{tag}{named} data-article="{article}">{inside}</{tag}>'

    def links(tag: str = "li") -> str:
        return "".join(block(tag, f'<a href="#">{words(1, 4)}</a>', 0) for _ in range(rng.randint(3, 9)))

    def plain(low: int, high: int, count: int) -> str:
        return "".join(block("p", words(low, high), 0) for _ in range(rng.randint(1, count)))

    furniture = [
        lambda: block("nav", block("ul", links(), 0), 0, "nav menu"),
        lambda: block(rng.choice(("header", "div")), block("div", words(1, 6), 0) + block("ul", links(), 0), 0, "site-header"),
        lambda: block(rng.choice(("aside", "div")), block("h3", words(1, 4), 0) + links("p") + plain(3, 25, 2), 0, "sidebar"),
        lambda: block("div", rng.choice((words(3, 25), plain(3, 25, 2))), 0, rng.choice(("ad", "advert banner", "sponsored promo"))),
        lambda: block("div", words(5, 40) + "<button>Ok</button>", 0, rng.choice(("cookie-notice", "consent popup"))),
        lambda: block("form", block("p", words(2, 12), 0) + "<input>", 0, rng.choice(("newsletter", "search", "login"))),
        lambda: block("div", block("h3", words(1, 3), 0) + block("ul", links(), 0), 0, "related-posts"),
    ]
    comments = "".join(
        block(rng.choice(("div", "li")), block("p", words(4, 60), 0), 0, "comment") for _ in range(rng.randint(1, 8))
    )
    footer = block("footer", words(2, 30) + rng.choice(("", block("ul", links(), 0))), 0, "footer")
    body = [block(rng.choice(("h1", "h2")), words(1, 14), 1)]
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.85:
            body.append(block("p", words(1, rng.choice((3, 12, 120))), 1))
        elif kind < 0.93:
            items = "".join(block("li", words(1, 20), 1) for _ in range(rng.randint(2, 6)))
            body.append(block("ul", items, 1))
        else:
            body.append(block(rng.choice(("h2", "h3", "blockquote")), words(1, 12), 1))
    if rng.random() < 0.3:
        body.insert(rng.randint(1, len(body)), rng.choice(furniture[3:])())
    tag = rng.choice(("article", "article", "main", "div", "section"))
    names = rng.choice(("", "post-content", "entry", "article-body", "story"))
    article = block(tag, "".join(body), 1, names or ("content" if tag in ("div", "section") else ""))
    if rng.random() < 0.4:
        article += block(rng.choice(("section", "div")), comments, 0, rng.choice(("comments", "discussion replies")))
    before = "".join(make() for make in rng.sample(furniture, rng.randint(0, 3)))
    after = "".join(make() for make in rng.sample(furniture, rng.randint(0, 3)))
    inside = before + article + after + (footer if rng.random() < 0.8 else "")
    return block("div", inside, 1, "wrapper page") if rng.random() < 0.3 else inside


class Trees:
    """Boosted regression trees of fixed depth on the logistic loss."""

    def __init__(self, rows: np.ndarray, target: np.ndarray) -> None:
        cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
        total, self.trees = np.zeros(len(rows)), []
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            pull, weight = target - chance, chance * (1 - chance)
            node = np.zeros(len(rows), int)
            column, limit = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            for at in range(2**DEPTH - 1):
                here = node == at
                best = 1e-6
                for feature in range(rows.shape[1]):
                    g = np.bincount(binned[here, feature], pull[here], BINS).cumsum()
                    h = np.bincount(binned[here, feature], weight[here], BINS).cumsum()
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    cut = int(gain[:-1].argmax())
                    if gain[cut] > best:
                        best, column[at], limit[at] = gain[cut], feature, cuts[feature][cut]
                node[here] = 2 * at + 1 + (rows[here, column[at]] > limit[at])
            leaf = node - (2**DEPTH - 1)
            worth = RATE * np.bincount(leaf, pull, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + 1)
            self.trees.append((column, limit, worth))
            total += worth[leaf]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, limit, worth in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, column[node]] > limit[node])
            total += worth[node - (2**DEPTH - 1)]
        return total


@lru_cache(maxsize=1)
def trained() -> Trees:
    """Trees fitted to the invented layouts; the same on every run."""
    rng = random.Random(7)
    pages = [Page(invented_page(rng)) for _ in range(TRAINING_PAGES)]
    marks = [[mark != "0" for mark in page.marked[1:]] for page in pages]
    return Trees(np.concatenate([features(page)[1:] for page in pages]), np.concatenate(marks).astype(float))


def kept_blocks(parent: list[int], log_odds: np.ndarray) -> list[bool]:
    """The most likely labelling in which a dropped block keeps nothing inside."""
    keep, drop = (-np.logaddexp(0, -log_odds)).tolist(), (-np.logaddexp(0, log_odds)).tolist()
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = [True] * len(parent)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept


def article_text(page: Page, log_odds: np.ndarray) -> str:
    """Text of the kept blocks, white space inside and between blocks as one space."""
    kept = kept_blocks(page.parent, log_odds)
    blocks = (" ".join("".join(parts).split()) for block, parts in page.runs if kept[block])
    return " ".join(filter(None, blocks))


def main_text(html: Column) -> Column:
    """Main text of a column of pages."""
    trees = trained()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(pages), JUDGED_AT_ONCE):
            some = [Page(value.as_py() or "") for value in pages[start : start + JUDGED_AT_ONCE]]
            log_odds = trees.log_odds(np.concatenate([features(page) for page in some]))
            ends = np.cumsum([len(page.tag) for page in some])
            texts += map(article_text, some, np.split(log_odds, ends[:-1]))
        return pa.array(texts, pa.string())

    return extract(html)
