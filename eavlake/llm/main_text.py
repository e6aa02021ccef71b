"""Main text of web pages: gradient-boosted trees over page elements, decoded along the element tree."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
UNREAD = frozenset("button iframe noscript script select style svg template textarea title".split())
ENDS_LIKE = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SPACED = frozenset("br hr".split())  # of the elements without content, those that part words
# Words in tag, class, id and role names that tell what an element is for: main text, surroundings, and
# surroundings whose names articles bear at times.
NAMES = [frozenset(group.split()) for group in (
    "article main content post entry story body text",
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu menus nav navbar "
    "navigation newsletter promo promoted related replies reply sidebar sponsor sponsored subscribe subscription topnav widget widgets",
    "alert copyright form header legal login masthead modal notice popup promotion search share sharing signup social")]
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG_GROUPS = [{"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"}, {"nav", "footer", "aside", "form", "header"},
              {"article", "main"}, {"div", "section"}]
LEARNING_RATE, TREES, DEPTH = 0.3, 30, 3


class Page(HTMLParser):
    """Block elements of a page in order, each with its parent, names and own text pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [-1], [frozenset()]
        self.pieces: list[tuple[int, str, bool]] = []  # element, text, whether it is link text
        self.open, self.links, self.unread = [0], 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unread or tag in UNREAD:
            self.unread += [tag] if tag in UNREAD else []
        elif tag in INLINE:
            self.links += tag == "a"
        elif tag in SPACED:
            self.pieces.append((self.open[-1], " ", False))
        elif tag in EMPTY:
            pass
        elif tag not in ("html", "head", "body"):
            if self.tags[self.open[-1]] in ENDS_LIKE.get(tag, ()):
                self.open.pop()
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            names = " ".join([tag, *[v for k, v in attrs if v and k in ("class", "id", "role")]])
            self.names.append(frozenset(w.lower() for w in NAME_WORD.findall(names)))
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if not self.unread and tag not in INLINE and (tag in SPACED or tag not in EMPTY):
            self.pieces.append((self.open[-1], " ", False))

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                del self.unread[self.unread.index(tag):]
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag), 0)
            if depth:
                del self.open[depth:]
                self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append((self.open[-1], data, self.links > 0))

    def features(self) -> np.ndarray:
        """One row per element: subtree size and density, links, depth, place among siblings, tag and attribute names."""
        size = len(self.tags)
        parent = np.array(self.parents)
        text, link, elements, paragraphs = np.zeros(size), np.zeros(size), np.ones(size), np.array([t == "p" for t in self.tags], float)
        for element, piece, linked in self.pieces:
            text[element] += len(piece)
            link[element] += linked * len(piece)
        for i in range(size - 1, 0, -1):
            for total in (text, link, elements, paragraphs):
                total[parent[i]] += total[i]
        depth, place, children = (np.zeros(size) for _ in range(3))
        named = np.array([[not group.isdisjoint(n) for group in NAMES] for n in self.names])
        # Share of the page's text in the nearest element that is named so. A name around nearly all of it tells nothing.
        within = np.full((size, len(NAMES)), -1.0)
        for i in range(1, size):
            place[i], depth[i] = children[parent[i]], depth[parent[i]] + 1
            children[parent[i]] += 1
            share = text[i] / (text[0] + 1)
            within[i] = np.where(named[i] & (share < 0.9), share, within[parent[i]])
        groups = [[t in group for t in self.tags] for group in TAG_GROUPS]
        above = np.maximum(parent, 0)
        return np.column_stack([np.log1p(text), link / (text + 1), np.log1p(text / elements), np.log1p(elements), np.log1p(paragraphs), depth, place,
                                children[above], text / (text[above] + 1), *within.T, *named.T, *groups]).astype(np.float32)

    def text(self, scores: np.ndarray) -> str:
        """Text of the kept elements. A dropped element drops all below it; within that rule the
        choice has the highest total score."""
        size = len(self.tags)
        kept, dropped = scores.copy(), -scores
        for i in range(size - 1, 0, -1):
            kept[self.parents[i]] += max(kept[i], dropped[i])
            dropped[self.parents[i]] += dropped[i]
        keep = np.ones(size, bool)
        for i in range(1, size):
            keep[i] = keep[self.parents[i]] and kept[i] > dropped[i]
        parts, last = [], 0
        for element, piece, _ in self.pieces:
            parts += [" "] * (element != last) + [piece] * bool(keep[element])
            last = element
        return " ".join("".join(parts).split())


def grow_tree(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, rows: np.ndarray, depth: int):
    """A regression tree on binned features as nested (feature, bin, left, right) and leaf values."""
    leaf = gradient[rows].sum() / (hessian[rows].sum() + 1)
    if depth == 0 or len(rows) < 20:
        return leaf
    best = (1e-3, None, None)
    total, weight = gradient[rows].sum(), hessian[rows].sum()
    for feature in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[rows, feature], gradient[rows], 33))
        h = np.cumsum(np.bincount(bins[rows, feature], hessian[rows], 33))
        gain = g ** 2 / (h + 1) + (total - g) ** 2 / (weight - h + 1) - total ** 2 / (weight + 1)
        if gain.max() > best[0]:
            best = (gain.max(), feature, int(gain.argmax()))
    _, feature, cut = best
    if feature is None:
        return leaf
    left = bins[rows, feature] <= cut
    return feature, cut, *(grow_tree(bins, gradient, hessian, rows[side], depth - 1) for side in (left, ~left))


def tree_values(tree, bins: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(bins), tree)
    feature, cut, left, right = tree
    return np.where(bins[:, feature] <= cut, tree_values(left, bins), tree_values(right, bins))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(edges)])


def element_scores(model: tuple, features: np.ndarray) -> np.ndarray:
    """Log-odds that an element holds main text."""
    edges, trees = model
    bins = binned(features, edges)
    return sum(LEARNING_RATE * tree_values(t, bins) for t in trees)


MARK = "\x02"  # marks main text in made-up pages


def made_up_page(rng: random.Random) -> str:
    """A random page layout whose main text is marked, to learn from."""
    words = lambda n: " ".join("x" * rng.randrange(2, 10) for _ in range(n))
    links = lambda n: "".join(f"<li><a href='#'>{words(rng.randrange(1, 4))}</a></li>" for _ in range(n))
    attr = lambda names: rng.choice(["class", "id"]) + f"='{rng.choice(names.split())}'"
    prose = lambda mark: "".join(f"<p>{mark}{words(rng.choice([1, 3, 12, 40, 90]))}</p>" for _ in range(rng.choice([1, 2, 5, 12])))
    heading = f"<h1{rng.choice(['', ' class=headline', ' class=header'])}>{MARK}{words(6)}</h1>"
    listing = rng.choice(["", "", f"<ul><li>{MARK}{words(9)}</li><li>{MARK}{words(20)}</li></ul>", f"<blockquote><p>{MARK}{words(20)}</p></blockquote>",
                          f"<table><thead><tr><th>{MARK}{words(1)}</th><th>{MARK}{words(2)}</th></tr></thead>"
                          + f"<tr><td>{MARK}{words(1)}</td><td>{MARK}{words(3)}</td></tr>" * 4 + "</table>"])
    advert = rng.choice(["", f"<div {attr('ad ads advert banner sponsored promo')}>{rng.choice(['', '<p>'])}{words(rng.choice([4, 9, 30]))}</div>"])
    body = heading + prose(MARK) + rng.choice(["", advert]) + listing + rng.choice(["", f"<h2>{MARK}{words(3)}</h2>"]) + prose(MARK)
    # Main content may carry names that also mark surroundings.
    named = attr("information platform headline performance header-image share-enabled search-result form-guide")
    start, end = rng.choice([(f"<article {named}>", "</article>"), (f"<div {named}>", "</div>"), ("<article>", "</article>"), ("<main>", "</main>"), (f"<div {attr('content post entry story article-body text')}>", "</div>"),
                             ("<div>", "</div>"), ("<main><article>", "</article></main>"), ("<section>", "</section>")])
    before = [f"<nav><ul>{links(rng.randrange(3, 12))}</ul></nav>", f"<header><p>{words(4)}</p></header>", f"<div {attr('menu navbar header topnav')}><ul>{links(6)}</ul></div>",
              f"<div {attr('cookie-notice consent alert')}><p>{words(rng.choice([8, 40]))}</p></div>", advert, f"<form><p>{words(5)}</p></form>"]
    comments = "".join(f"<div class='comment'><p>{words(rng.choice([3, 15, 60]))}</p></div>" for _ in range(rng.randrange(1, 8)))
    after = [f"<footer>{rng.choice(['', '<p>'])}{words(rng.randrange(3, 30))}</footer>", f"<aside>{prose('')}</aside>", f"<div {attr('sidebar related widget')}>{prose('')}<ul>{links(5)}</ul></div>",
             f"<{rng.choice(['section', 'div'])} {attr('comments replies comment-list')}><h2>{words(2)}</h2>{comments}</{rng.choice(['section', 'div'])}>",
             f"<div {attr('newsletter subscribe login share')}><p>{words(12)}</p></div>", advert]
    choose = lambda parts: "".join(rng.sample(parts, rng.randrange(1, len(parts))))
    around, close = rng.choice([("", ""), ("", ""), (f"<div {attr('page has-sidebar with-comments')}>", "</div>")])
    return f"<html><body>{around}{choose(before)}{start}{body}{end}{choose(after)}{close}</body></html>"


@lru_cache(maxsize=1)
def fit_elements(pages: int = 300, seed: int = 0) -> tuple:
    """Boosted trees that tell elements with main text in them from others, from ``pages`` made-up layouts."""
    rng = random.Random(seed)
    parsed = [Page(made_up_page(rng)) for _ in range(pages)]
    target = []
    for page in parsed:
        has = np.zeros(len(page.tags))
        for element, piece, _ in page.pieces:
            has[element] += MARK in piece
        for i in range(len(has) - 1, 0, -1):
            has[page.parents[i]] += has[i]
        target.append(has > 0)
    features, target = np.concatenate([p.features() for p in parsed]), np.concatenate(target)
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, 33)[1:-1])) for i in range(features.shape[1])]
    bins, scores, trees = binned(features, edges), np.zeros(len(features)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-scores))
        trees.append(grow_tree(bins, target - chance, chance * (1 - chance), np.arange(len(bins)), DEPTH))
        scores += LEARNING_RATE * tree_values(trees[-1], bins)
    return edges, trees


def main_text(html: Column) -> Column:
    """The article of a page without menus, notices, adverts, forms, comments and other surroundings.

    Character references are decoded, white space becomes single spaces, and blocks are joined in page
    order by a space. Null, empty and text-free pages give an empty text; unclosed tags are closed as
    browsers do for paragraphs, list items and table cells. Whole pages are read, however long.
    """
    model = fit_elements()

    def batch(pages: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(pages), 200):
            parsed = [Page(h or "") for h in pages.iloc[start:start + 200]]
            scores = element_scores(model, np.concatenate([p.features() for p in parsed]))
            ends = np.cumsum([len(p.tags) for p in parsed])
            texts += [p.text(s) for p, s in zip(parsed, np.split(scores, ends[:-1]), strict=True)]
        return pd.Series(texts, dtype="object")

    return F.pandas_udf(batch, "string")(html)
