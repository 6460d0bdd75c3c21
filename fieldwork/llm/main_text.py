"""The main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into blocks at its block elements. A block is judged by its own
and its neighbours' word counts and link densities, and by what its enclosing
elements say they are.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.trees import Trees, fit_trees
from fieldwork.tables import load_table

# Comments, elements whose content is not text of the page, and tags. A value is quoted only after an equals sign, and
# a tag that another one interrupts is none, so no part of a page is read again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>"
    r"|<[!?/][^<>]*>", re.S | re.I)
# Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form head header main menu nav "
                       "ol section table ul".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("aside dialog footer head menu nav".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Names in class, id or role that mark what is not the article, also when joined with each other or with plain words.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay "
    "pagination popup promo promotion recommended related replies reply search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar".split())
HEADER_NAMES = frozenset(("header", "masthead"))
REPLY_NAMES = frozenset("comment comments disqus recommended related replies reply".split())
PLAIN_NAMES = frozenset("area bar block body bottom box buttons container inner items left links list posts primary right "
                        "secondary section site top wrapper".split())
# Share of its own text that must stand outside of asides, or else a named element or form is the page's frame.
# Discussions are often longer than the article.
LEAST_OUTSIDE = {"wrapper": 0.25, "replies": 0.05}

# Hand-labelled blocks of made-up pages: words and link density of the block, of the one before and of the one after;
# 1 inside an article, -1 inside an element that says it is something else, 0 otherwise; 1 for main text.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 9 0.0 -1 0
2 1.0 1 1.0 1 1.0 -1 0
3 1.0 2 1.0 60 0.0 -1 0
4 1.0 3 1.0 5 0.9 -1 0
6 0.8 40 0.0 6 1.0 -1 0
3 1.0 5 1.0 70 0.0 -1 0
2 1.0 12 0.0 30 0.0 -1 0
5 1.0 60 0.0 45 0.0 -1 0
4 1.0 110 0.0 3 1.0 -1 0
6 1.0 150 0.0 0 0.0 -1 0
5 1.0 95 0.0 8 1.0 0 0
3 1.0 130 0.0 0 0.0 0 0
2 1.0 30 0.0 60 0.0 0 0
6 1.0 70 0.0 90 0.0 0 0
4 1.0 20 0.0 90 0.0 -1 0
7 1.0 100 0.0 70 0.0 -1 0
8 1.0 90 0.0 7 1.0 1 0
3 1.0 3 1.0 4 1.0 1 0
2 1.0 45 0.0 3 1.0 1 0
4 1.0 25 0.0 4 1.0 1 0
3 1.0 2 1.0 0 0.0 1 0
4 1.0 5 1.0 50 0.0 1 0
4 1.0 100 0.0 90 0.0 1 1
2 1.0 20 0.0 30 0.0 1 1
6 1.0 35 0.0 90 0.0 1 1
7 1.0 70 0.0 20 0.0 1 1
4 1.0 12 0.0 9 0.0 1 1
8 1.0 150 0.0 55 0.0 1 1
2 1.0 5 1.0 40 0.0 0 0
4 1.0 8 1.0 25 0.0 0 0
1 1.0 0 0.0 1 1.0 0 0
2 1.0 1 1.0 2 1.0 0 0
3 1.0 2 1.0 12 0.0 0 0
5 1.0 6 1.0 5 1.0 0 0
6 0.9 4 1.0 6 1.0 0 0
7 0.6 50 0.0 8 0.7 0 0
14 0.8 6 0.7 9 0.8 0 0
25 0.7 60 0.0 10 0.9 0 0
4 1.0 80 0.0 3 1.0 0 0
9 1.0 40 0.0 8 1.0 1 0
8 1.0 9 1.0 10 1.0 1 0
10 1.0 8 1.0 35 0.0 1 0
7 0.9 7 1.0 9 1.0 1 0
6 1.0 8 0.9 0 0.0 1 0
12 0.8 30 0.0 14 0.9 1 0
3 1.0 50 0.0 70 0.0 1 1
5 1.0 120 0.0 14 0.0 1 1
9 0.9 20 0.1 45 0.0 1 1
8 0.0 1 1.0 10 0.0 -1 0
45 0.1 6 0.0 0 0.0 -1 0
60 0.0 30 0.0 12 0.0 -1 0
25 0.0 90 0.0 40 0.0 -1 0
12 0.3 80 0.0 0 0.0 -1 0
2 0.0 40 0.0 25 0.0 -1 0
90 0.0 70 0.0 80 0.0 -1 0
10 0.0 8 0.0 30 0.0 1 1
1 0.0 60 0.0 1 0.0 1 1
1 0.0 1 0.0 14 0.1 1 1
2 0.0 3 0.0 0 0.0 1 1
4 0.0 2 1.0 5 0.0 1 1
6 0.0 1 1.0 90 0.0 1 1
7 0.0 110 0.0 0 0.0 1 1
12 0.2 35 0.0 50 0.1 1 1
15 0.0 9 0.0 4 1.0 1 1
30 0.4 40 0.0 22 0.0 1 1
40 0.1 75 0.0 3 0.0 1 1
75 0.0 10 0.0 40 0.0 1 1
95 0.0 0 0.0 0 0.0 1 1
9 0.0 2 1.0 3 0.0 0 0
5 0.0 3 1.0 4 0.0 0 0
6 0.2 4 1.0 0 0.0 0 0
8 0.1 2 0.0 1 1.0 0 0
4 0.0 60 0.0 0 0.0 0 0
3 0.0 25 0.0 0 0.0 0 0
80 0.0 7 0.0 65 0.0 0 1
65 0.1 80 0.0 12 0.0 0 1
50 0.0 5 0.0 0 0.0 0 1
45 0.1 32 0.0 6 0.2 0 1
35 0.1 14 0.0 18 0.0 0 1
32 0.0 3 0.0 45 0.0 0 1
28 0.2 2 1.0 30 0.0 0 1
22 0.0 0 0.0 0 0.0 0 1
19 0.0 9 0.0 33 0.0 0 1
15 0.0 20 0.0 90 0.0 0 1
12 0.0 65 0.0 70 0.0 0 1
11 0.0 45 0.0 30 0.0 0 1
8 0.0 55 0.0 60 0.1 0 1
"""


@lru_cache(maxsize=1)
def block_model() -> Trees:
    """The decision tree, trained on the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return fit_trees(table[:, :-1], table[:, -1], [0] * 7, weights=np.full(len(table), 20.0),
                     trees=1, depth=6, rate=1.0, least=20.0)


def part_of(tag: str, attributes: str, in_article: bool) -> str:
    """What an element says it holds: "main", "article", "aside", or "wrapper" or "replies" if only its name says so."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return "aside"
    listed = ASIDE_NAMES if in_article else ASIDE_NAMES | HEADER_NAMES
    for text in NAMES.findall(attributes):
        for name in text.strip("\"'").lower().split():
            parts = set(re.findall(r"[a-z]+", name))
            if parts & listed and parts <= listed | PLAIN_NAMES:
                return "" if tag in ("article", "main", "body") else "replies" if parts & REPLY_NAMES else "wrapper"
    return tag if tag in ARTICLE else "wrapper" if tag == "form" else ""


def enclosures(parents: list[int], parts: list[str], words: list[float]) -> list[int]:
    """For each element 1 if it is in the article, -1 if in something else, 0 if nothing tells.

    ``words`` counts each element's own words outside of links. Element 0 is the
    page; parents come before their children. Wrappers are opened, the largest
    first, as long as too little text stands outside of asides. In an aside, a
    main element still counts, and so does an article longer than what it competes with.
    """
    total = words.copy()
    for k in range(len(parents) - 1, 0, -1):
        total[parents[k]] += total[k]
    holder, free, within = [0] * len(parents), words[:1] + [0.0] * (len(parents) - 1), defaultdict(list)
    for k in range(1, len(parents)):
        holder[k] = above = holder[parents[k]]
        if above < 0 or parts[k] == "aside":
            holder[k] = -1
            continue
        if parts[k] in LEAST_OUTSIDE:
            within[above].append((-total[k] * LEAST_OUTSIDE[parts[k]], k))
            holder[k] = k
        free[holder[k]] += words[k]
    outside, closed, opened = free[0], within[0], set()
    heapq.heapify(closed)
    while closed and outside < -closed[0][0]:
        k = heapq.heappop(closed)[1]
        opened.add(k)
        outside += free[k]
        for inner in within[k]:
            heapq.heappush(closed, inner)

    def marked(rivals: dict[int, float]) -> list[int]:
        inside = [0] * len(parents)  # -2 in an aside or replies, -1 in another wrapper
        for k in range(1, len(parents)):
            inside[k] = above = inside[parents[k]]
            if parts[k] == "main" or (parts[k] == "article" and (above >= 0 or total[k] > rivals[above])):
                inside[k] = 1
            elif parts[k] == "aside" or (parts[k] in LEAST_OUTSIDE and k not in opened):
                inside[k] = -1 if parts[k] == "wrapper" and above > -2 else -2
        return inside

    told = sum(count for count, inside in zip(words, marked({-1: np.inf, -2: np.inf}), strict=True) if inside == 1)
    return [max(inside, -1) for inside in marked({-1: told, -2: outside})]


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """The page's blocks with text, in order: text, link density and what encloses them."""
    blocks, pieces, linked, in_link = [], [], 0, False
    parents, parts, words = [0], [""], [0.0]  # of the page and its containers
    open_elements: list[tuple[str, int, bool]] = []  # with what encloses each
    inside, in_article, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    def close() -> None:
        nonlocal pieces, linked
        found = html.unescape("".join(pieces)).split()
        if found:
            blocks.append((" ".join(found), min(1.0, linked / len(found)), inside))
            words[inside] += max(0, len(found) - linked)
        pieces, linked = [], 0

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        ending, tag = found[2], (found[3] or "").lower()
        if tag == "a":
            in_link = not ending
        elif tag and tag not in INLINE:
            close()
            if tag in CONTAINERS and not ending:
                if tag == "body":  # ends a head that was left open
                    open_elements, inside, in_article = [], 0, False
                open_elements.append((tag, inside, in_article))
                parents.append(inside)
                parts.append(part_of(tag, found[4], in_article))
                words.append(0.0)
                inside, in_article = len(parents) - 1, in_article or tag in ARTICLE
            elif tag in CONTAINERS and any(name == tag for name, *_ in open_elements):
                while (last := open_elements.pop())[0] != tag:
                    pass
                _, inside, in_article = last
    add(page[at:])
    close()
    marks = enclosures(parents, parts, words)
    return [(text, density, marks[element]) for text, density, element in blocks]


def main_text_of(page: str | None, model: Trees) -> str:
    """The blocks that the tree takes for main text, joined by spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = np.array([(text.count(" ") + 1, density) for text, density, _ in blocks], dtype=float)
    edge = np.zeros((1, 2))
    features = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]),
                          np.array([[inside] for *_, inside in blocks], dtype=float)])
    chosen = model.probability(features) >= 0.5
    return " ".join(text for (text, *_), take in zip(blocks, chosen, strict=True) if take)


def main_text(page: Column) -> Column:
    """Main text of html in a column; empty for pages without any and for nulls."""
    model = block_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text_of(page, model) for page in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = load_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
