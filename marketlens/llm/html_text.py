"""Main text of web pages: the contiguous region of the page with the largest score."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, a script or style with what it holds, or a tag. Only a quote behind `=` opens a value.
#: A last tag that nothing closes is matched up to the end, so that no part of a page is searched twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Tags inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag, and those that end where the next of their kind begins.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIBLINGS = frozenset("dd dt li option p td th tr".split())
#: Elements that never hold main text.
EXCLUDED = frozenset("nav footer header aside form button select dialog menu head".split())
#: Words in a class, id or role that mark menus, adverts, notices, sidebars and reader comments.
EXCLUDED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscri\w*|nav\w*|menu|breadcrumbs?"
    r"|header|footer|sidebar|complementary|contentinfo|comments?|disqus|replies|respond|share|social|related|recommend\w*|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Parts of names that tell how a page is laid out, as in `has-sidebar`, not what the element is.
LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:has|no|not|with|without)[_-]\S*", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
LABELLED = frozenset(["article", "main"])
#: Labelled pages that the weights are learned from at most.
TRAINING_PAGES = 1000


#: Learned weights stay in these ranges: words count for a region, tags against it.
WORD_WEIGHTS, TAG_WEIGHTS = (0.5, 3.0), (-2.0, -0.1)


class Token(NamedTuple):
    """A run of text (`tag` is empty) or a tag; whether it lies in an excluded and in a labelled element, and in how many in all."""

    tag: str
    text: str
    excluded: bool
    labelled: bool
    depth: int = 0


class Weights(NamedTuple):
    """Scores of a word and of each tag; tags not listed score `other`."""

    word: float
    tags: dict[str, float]
    other: float


class Story:
    """A labelled element: its tag, whether `<main>` holds it, the places of the elements excluded by name around it, and its words."""

    def __init__(self, tag: str, in_main: bool, named: tuple[int, ...]):
        self.tag, self.in_main, self.named, self.words = tag, in_main, named, 0


def tokens(page: str) -> list[Token]:
    """The text runs and tags of a page, in order. An unclosed element ends with its parent.

    No name excludes the page's `<main>` or its article, nor an element around them. If all
    articles (of `<main>`, if there is one) lie in elements excluded by name, the longest is
    the page's if it has more words than all that is not excluded; otherwise they are
    teasers or comments.
    """
    stories: list[Story] = []
    found = list(_read(page, frozenset(), stories))
    spared = frozenset(at for s in stories if s.tag == "main" for at in s.named)
    if spared:
        stories = []
        found = list(_read(page, spared, stories))
    has_main = any(s.tag == "main" for s in stories)
    articles = [s for s in stories if s.tag == "article" and s.words and s.in_main == has_main]
    if articles and all(s.named for s in articles):
        longest = max(articles, key=lambda s: s.words)
        if longest.words > sum(len(t.text.split()) for t in found if not t.excluded):
            found = list(_read(page, spared.union(longest.named), []))
    return found


def _is_excluded_name(name: str) -> bool:
    return bool(EXCLUDED_NAMES.search(name) and EXCLUDED_NAMES.search(LAYOUT_NAMES.sub("", name)))


def _read(page: str, spared: frozenset[int], stories: list[Story]) -> Iterator[Token]:
    """The tokens of a page whose elements at the places `spared` are not excluded by name.

    Labelled elements that no tag excludes are added to `stories`.
    """
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    around: list[tuple[tuple[int, ...] | None, Story | None]] = [((), None)]  # None: in an element excluded by its tag
    at = 0
    for found in MARKUP.finditer(page):
        if found[5] == "":
            break  # never closed, so it is text
        if found.start() > at:
            yield Token("", page[at : found.start()], *open_tags[-1][1:], len(open_tags) - 1)
            if around[-1][1]:
                around[-1][1].words += len(page[at : found.start()].split())
        at = found.end()
        if found[1] or not found[3]:
            continue
        tag, names = found[3].lower(), found[4]
        if found[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), len(open_tags))
            excluded = open_tags[min(depth, len(open_tags) - 1)][1]
            del open_tags[depth:], around[depth:]
            yield Token(f"/{tag}", "", excluded, open_tags[-1][2], len(open_tags) - 1)
            continue
        if open_tags[-1][0] == "p" and tag not in INLINE or open_tags[-1][0] == tag in SIBLINGS:
            open_tags.pop()
            around.pop()
        _, excluded, labelled = open_tags[-1]
        heading = tag == "header" and labelled
        by_tag = tag in EXCLUDED and not heading
        by_name = bool(names) and not by_tag and not heading and tag not in ("html", "body") and found.start() not in spared
        by_name = by_name and any(_is_excluded_name("".join(n)) for n in NAMES.findall(names))
        marked = by_tag or by_name
        yield Token(tag, "", excluded or marked, labelled, len(open_tags) - 1)
        if tag not in VOID and (marked or tag not in INLINE) and not names.endswith("/"):
            open_tags.append((tag, excluded or marked, labelled or tag in LABELLED))
            named, story = around[-1]
            named = None if by_tag or named is None else (*named, found.start()) if by_name else named
            if marked:
                story = None
            if tag in LABELLED and named is not None:
                story = Story(tag, any(t == "main" for t, _, _ in open_tags[:-1]), named)
                stories.append(story)
            around.append((named, story))
    if at < len(page):
        yield Token("", page[at:], *open_tags[-1][1:], len(open_tags) - 1)


def best_region(found: list[Token], weights: Weights) -> tuple[int, int]:
    """First and past-the-end token of the contiguous run with the largest score.

    Excluded elements score nothing, as their text is left out anyway. In a page that has
    words in labelled elements which are not excluded, words outside them count against a
    region and tags inside them cost nothing, so all of their text is taken. Of equal regions the first is taken.
    """
    has_label = any(t.labelled and not t.excluded and t.text.strip() for t in found)
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, token in enumerate(found):
        if token.excluded:
            continue
        if token.tag:
            total += 0.0 if has_label and token.labelled else weights.tags.get(token.tag, weights.other)
        else:
            total += len(token.text.split()) * (-weights.word if has_label and not token.labelled else weights.word)
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best:
            best, region = total, (start, i + 1)
    return region


def widened(found: list[Token], start: int, end: int) -> tuple[int, int]:
    """A region with all that its smallest element holds, so that short blocks at the edges aren't lost.

    Text that is a block by itself counts with the blocks beside it. What only the page's body
    holds together stays as it is.
    """
    if start == end or found[start].labelled:
        return start, end
    level = min(t.depth - (not t.tag) for t in found[start:end])
    if level <= next((t.depth + 1 for t in found if t.tag == "body"), 0):
        return start, end
    while start > 0 and found[start - 1].depth >= level:
        start -= 1
    while end < len(found) and found[end].depth >= level:
        end += 1
    return start, end


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best region and of the element around it, one per line, without excluded elements.

    Character references are decoded, white space within a block becomes one space, and
    blocks without text are left out. `<br>` is white space.
    """
    found = tokens(page)
    start, end = widened(found, *best_region(found, weights))
    blocks = [[]]
    for token in found[start:end]:
        if token.tag == "br":
            blocks[-1].append(" ")
        elif token.tag:
            if token.tag.lstrip("/") not in INLINE:
                blocks.append([])
        elif not token.excluded:
            blocks[-1].append(token.text)
    return "\n".join(text for text in (" ".join(html.unescape("".join(b)).split()) for b in blocks) if text)


def train_weights(pages: DataFrame) -> Weights:
    """Learn word and tag weights from pages that mark their text with `<article>` or `<main>`.

    A weight is the log odds of being inside the marked element, kept in WORD_WEIGHTS or
    TAG_WEIGHTS. TRAINING_PAGES different pages are used, those with the smallest hashes. Without any,
    words score 1 and tags -0.4.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                rows = [(t.tag, t.labelled, 1 if t.tag else len(t.text.split())) for t in tokens(page.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["tag", "inside", "n"])

    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("hash"))
    last = marked.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).agg(F.max("hash")).first()[0]
    sample = marked.where(F.col("hash") <= F.lit(last)).select("html")
    inside, outside = (F.sum(F.when(F.col("inside") == side, F.col("n")).otherwise(0)) for side in (True, False))
    counted = sample.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(F.log((inside + 1) / (outside + 1)).alias("odds"), F.sum("n").alias("n"))
    odds = {row.tag: row.odds for row in counted.orderBy(F.desc("n"), "tag").limit(TRAINING_PAGES).collect()}
    if "" not in odds:
        return Weights(1.0, {}, -0.4)
    word = float(np.clip(odds.pop(""), *WORD_WEIGHTS))
    tags = {tag: float(np.clip(x, *TAG_WEIGHTS)) for tag, x in odds.items()}
    return Weights(word, tags, float(np.median(list(tags.values()))))


def extract_text(page: Column | str, weights: Weights) -> Column:
    """The main text of an html column; empty for a NULL or empty page and one without text."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return of(F.col(page) if isinstance(page, str) else page)
