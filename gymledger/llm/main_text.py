"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each under a path of tags from the root.
Blocks of one path tend to play one role, so text length and punctuation are
averaged per path, smoothed along the page, fused into one score and cut at
the spread of the scores.  All blocks of the article or main element around
the best path, or else of its parent, belong to the same article and stay
whatever their length.

Parts that are never the article (menus, footers, forms, scripts, adverts,
notices, comments) are left out by their tag or by words of their class, id
or role before paths are scored.  A form or a word does not count on an element
around the article, such as a layout "with sidebar": one that holds most of the
page's text, unless the page's article element lies elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements within a line of text; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var".split())
# Elements that hold no article text.
LEFT_OUT = set("aside audio button canvas datalist dialog embed footer head iframe menu "
               "nav noscript object script select style svg template textarea title video".split())
# Elements of a head; any other ends a head that was left open.
IN_HEAD = set("base link meta noscript object script style template title".split())
# Words of a class, id or role that mark such parts.
LEFT_OUT_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment "
                     "comments complementary consent cookie cookies disqus footer masthead menu "
                     "modal nav navbar navigation newsletter notice popup promo promoted "
                     "recommended related replies share sharing sidebar signup skyscraper social "
                     "sponsor sponsored subscribe toolbar widget".split())
# Of these, parts that may be longer than the article itself.
DISCUSSION_WORDS = {"comment", "comments", "disqus", "replies"}
# Words of parts that are not the article even where they hold most of its text.
NOTICE_WORDS = set("ad ads advert advertisement adverts consent cookie cookies newsletter notice "
                   "popup sponsor sponsored".split())
# Share of a page's text above which an element is no such part.
MOST_TEXT, MOST_TEXT_DISCUSSION = 0.5, 0.95
# Elements too large to be judged by a word of their class.
ROOTS = {"html", "body", "main", "article"}
# End tags that may be missing: an opening tag that ends an open element.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "main", "body", "div", "section", "blockquote"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


class Tree:
    """Numbered nodes, each with a parent of a smaller number; 0 is the root."""

    def __init__(self):
        self.parents = [0]

    def add(self, parent: int) -> int:
        self.parents.append(parent)
        return len(self.parents) - 1

    def totals(self, values: list[tuple[int, int]]) -> list[int]:
        """Per node the sum of the (node, value) pairs at and under it."""
        sums = [0] * len(self.parents)
        for node, value in values:
            sums[node] += value
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def under(self, chosen: list[bool]) -> list[bool]:
        """Per node whether it or a node above it is chosen."""
        found = chosen[:1]
        for node in range(1, len(self.parents)):
            found.append(chosen[node] or found[self.parents[node]])
        return found


class Blocks(HTMLParser):
    """Collects (path, text, mark) of every block outside the elements left out
    by their tag.  ``paths`` is the tree of tag paths, ``marks`` that of the
    elements that may be a part to leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, path, left out, mark
        self.open: list[tuple[str, int, bool, int]] = []
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.found: list[tuple[int, str, int]] = []
        self.paths, self.marks = Tree(), Tree()
        self.path_of: dict[tuple[int, str], int] = {}
        self.article = [0]  # per path, that of the innermost article element, or of main
        self.most = [0.0]  # per mark, the share of text above which it may not count
        self.notice = [False]  # per mark, whether it has one of NOTICE_WORDS
        self.around: list[tuple[int, int]] = []  # marks right around an article element
        self.text: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, path, _, mark = self.open[-1] if self.open else ("", 0, False, 0)
            self.found.append((path, text, mark))
        self.text.clear()

    def close_to(self, place: int) -> None:
        if any(tag not in INLINE for tag, *_ in self.open[place:]):
            self.end_block()
        self.counts.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]

    def last_open(self, tags: set[str], scopes: set[str] = frozenset()) -> int | None:
        """The innermost open element of ``tags`` in the current scope."""
        if any(self.counts[tag] for tag in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in tags:
                    return i
                if self.open[i][0] in scopes:
                    return None
        return None

    def path(self, parent: int, tag: str) -> int:
        if (parent, tag) not in self.path_of:
            new = self.path_of[parent, tag] = self.paths.add(parent)
            inner = tag == "article" or (tag == "main" and not self.counts["article"])
            self.article.append(new if inner else self.article[parent])
        return self.path_of[parent, tag]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts["head"] and tag not in IN_HEAD:
            self.close_to(self.last_open({"head"}))
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            ended = self.last_open(CLOSED_BY.get(tag, {"p"}), SCOPES)
            if ended is not None:
                self.close_to(ended)
            self.end_block()
        _, path, left_out, mark = self.open[-1] if self.open else ("", 0, False, 0)
        words = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.split(r"[^a-z]+", value.lower())}
        in_article = self.counts["article"] or self.counts["main"]
        left_out |= tag in LEFT_OUT or (tag == "header" and not in_article)
        marked = tag not in ROOTS and not words.isdisjoint(LEFT_OUT_WORDS)
        if marked and tag in INLINE:
            left_out = True
        elif marked or tag == "form":
            mark = self.marks.add(mark)
            self.most.append(MOST_TEXT if words.isdisjoint(DISCUSSION_WORDS)
                             else MOST_TEXT_DISCUSSION)
            self.notice.append(not words.isdisjoint(NOTICE_WORDS))
        if tag in ("article", "main"):
            self.around.append((mark, 1))
        self.open.append((tag, path if tag in INLINE else self.path(path, tag), left_out, mark))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        place = self.last_open({tag})
        if place is not None:
            self.close_to(place)
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self.end_block()

    def blocks(self) -> list[tuple[int, str]]:
        """(path, text) of the blocks outside all parts left out."""
        held = self.marks.totals([(mark, len(text)) for _, text, mark in self.found])
        articles = self.marks.totals(self.around)
        in_article = self.marks.totals([(mark, 1) for path, _, mark in self.found
                                        if self.article[path]])
        wraps = [n > most * held[0] and (around > 0 or inside == in_article[0]
                                         or (inside > 0 and not notice))
                 for n, most, around, inside, notice
                 in zip(held, self.most, articles, in_article, self.notice)]
        out = self.marks.under([False] + [not wrap for wrap in wraps[1:]])
        return [(path, text) for path, text, mark in self.found if not out[mark]]


def main_blocks(html: str) -> list[str]:
    """Texts of the blocks that make up the article, in page order."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    found = parser.blocks()
    if not found:
        return []
    paths, place = np.unique([path for path, _ in found], return_inverse=True)
    nodes = np.bincount(place)
    length = np.bincount(place, [len(text) for _, text in found]) / nodes
    marks = np.bincount(place, [len(PUNCTUATION.findall(t)) for _, t in found]) / nodes
    smooth = [np.convolve(np.pad(ratio[place], 1, "edge"), [0.25, 0.5, 0.25], "valid")
              for ratio in (length, marks)]
    score = np.sqrt(smooth[0] * (smooth[1] + 0.1))
    # The best path by all the text it holds, and the element of its article.
    best = paths[np.argmax(length * nodes * np.sqrt(marks + 0.1))]
    root = parser.article[best] or parser.paths.parents[best]
    inside = parser.paths.under([path == root for path in range(len(parser.paths.parents))])
    return [text for (path, text), s in zip(found, score)
            if inside[path] or s > score.std() + score.mean()]


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: blocks in page order, an empty line
    between them.  Character references are decoded and white space within a
    block is one space.  NULL, empty and textless pages give the empty text.
    An existing column of that name is replaced.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(["\n\n".join(main_blocks(html)) for html in batch], dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(texts, "string")(
        F.coalesce(F.col(html_col), F.lit(""))))
