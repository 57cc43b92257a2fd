"""Main text of web pages, by paths on which the pages of a host agree.

Every page has one vote, for the smallest container that holds all of its article. A container is
known by the tags and classes that lead to it, without digits, so the same template gives the
same path. Each page is then read with the path that won on its host, or with its own
where that one misses a part of the article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import per_row, small_enough, unused_name
from review_insights.workspace import cut_lineage, ensure_package_on_workers

#: Elements never read.
DROPPED_TAGS = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements that are something other than the article, unless they hold it.
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Those of them that hold the article only if it is marked as one, however long they are.
PLAIN_ASIDE_TAGS = frozenset("aside footer menu nav".split())
#: Words in a class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs consent cookie "
    "cookies footer form login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promoted promotion search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words for what readers wrote and for other articles, which may well be longer than the article.
OTHER_TEXT_NAMES = frozenset("comment comments discussion disqus recommended related replies respond".split())
#: Words that say nothing about a text: a class made up of them and such as above names what the element is.
PLAIN_NAMES = frozenset(
    "area articles bar block body box buttons card container content footer form icons inner items links list main module "
    "outer panel posts section text thread title unit wrap wrapper".split()
)
#: Headings of a page, but parts of an article inside one.
HEADER = "header"
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements whose id often repeats their own words.
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Elements whose text is never a mere label.
TEXT_TAGS = TITLED_TAGS | SELF_CLOSING | frozenset("address blockquote caption figcaption pre".split())
#: Levels of a container's path that count.
PATH_LEVELS = 6
#: A marked article with a smaller share of the text doesn't count while others hold more.
LEAST_SHARE = 0.1
#: Text outside paragraphs, lists and the like is a label if it has fewer words and doesn't end like a sentence.
SENTENCE_WORDS = 10
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")
#: Words of a name; "has-sidebar" says what is inside, not what the element is.
_NAME = re.compile(r"(?:has|no|with|without)[-_][a-z]+|[a-z]+")


class _Element(NamedTuple):
    tag: str
    path: tuple[str, ...]
    kind: str  # "aside", "other" text, "unsure" for an aside if it has links or labels only, or "" for what is always read
    start: int  # its pieces of text
    end: int


class _Page(HTMLParser):
    """A page's pieces of text, and its elements in the order in which they end."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], str, int]] = []
        self.count: Counter[str] = Counter()
        self.dropped_at = 0  # depth of the outermost element that is never read
        self.linked = False
        self.text: list[str] = []
        self.prose: list[int] = []  # characters of each piece outside links
        self.counts: list[bool] = []  # whether a piece is no label and no mere link
        self.elements: list[_Element] = []
        start = html.rfind("<!--")
        if start >= 0 and "-->" not in html[start:]:
            # A comment that never ends hides nothing.
            html = html[:start] + html[start + 4 :]
        self.feed(html)
        self.close()
        while self.open:
            self._close()
        self._drop_asides()

    def _add(self, text: str, prose: int = 0, counts: bool = False) -> None:
        self.text.append(text)
        self.prose.append(prose)
        self.counts.append(counts)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self._add(" ")
            return
        if tag == "a":
            self.linked = True
        named = {k: v or "" for k, v in attributes if k in ("class", "role") or k == "id" and tag not in TITLED_TAGS}
        names = _NAME.findall(" ".join(named.values()).lower()) if named else []
        kind = ""
        inside = self.count["article"] or self.count["main"]
        if inside and tag not in ASIDE_TAGS:
            kind = _kind_inside(f"{named.get('class', '')} {named.get('role', '')}".lower()) if named else ""
        elif tag not in ("html", "body"):
            header = (tag == HEADER or HEADER in names) and not inside
            if not OTHER_TEXT_NAMES.isdisjoint(names):
                kind = "other"
            elif tag in ASIDE_TAGS or header or not ASIDE_NAMES.isdisjoint(names):
                kind = "aside"
        if tag in INLINE_TAGS and not kind:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self._close()
        self._add(" ")
        classes = sorted(set(re.sub(r"\d+", "", named.get("class", "").lower()).split()))
        path = (*self.open[-1][1][1 - PATH_LEVELS :], ".".join([tag, *classes])) if self.open else (tag,)
        self.open.append((tag, path, kind, len(self.text)))
        self.count[tag] += 1
        if tag in DROPPED_TAGS and not self.dropped_at:
            self.dropped_at = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.linked = False
        if self.count[tag]:
            while self._close() != tag:
                pass
        elif tag == "br":
            self._add(" ")

    def _close(self) -> str:
        tag, path, kind, start = self.open.pop()
        self.count[tag] -= 1
        self.elements.append(_Element(tag, path, kind, start, len(self.text)))
        if self.dropped_at > len(self.open):
            self.dropped_at = 0
        self._add(" ")
        return tag

    def handle_data(self, data: str) -> None:
        if self.dropped_at:
            return
        size = len(data.strip())
        tag = self.open[-1][0] if self.open else ""
        counts = tag == "h1" or not self.linked and (tag in TEXT_TAGS or len(data.split()) >= SENTENCE_WORDS or data.rstrip().endswith(SENTENCE_ENDS))
        self._add(data, 0 if self.linked else size, size > 0 and counts)

    def _drop_asides(self) -> None:
        """Empties what isn't the article, but no element that holds it or, if none is marked, most of the page's text."""
        totals = [0, *accumulate(self.prose)]
        titles = sorted(e.start for e in self.elements if e.tag == "h1")
        articles = [e for e in self.elements if e.tag in ARTICLE_TAGS and not e.kind]

        def prose(e: _Element) -> int:
            return totals[e.end] - totals[e.start]

        def drop(dropped: list[_Element]) -> None:
            done = 0
            for e in sorted(dropped, key=lambda e: (e.start, -e.end)):
                for i in range(max(e.start, done), e.end):
                    self.text[i], self.prose[i], self.counts[i] = " ", 0, False
                done = max(done, e.end)

        def holds(e: _Element, article: _Element | None) -> bool:
            return article is not None and e.start <= article.start and article.end <= e.end

        before = self.text[:], self.prose[:], self.counts[:]
        article = max(articles, key=prose, default=None)
        drop(
            [
                e
                for e in self.elements
                if e.kind == "other"
                and e.tag not in ARTICLE_TAGS
                and bisect_left(titles, e.start) == bisect_left(titles, e.end)
                and not (holds(e, article) and prose(article) > totals[-1] - prose(e))
            ]
        )
        told = [0, *accumulate(size * counts for size, counts in zip(self.prose, self.counts, strict=True))]
        written = [0, *accumulate(len(text.strip()) for text in self.text)]
        drop([e for e in self.elements if e.kind == "unsure" and 2 * (told[e.end] - told[e.start]) < written[e.end] - written[e.start]])
        totals = [0, *accumulate(self.prose)]
        main = max(articles, key=prose, default=None)
        article = main if main and prose(main) >= LEAST_SHARE * totals[-1] else None
        drop(
            [
                e
                for e in self.elements
                if e.kind == "aside" and e.tag not in ARTICLE_TAGS and not (holds(e, article or main) if article or e.tag in PLAIN_ASIDE_TAGS else 2 * prose(e) > totals[-1])
            ]
        )
        if any(before[1]) and not "".join(self.text).strip():
            self.text, self.prose, self.counts = before

    def article(self) -> tuple[int, int]:
        """First and last piece of the article: what is marked as one and its title, else all that is no label."""
        totals = [0, *accumulate(self.prose)]
        filled = [i for i, text in enumerate(self.text) if text.strip()]
        for tag in ("article", "main"):
            marked = max((e for e in self.elements if e.tag == tag), key=lambda e: totals[e.end] - totals[e.start], default=None)
            if marked and 2 * (totals[marked.end] - totals[marked.start]) > totals[-1]:
                around = next((e for e in self.elements if e.tag == "main" and e.start <= marked.start and marked.end <= e.end), marked)
                titles = [e for e in self.elements if e.tag == "h1" and around.start <= e.start < around.end]
                start = min([marked.start, *(e.start for e in titles if any(self.counts[e.start : e.end]))])
                inside = filled[bisect_left(filled, start) : bisect_left(filled, marked.end)]
                return inside[0], inside[-1]
        counted = [i for i, counts in enumerate(self.counts) if counts] or filled
        return (counted[0], counted[-1]) if counted else (0, -1)

    def container(self) -> _Element | None:
        """The smallest container that holds all of the article; None if none does or there is no text."""
        first, last = self.article()
        # Of elements inside each other, the smallest ends first.
        return next((e for e in self.elements if e.start <= first <= last < e.end and _contains(e.tag)), None)

    def read(self, path: str | None) -> str:
        """The text in the container with this path, if it holds all of the article, else in the page's own one."""
        first, last = self.article()
        agreed = (e for e in self.elements if path and e.start <= first <= last < e.end and _contains(e.tag) and "/".join(e.path) == path)
        found = next(agreed, None) or self.container()
        return " ".join("".join(self.text[found.start : found.end] if found else self.text).split())


def _kind_inside(classes: str) -> str:
    """What the classes of an element inside an article make it; "share-prices" may well be a part of the text."""
    kind = ""
    for name in classes.split():
        words = set(_NAME.findall(name))
        other, aside = words & OTHER_TEXT_NAMES, words & ASIDE_NAMES
        if (other or aside) and words <= OTHER_TEXT_NAMES | ASIDE_NAMES | PLAIN_NAMES:
            return "other" if other else "aside"
        kind = "unsure" if other or aside else kind
    return kind


def _contains(tag: str) -> bool:
    return tag not in SELF_CLOSING and tag[0] != "h" or tag in ("html", HEADER)


def vote(html: str | None) -> str | None:
    """The path of the smallest container that holds all of a page's article; None if there is none."""
    own = _Page(html or "").container()
    return own and "/".join(own.path)


def article_text(html: str | None, path: str | None = None) -> str:
    """The article of a page, read with this path if nothing of it is missed so."""
    return _Page(html or "").read(path)


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``name``; a column of that name is replaced.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments of readers. Character references are decoded, and white space becomes single
    spaces, also between blocks. Pages without an address agree among themselves. A
    page that lacks its host's path is read whole; one without text gives an empty text.
    """
    ensure_package_on_workers(pages.sparkSession)
    host, path = unused_name(pages, "host"), unused_name(pages, "path")
    address = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    votes = pages.select(address.alias(host), per_row(lambda: vote, "string")(html).alias("path"))
    counted = votes.where("path is not null").groupBy(host, "path").agg(F.count(F.lit(1)).alias("votes"))
    winners = counted.groupBy(host).agg(F.max_by("path", F.struct("votes", "path")).alias(path))
    winners = small_enough(cut_lineage(winners))
    read = per_row(lambda: article_text, "string")
    return (
        pages.withColumn(host, address)
        .join(winners, host, "left")
        .withColumn(name, read(html, path))
        .select(*[c for c in pages.columns if c != name], name)
    )
