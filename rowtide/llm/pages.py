"""Main text of web pages, from the container that the pages of a host agree on."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: A comment, another declaration, or a tag with its attributes.
#: It ends at the next "<" outside quotes, and is never read twice, so that time is linear in broken pages too.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^<>]*+>|(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is no text of the page, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button"}
#: Elements that never hold the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"} | ASIDE
VOID = {"br", "hr", "input", "link", "meta", "base", "col", "area", "source", "track", "embed", "param"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that name something other than the article, and what may follow them.
OTHER_WORDS = (
    "ads?|adverts?|advertisements?|adsense|sponsored|promos?|promotion|banner|cookies?|consent|gdpr|notice|alert|popup|modal|comments?|disqus"
    "|replies|respond|sidebar|widgets?|complementary|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|header|masthead|share|sharing"
    "|social|related|recommended|newsletter|subscribe|search|login|toolbar"
)
PLACES = "area|articles|bar|block|box|buttons?|container|content|form|inner|links?|list|posts?|row|section|slot|stories|thread|top|unit|wrap|wrapper"
#: The whole name must fit: "related-posts" is a list of links, "related-work" a chapter, and "has-sidebar" a layout.
OTHER = re.compile(rf"(?!(?:has|no|with|without)[-_])(?:[a-z0-9]+[-_]+)*?(?:{OTHER_WORDS})(?:[-_]*(?:{OTHER_WORDS}|{PLACES}|\d+))*", re.I)


def _attribute(found: re.Match | None) -> str:
    return next(filter(None, found.groups()), "") if found else ""


class Page:
    """Text blocks of a page and the containers they stand in.

    ``paths[i]`` stands for the tags and classes from the body down to container
    ``i``, with digits taken out; ``parents[i]`` is the one around it.  ``blocks``
    are ``(container, text, characters in links)``, without menus and the like.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.blocks = [""], [-1], []
        self._inner = [False]
        stack, tags, hidden = [0], [""], [False]
        opened: dict[str, int] = defaultdict(int)
        text, links, in_link, at, end = [], 0, False, 0, len(html)

        def close() -> None:
            nonlocal links
            if block := " ".join("".join(text).split()):
                self.blocks.append((stack[-1], block, links))
            text.clear()
            links = 0

        def leave() -> None:
            opened[tags.pop()] -= 1
            stack.pop(), hidden.pop()

        while at < end:
            tag = TAG.search(html, at)
            run = html[at : tag.start() if tag else end]
            if run and not hidden[-1]:
                text.append(run := unescape(run))
                links += len(run) * in_link
            if not tag:
                break
            at = tag.end()
            if not (name := tag[2]):
                continue
            name = name.lower()
            if name in INLINE:
                if name == "a":
                    in_link = not tag[1]
                continue
            if name in RAW:
                if not tag[1] and not tag[3].endswith("/"):
                    done = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = done.end() if done else end
                continue
            close()
            if tag[1]:
                if opened[name]:
                    while tags[-1] != name:
                        leave()
                    leave()
                continue
            if tags[-1] == "p":  # a paragraph ends where the next block begins
                leave()
            attributes = tag[3]
            names = " ".join("".join(x) for x in NAMED.findall(attributes)).split() if attributes else ()
            other = name in ASIDE or name not in ("body", "main", "article") and any(map(OTHER.fullmatch, names))
            if not other and name not in CONTAINERS or name in VOID:
                continue
            kind = re.sub(r"\d+", "", _attribute(CLASS.search(attributes)) if attributes else "").split()
            path = f"{self.paths[stack[-1]]}>{'.'.join([name, *sorted(kind)])}"
            self.paths.append(hashlib.blake2b(path.encode(), digest_size=12).hexdigest())
            self.parents.append(stack[-1])
            self._inner.append(name != "body")
            stack.append(len(self.paths) - 1)
            tags.append(name)
            hidden.append(hidden[-1] or other)
            opened[name] += 1
        close()

    def best(self) -> tuple[str, float]:
        """Path and score of the container that holds nearly all the article and little else.

        Text counts without links, in full where it stands, and a tenth less for
        each container further out, so that one around several sections wins over
        the longest.  It counts half as much for the whole page.
        """
        scores: dict[str, float] = defaultdict(float)
        order: dict[str, int] = {}
        for at, text, links in self.blocks:
            score = float(max(0, len(text) - 2 * links))
            while at >= 0 and score >= 1:
                scores[self.paths[at]] += score
                order.setdefault(self.paths[at], at)
                at = self.parents[at]
                score *= 0.9 if self._inner[at] else 0.5
        return max(scores.items(), key=lambda x: (x[1], order[x[0]]), default=("", 0.0))

    def text(self, path: str | None) -> str:
        """Blocks inside the containers of ``path``, one to a line."""
        inside = []
        for own, parent in zip(self.paths, self.parents):
            inside.append(own == path or parent >= 0 and inside[parent])
        return "\n".join(text for at, text, _ in self.blocks if inside[at])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [Page(html or "").best() for html in batch.column("html").to_pylist()]
        columns = [batch.column("host"), *map(pa.array, zip(*best))] if best else [pa.array([], t) for t in (pa.string(), pa.string(), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
            page = Page(html or "")
            out.append(page.text(path) or page.text(page.best()[0]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"]
        )


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Each page votes for the container that holds most of its text, named by its
    path of tags and classes; the path with most votes on a host is read from
    all its pages.  A page without it, or with nothing in it, is read from its
    own best container; so is one without a host.  Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are left out, by their tags or
    by whole names in ``class``, ``id`` and ``role``; so is a ``header`` inside the
    article.  A line break ends a block.  A NULL page is empty.  Returns
    ``page_id``, ``url`` and ``text``: its blocks, one to a line, with single
    spaces, and empty if there are none.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    ).withColumn("host", host)
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    votes = votes.where("host <> '' AND path <> ''").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    chosen = votes.groupBy("host").agg(F.max_by("path", F.struct("n", "score", "path")).alias("path"))
    chosen = stage(chosen, "host-paths")
    return (
        pages.join(chosen, "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_texts, "page_id long, url string, text string")
    )
