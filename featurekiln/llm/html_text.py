"""The main text of web pages, from the place where the pages of a host agree to have it.

Each page scores its containers by the text of their paragraphs, without links.
The scores are votes for the containers' paths, in which numbers are generalised
so that ``post-17`` and ``post-18`` are one path.  The path with the most votes of a
host is then used for all its pages; a page without it uses its own best container.  Titles
and leads often stand outside the container of the other paragraphs, so it is widened
to its article, or else to the nearest container where such text stands before it.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out, by tag, role, class or id.  In an article, and for the
ids of headings and sections anywhere, a name that merely contains a telling word, as
``related-work`` does, counts only if most of the element's text is links.

Defined results: NULL and empty pages have an empty text.  A page whose url has no
host uses its own best container.  Every row is a page, also where page_id repeats.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Elements whose content isn't markup, elements without an end tag, and elements that begin a new block.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
PARAGRAPHS = {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "dd", "dt"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
#: An element that ends open elements of the same kinds, up to the next container.
ENDS = {
    **dict.fromkeys(BLOCKS - {"li", "td", "th", "tr", "dd", "dt"}, {"p"}),
    "li": {"p", "li"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"},
    "dd": {"p", "dd", "dt"}, "dt": {"p", "dd", "dt"},
}

#: Elements that never hold main text, by tag, role, or a word of their class or id.
LEFT_OUT_TAGS = {"nav", "aside", "footer", "form", "button", "select", "svg", "dialog", "head", "object", "canvas", *RAW}
LEFT_OUT_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert"}
LEFT_OUT_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|paywall|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE
)
READERS_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?=$|[\s_-])", re.IGNORECASE)
KEPT_WORDS = re.compile(r"\b(?:has|with|no|without)[_-]\S+", re.IGNORECASE)

#: Over how many parts the pages of each host are dealt.
HOST_PARTS = 64


class Element(NamedTuple):
    parent: int
    tag: str
    path: str
    left_out: bool
    #: The milder judgement that holds inside the container of the main text.
    left_out_inside: bool


class Page:
    """The elements of a page, parents first, and its texts as (element, block, text)."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(-1, "", "", False, False)]
        self.texts: list[tuple[int, int, str]] = []
        #: Elements that are left out if most of their text is links, by either judgement.
        self.doubtful: dict[str, set[int]] = {"left_out": set(), "left_out_inside": set()}
        inside, block, at = [0], 0, 0
        last = html.rfind(">") + 1
        while found := TAG.search(html, at, max(last, at)):
            if found.start() > at:
                self.texts.append((inside[-1], block, html[at : found.start()]))
            at = found.end()
            if not found[2]:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(html)
                continue
            tag = found[2].lower()
            block += tag in BLOCKS
            if tag == "br":
                self.texts.append((inside[-1], block, " "))
            elif found[1]:
                depth = next((i for i in range(len(inside) - 1, 0, -1) if self.elements[inside[i]].tag == tag), None)
                if depth:
                    del inside[depth:]
            elif tag not in VOID:
                self._end(inside, ENDS.get(tag, set()))
                if tag in RAW:
                    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self.elements.append(self._element(inside[-1], tag, found[3]))
                    inside.append(len(self.elements) - 1)
        if at < len(html):
            self.texts.append((inside[-1], block, html[at:]))
        for judgement, doubtful in self.doubtful.items():
            if doubtful:
                self._leave_out_links(judgement, doubtful)

    def _leave_out_links(self, judgement: str, doubtful: set[int]) -> None:
        """Leave out the doubtful elements that consist mostly of links, with all they hold."""
        plain, links = dict.fromkeys(doubtful, 0), dict.fromkeys(doubtful, 0)
        for element, _, text in self.texts:
            length, linked = len(text.strip()), False
            while element > 0 and length and not getattr(self.elements[element], judgement):
                linked |= self.elements[element].tag == "a"
                if element in doubtful:
                    (links if linked else plain)[element] += length
                element = self.elements[element].parent
        for i, part in enumerate(self.elements):
            if i and (getattr(self.elements[part.parent], judgement) or i in doubtful and links[i] > plain[i]):
                self.elements[i] = part._replace(**{judgement: True})

    def _end(self, inside: list[int], tags: set[str]) -> None:
        """Close the open elements of these tags, as their end tags may be missing."""
        for i in range(len(inside) - 1, 0, -1):
            tag = self.elements[inside[i]].tag
            if tag in tags:
                del inside[i:]
            elif tag in BLOCKS:
                break

    def _element(self, parent: int, tag: str, attributes: str) -> Element:
        above = self.elements[parent]
        named = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = KEPT_WORDS.sub("", named.get("class", "")), KEPT_WORDS.sub("", named.get("id", ""))
        told, told_inside = self._told(tag, *names, "/article" in above.path), self._told(tag, *names, True)
        for judgement, verdict in (("left_out", told), ("left_out_inside", told_inside)):
            if verdict is None:
                self.doubtful[judgement].add(len(self.elements))
        never = (
            tag in LEFT_OUT_TAGS
            or named.get("role", "").lower() in LEFT_OUT_ROLES
            or "hidden" in named
            or bool(HIDDEN_STYLE.search(named.get("style", "")))
        )
        header = tag == "header" and "/article" not in above.path and "/main" not in above.path
        left_out, left_out_inside = above.left_out or never or header or bool(told), above.left_out_inside or never or bool(told_inside)
        label = re.sub(r"\d+", "#", ".".join([tag, *sorted(named.get("class", "").split())]))
        return Element(parent, tag, f"{above.path}/{label}", left_out, left_out_inside)

    def _told(self, tag: str, classes: str, name: str, in_article: bool) -> bool | None:
        """Whether class and id tell that an element holds no main text; None if its links must decide."""
        if tag in ("html", "body", "main", "article") or not LEFT_OUT_WORDS.search(f"{classes} {name}"):
            return False
        # Ids of headings and sections are often made from their titles.
        names = classes if tag in HEADINGS or tag == "section" else f"{classes} {name}"
        if not in_article:
            return bool(LEFT_OUT_WORDS.search(names)) or None
        return any(map(LEFT_OUT_WORDS.fullmatch, names.split())) or bool(READERS_WORDS.search(names)) or None

    def path_scores(self) -> dict[str, float]:
        """The share of the page's paragraph text that each container path holds, nearer containers counting more."""
        scores: dict[str, float] = defaultdict(float)
        for element, _, text in self.texts:
            if self.elements[element].left_out:
                continue
            length, weight, linked, told = len(text.strip()), 1.0, False, False
            while element > 0 and length:
                part = self.elements[element]
                linked |= part.tag == "a"
                told |= part.tag in PARAGRAPHS
                if part.tag in CONTAINERS:
                    scores[part.path] += weight * length * (0.1 if linked else 1.0) * (1.0 if told else 0.5)
                    weight *= 0.8
                element = part.parent
        total = sum(scores.values())
        return {path: score / total for path, score in scores.items()} if total else {}

    def _leads(self) -> dict[int, int]:
        """For containers with paragraphs of their own, the first of these; in the body, only headings count."""
        leads: dict[int, int] = {}
        for inner, _, text in self.texts:
            element, tags = inner, set()
            while element > 0 and self.elements[element].tag not in CONTAINERS:
                tags.add(self.elements[element].tag)
                element = self.elements[element].parent
            told = HEADINGS if self.elements[element].tag == "body" else PARAGRAPHS
            if tags & told and "a" not in tags and not self.elements[inner].left_out and text.strip():
                leads.setdefault(element, inner)
        return leads

    def _widened(self, element: int, leads: dict[int, int]) -> int:
        """The container around ``element`` that also holds its title and lead, or ``element`` if there is none."""
        above, at = [], self.elements[element].parent
        while at > 0:
            above.append(at)
            at = self.elements[at].parent
        article = next((i for i in above if self.elements[i].tag == "article"), None)
        return article or next((i for i in above if leads.get(i, element) < element), element)

    def text(self, path: str | None) -> str:
        """The text below the containers with this path, or below the best one if there is none; one line per block."""
        if not any(part.path == path and not part.left_out for part in self.elements):
            scores = self.path_scores()
            path = max(scores, key=lambda p: (scores[p], p)) if scores else ""
        leads = self._leads()
        roots = {self._widened(i, leads) for i, part in enumerate(self.elements) if part.path == path and not part.left_out}
        chosen: list[bool] = []
        for i, part in enumerate(self.elements):
            chosen.append(i in roots or part.parent >= 0 and chosen[part.parent])
        # A container that is not the whole page is the article, so its headers and notices belong to it.
        inside = all(self.elements[i].tag not in ("body", "html", "") for i in roots)
        blocks: dict[int, list[str]] = defaultdict(list)
        for element, block, text in self.texts:
            part = self.elements[element]
            if chosen[element] and not (part.left_out_inside if inside else part.left_out):
                blocks[block].append(text)
        lines = (" ".join(unescape("".join(texts)).split()) for texts in blocks.values())
        return "\n".join(line for line in lines if line)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            for path, score in Page(html.as_py() or "").path_scores().items():
                votes[host, path] += score
        hosts, paths = zip(*votes, strict=True) if votes else ((), ())
        yield pa.RecordBatch.from_pydict({
            "host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "score": pa.array(votes.values(), pa.float64()),
        })


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("html"), batch.column("path").to_pylist(), strict=True)
        texts = pa.array([Page(html.as_py() or "").text(path) for html, path in rows], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each page."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    votes = pages.where("host is not null").select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    paths = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    # Rounded, so that the order in which scores are added can't decide between paths.
    winners = paths.groupBy("host").agg(F.max_by("path", F.struct(F.round("score", 6), "path")).alias("path"))
    # The pages of a host are dealt over several tasks, each of which gets the host's path.
    winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int"))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.join(winners, ["host", "part"], "left").select("page_id", "url", "html", "path").mapInArrow(_extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
