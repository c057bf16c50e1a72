"""Extract the main text of web pages as the best-scoring run of words and tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag without its ``>`` ends before the next tag, so every ``<`` is looked at once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>]++)*+)>?", re.S)
#: Elements whose content is not text to read.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "math", "iframe", "object", "noframes", "xmp"}
#: Elements that are never part of an article's text.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id and role values that mark what stands beside an article, alone or joined to others by a dash.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|"
    r"replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Those of them that never hold the article, however much text they have.
NEVER = re.compile(r"comment|cookie|disqus|newsletter|related|replies|respond|subscribe", re.I)
#: Names that tell what a layout has, and names of an article's own head.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:(?:has|with|no|without|hide|show)[_-]\S*|(?:article|entry|post|story|content)[_-](?:\S*[_-])?header)(?=\s|$)", re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
MAIN = {"article", "main"}
#: Words that being in one of these is worth to a block with text.
MARKED = 20


@dataclass
class Block:
    """A stretch of text between block tags: what kind of tags came before it, and where it stands.

    ``within`` numbers the innermost element around it whose name marks it as standing beside the article; 0 is none.
    """

    text: str
    tags: Counter = field(default_factory=Counter)
    linked: int = 0
    beside: bool = False
    main: bool = False
    words: int = 0
    within: int = 0


def _parsed(page: str, named: list[int]) -> Iterator[Block]:
    """All blocks of a page in order; ``named`` receives the parent of each element that is marked by its name."""
    open_tags: list[tuple[str, int]] = []
    depth, at, pieces, tags, linked, within = Counter(), 0, [], Counter(), 0, 0

    def block() -> Block:
        text = " ".join(html.unescape("".join(pieces)).split())
        return Block(text, tags, linked, depth["beside"] > 0, depth["article"] + depth["main"] > 0, len(text.split()), within)

    def close() -> str:
        nonlocal within
        name, mark = open_tags.pop()
        depth[name] -= 1
        if mark < 0:
            depth["beside"] -= 1
        elif mark:
            within = named[mark]
        return name

    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        pieces.append(text)
        if depth["a"]:
            linked += len(text.split())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            yield block()
            pieces, tags, linked = [], Counter(), 0
        elif name == "br":
            pieces.append(" ")
        tags[("/" if tag[1] else "") + name] += 1
        if tag[1]:
            while depth[name] and close() != name:
                pass
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            open_tags.append((name, 0))
            depth[name] += 1
        elif name not in VOID:
            mark, names = 0, LAYOUT.sub("", " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])))
            if name in ASIDE and not (name == "header" and depth["article"]) or name not in MAIN | {"body", "html"} and HIDDEN.search(tag[3]):
                mark = -1
            elif name not in MAIN | {"body", "html"} and BESIDE.search(names):
                mark = -1 if NEVER.search(names) else len(named)
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                close()
            open_tags.append((name, mark))
            depth[name] += 1
            if mark < 0:
                depth["beside"] += 1
            elif mark:
                named.append(within)
                within = mark
    yield block()


def blocks(page: str) -> list[Block]:
    """All blocks of a page in order, with white space made single and character references decoded.

    An element that stands beside the article by its name alone, yet holds more than half of the page's running
    words, is taken as part of the layout.
    """
    named = [0]
    found = list(_parsed(page, named))
    words = [0] * len(named)
    for b in found:
        words[b.within] += b.words - b.linked if not b.beside else 0
    total = sum(words)
    for i in range(len(named) - 1, 0, -1):
        words[named[i]] += words[i]
    beside = [False] * len(named)
    for i in range(1, len(named)):
        beside[i] = beside[named[i]] or 2 * words[i] <= total
    for b in found:
        b.beside = b.beside or beside[b.within]
    return found


@dataclass
class Weights:
    """Score of a word in running text, of a word in a link, and of each tag."""

    word: float = 1.0
    link: float = -1.0
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -1.0

    def score(self, block: Block) -> float:
        return self.word * (block.words - block.linked) + self.link * block.linked + sum(n * self.tags.get(t, self.other) for t, n in block.tags.items())


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the consecutive scores with the largest sum, in one pass; the first and longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best and start == found[0] and found[1]:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """Text of the best run of blocks, without what stands beside the article within it.

    A block that the author marked as part of the article counts as if it had ``MARKED`` more words, so short
    lines of a marked article stay, and a long story elsewhere still wins over a marked teaser.
    """
    every = blocks(page)
    scores = np.array([0 if b.beside else weights.score(b) + (MARKED * weights.word if b.main and b.text else 0) for b in every], float)
    start, end = best_run(scores)
    return "\n".join(b.text for b in every[start:end] if b.text and not b.beside)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, linked words and tags inside and outside the marked article of each page."""
    total: Counter = Counter()
    for batch in batches:
        for page in batch.column("html"):
            for b in blocks(page.as_py()):
                inside = b.main and not b.beside
                total["word", inside] += b.words - b.linked
                total["link", inside] += b.linked
                for tag, n in b.tags.items():
                    total["<" + tag, inside] += n
    rows = [(k, inside, n) for (k, inside), n in total.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["token", "inside", "n"])


def learn_weights(pages: DataFrame, examples: int = 2000) -> Weights:
    """Weigh words and tags by how often they stand inside marked articles.

    Pages whose author marked the article (``<article>`` or ``<main>``) are the labelled ones; at most
    ``examples`` or so are used, chosen by their hash, and all their tags get a weight.  Running words score above 0 and tags below, each by the log
    of its odds; without labelled pages the default weights hold.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select(F.col("html").cast("string").alias("html"), F.xxhash64("html").alias("key"))
    chosen = marked.where(F.pmod("key", F.lit(max(1, pages.count() // examples))) == 0).select("html")
    counts = chosen.mapInArrow(_tally, "token string, inside boolean, n long").groupBy("token").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("b"))
    odds = {r["token"]: float(np.log((r["a"] + 1) / (r["b"] + 1))) for r in counts.collect()}
    if not odds:
        return Weights()
    return Weights(max(odds.get("word", 1.0), 0.1), min(odds.get("link", -1.0), -0.1), {k[1:]: min(v, 0.0) - 0.1 for k, v in odds.items() if k[0] == "<"})


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; empty for a page without, a null or an empty one."""
    learned = weights or learn_weights(pages)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", learned) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(work, "page_id long, url string, text string")
