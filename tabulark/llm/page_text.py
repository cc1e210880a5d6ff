"""Extract the main text of web pages, without the templates of their sites.

Each page is reduced to the text blocks of its article. Elements that never
hold article text go by their name or by what their class says they are.
What is left of a site's template is found by counting: every container
element is hashed with all it holds, and subtrees that a host shows on several
pages are deleted there if the rest of these pages differs. Copies of one page
repeat its article too, but with the same rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.session import new_work_dir

TEMPLATE_PAGES = 5   # a template subtree shows among at least so many different rests of pages

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"'<]|"[^"<]*"|'[^'<]*')*+>|[^>]*>)"""
    r"""|[^<]+|<""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "template"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "param", "source", "track", "wbr"))
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font",
                    "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
                    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"))
CONTAINERS = frozenset(("div", "section", "ul", "ol", "dl", "table", "figure", "details", "center"))
NEVER_TEXT = frozenset(("head", "nav", "footer", "aside", "form", "button", "select", "svg", "canvas",
                        "object", "audio", "video", "dialog", "menu"))
#: Classes, ids and roles that name something other than article text, alone or
#: together with words of ``PLACES`` (site-footer, related-posts). The article
#: may still lie in an element with a name of the first list.
OFTEN_ASIDE = frozenset((
    "nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "banner",
    "promo", "notice", "social"))
COMMENTS = frozenset(("comment", "comments", "disqus", "respond", "replies"))
ALWAYS_ASIDE = COMMENTS | frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "cookie", "cookies", "consent",
    "popup", "modal", "newsletter", "subscribe", "signup", "login", "share", "sharing", "related"))
PLACES = frozenset((
    "", "site", "page", "main", "top", "bottom", "left", "right", "primary", "secondary", "global", "post",
    "posts", "article", "articles", "list", "links", "icons", "buttons", "bar", "box", "block", "area",
    "section", "container", "wrapper", "widget", "form", "thread"))


@dataclass
class Page:
    """Text blocks of a page, which of them an article holds, and the places
    (first block, end) of its container subtrees by hash."""
    blocks: list[str] = field(default_factory=list)
    in_article: list[bool] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)


def _is_aside(tag: str, in_article: bool) -> bool:
    return tag in NEVER_TEXT or tag == "header" and not in_article


def _named_aside(tag: str, rest: str) -> str:
    """'always' or 'often' for an element whose name says that it holds no
    article text, else ''. An article is only ever a reader's comment."""
    if tag in ("html", "body", "main"):
        return ""
    always, often = (COMMENTS, frozenset()) if tag == "article" else (ALWAYS_ASIDE, OFTEN_ASIDE)
    kind = ""
    for name in " ".join("".join(m) for m in _NAMES.findall(rest)).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if words <= ALWAYS_ASIDE | OFTEN_ASIDE | PLACES:
            if not always.isdisjoint(words):
                return "always"
            kind = kind or ("often" if not often.isdisjoint(words) else "")
    return kind


def read_page(source: str, shown: frozenset[int] = frozenset()) -> Page:
    """Split a page into blocks; malformed markup never fails. After the last
    ``>`` no tag can end, so all but comments is text there.

    An element whose name hides it often but not always is shown after all if it
    holds every article of the page or most of its text: the page is then read
    again with the places of such elements in ``shown``."""
    page, text, at, last = Page(), [], 0, source.rfind(">")
    opened: list[tuple[str, int, bool]] = []   # tag, first block, whether it hides its text
    named: dict[int, tuple[int, int, int]] = {}   # by depth: place, text and articles before it
    closed: list[tuple[int, int, int]] = []       # place, text and articles in it
    length = found_articles = 0                   # of all that no tag hides
    still_open: Counter[str] = Counter()
    hidden = articles = 0

    def end_block() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            page.blocks.append(block)
            page.in_article.append(articles > 0)

    def close(to: int) -> None:
        nonlocal hidden, articles
        while len(opened) > to:
            tag, first, hides = opened.pop()
            still_open[tag] -= 1
            if tag not in INLINE:
                end_block()
            if tag in CONTAINERS and len(page.blocks) > first:
                page.subtrees.append((_hash("\n".join((tag, *page.blocks[first:]))), first, len(page.blocks)))
            hidden -= hides
            if len(opened) in named:
                place, text_before, articles_before = named.pop(len(opened))
                closed.append((place, length - text_before, found_articles - articles_before))
            articles -= tag in ("article", "main")

    while at <= last:
        found = _TOKEN.match(source, at)
        at = found.end()
        tag = found["tag"]
        if tag is None:
            if found[0] == "<" or found[0][0] != "<":
                if hidden == len(named):
                    length += len(found[0].strip())
                if not hidden:
                    text.append(html.unescape(found[0]))
            continue
        tag = tag.lower()
        if found["end"]:
            for depth in range(len(opened) - 1, -1, -1) if still_open[tag] else ():
                if opened[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b", re.IGNORECASE).search(source, at)
            at = (source.find(">", stop.end()) + 1 if stop else 0) or len(source)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
        else:
            end_block()
            same = ("p", "li", "dt", "dd", "tr", "td", "th", "option")
            closable = still_open["p"] or tag in same and still_open[tag]
            for depth in range(len(opened) - 1, -1, -1) if closable else ():
                if opened[depth][0] == "p" or opened[depth][0] == tag and tag in same:
                    close(depth)
                    break
                if opened[depth][0] in CONTAINERS or opened[depth][0] in ("article", "main", "body"):
                    break
        if tag not in VOID:
            hides = _is_aside(tag, articles > 0)
            aside = "" if hides else _named_aside(tag, found["rest"])
            if aside == "always":
                hides = True
            elif aside and found.start() not in shown:
                hides, named[len(opened)] = True, (found.start(), length, found_articles)
            found_articles += tag in ("article", "main") and aside != "always" and hidden == len(named)
            opened.append((tag, len(page.blocks), hides))
            still_open[tag] += 1
            hidden += hides
            articles += tag in ("article", "main")
    rest = source[at:].partition("<!--")[0]
    if hidden == len(named):
        length += len(rest.strip())
    if not hidden:
        text.append(html.unescape(rest))
    close(0)
    end_block()
    again = frozenset(place for place, inside, within in closed
                      if 2 * inside > length or 0 < within == found_articles)
    return read_page(source, again) if again and not shown else page


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def rests(page: Page) -> dict[int, int]:
    """Per container subtree of the page, a hash of the text outside of it: that
    of the article, or of the whole page if it has none."""
    sums, whole = [0], True not in page.in_article
    for block, in_article in zip(page.blocks, page.in_article):
        sums.append(sums[-1] + (_hash(block) if in_article or whole else 0))
    return {subtree: (sums[-1] - sums[end] + sums[first]) % 2 ** 63 for subtree, first, end in page.subtrees}


def main_text(page: Page, templates: set[int]) -> str:
    """Blocks of the article, or of the whole page if it has none, without the
    template subtrees."""
    kept = [a or True not in page.in_article for a in page.in_article]
    for subtree, first, end in page.subtrees:
        if subtree in templates:
            kept[first:end] = [False] * (end - first)
    return "\n".join(b for b, k in zip(page.blocks, kept) if k)


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page.

    Columns: page_id, url, text (blocks joined by line ends, white space in
    them collapsed, character references decoded), n_chars. Null and empty
    pages have the empty text. Pages without a host in their url share one.
    Other columns are ignored.

    Subtrees are written to the shared folder, so that each page is split into
    blocks only twice: to count its subtrees and to take its text. So is the list
    of templates per page, whose size is then known when it joins the pages.
    """
    spark = pages.sparkSession
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#:]+)", 1)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(host).alias("host"))
    rows = rows.withColumn("page_key", F.xxhash64("page_id", "url", "html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [list(rests(read_page(t)).items()) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([[s for s, _ in h] for h in held], pa.list_(pa.int64())),
                 pa.array([[r for _, r in h] for h in held], pa.list_(pa.int64()))],
                ["page_key", "host", "subtrees", "rests"])

    path = new_work_dir(spark, "page-templates")
    held = (rows.select("page_key", "host", "html")
             .mapInArrow(subtrees, "page_key long, host string, subtrees array<long>, rests array<long>")
             .select("page_key", "host", F.explode(F.arrays_zip("subtrees", "rests")).alias("held"))
             .select("page_key", "host", F.col("held.subtrees").alias("subtree"), F.col("held.rests").alias("rest")))
    held.write.parquet(f"{path}/subtrees")
    shown = spark.read.schema(held.schema).parquet(f"{path}/subtrees")
    templates = (shown.select("host", "subtree", "rest").distinct()
                 .groupBy("host", "subtree").agg(F.count("*").alias("shown"))
                 .where(F.col("shown") >= template_pages).select("host", "subtree"))
    (shown.join(templates, ["host", "subtree"]).groupBy("page_key")
     .agg(F.collect_set("subtree").alias("templates")).write.parquet(f"{path}/templates"))
    marked = rows.join(spark.read.parquet(f"{path}/templates"), "page_key", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_page(source), set(known or ())) for source, known in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return marked.select("page_id", "url", "html", "templates").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, "
                 "text string, n_chars long")
