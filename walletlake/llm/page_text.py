"""Main text of web pages: what is left after a site's templates are removed.

Every block element of a page gets a hash of its whole subtree.  Spark counts
on how many different pages of each host a subtree stands; those that recur on a
large share of them are the site's template (menus, notices, footers) and are
deleted from every page of that host.  Elements whose tag, role or class says that
they are no article text go too, but a class or id never costs a page its only
article.  Where a page marks its article, the rest of the page is left out and
repeated passages inside the article stay.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, texts
from walletlake.session import new_run_folder

MIN_PAGES = 5  # different pages of one host on which a template's subtree stands at least
MIN_SHARE = 0.3  # of the host's different pages, likewise

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+)>"""
    r"|<[!?/][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul").split())
# Elements that close an open one of the same kind, up to the element that holds them.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}
NO_ARTICLE_TAGS = frozenset("head nav footer aside form dialog menu button select search object svg".split())
NO_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
# Whole classes and ids, with hyphens for underscores.
NO_ARTICLE_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related respond share sidebar social sponsor sponsored subscribe toolbar "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread footer-menu main-menu main-nav "
    "main-navigation nav-menu newsletter-form newsletter-signup page-footer related-articles related-posts "
    "share-buttons share-links sidebar-left sidebar-right site-footer site-navigation social-links social-share "
    "sponsored-content").split())


def outside_article(tag: str, attributes: str, in_article: bool) -> str:
    """What of an element's own markup says that it holds no article text: its kind, its name or nothing."""
    if tag in NO_ARTICLE_TAGS or tag == "header" and not in_article:
        return "kind"
    found = ""
    for name, *values in ATTRIBUTE.findall(attributes):
        names = "".join(values).lower().replace("_", "-").split()
        if name.lower() == "role":
            if not NO_ARTICLE_ROLES.isdisjoint(names):
                return "kind"
        elif tag not in ("html", "body") and not NO_ARTICLE_NAMES.isdisjoint(names):
            found = "name"
    return found


CONTAINERS = ("article", "main", "")  # what marks a text as the page's article, best first
# An article that is called like something else, or lies in an element that is, counts as the text around it.
DOUBTFUL = {"doubtful in main": "main", "doubtful": ""}


class Element:
    __slots__ = ("tag", "dropped", "first_block", "words_before", "content")

    def __init__(self, tag: str, dropped: str, first_block: int, words_before: list[str]):
        self.tag, self.dropped, self.first_block, self.words_before = tag, dropped, first_block, words_before
        self.content = [tag]


def subtree_hash(element: Element) -> int:
    return xxhash.xxh64_intdigest("\0".join(element.content)) >> 1


class Page:
    """One pass over a page's markup.  ``subtrees`` holds the hash of every block element
    outside the article, ``whole`` that of the page, which its copies share, and ``blocks``
    the text blocks that survive the removal of ``templates``."""

    def __init__(self, html: str, templates: frozenset[int] = frozenset()):
        self.templates = templates
        self.subtrees: set[int] = set()
        self.blocks: list[tuple[str, str]] = []  # text and what marks it, of CONTAINERS or DOUBTFUL
        self.stack = [Element("", "", 0, [])]
        self.inside = {"article": 0, "main": 0}
        self.open_tags: dict[str, int] = {}
        self.words: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self.words.append(html[at:token.start()])
            at = token.end()
            if tag := token["tag"]:
                self.element(tag.lower(), bool(token["end"]), token["attributes"])
        self.words.append(html[at:])
        while len(self.stack) > 1:
            self.close()
        self.flush()
        self.whole = subtree_hash(self.stack[0])

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.words)).split())
        self.words = []
        if text:
            self.stack[-1].content.append(text)
            self.blocks.append((text, next((name for name, depth in self.inside.items() if depth), "")))

    def close(self) -> None:
        element = self.stack[-1]
        if element.tag in BLOCKS:
            self.flush()
        self.stack.pop()
        self.open_tags[element.tag] -= 1
        subtree = subtree_hash(element)
        self.stack[-1].content.append(str(subtree))
        if element.tag in self.inside:
            self.inside[element.tag] -= 1
        template = False
        if element.tag in BLOCKS and not self.inside["article"] and element.tag not in ("html", "body", "article", "main"):
            self.subtrees.add(subtree)
            template = subtree in self.templates
        if element.dropped:
            self.words = element.words_before
        if element.dropped or template:
            held = self.blocks[element.first_block:]
            del self.blocks[element.first_block:]
            if element.dropped == "name" and not template and not self.inside["article"]:
                mark = "doubtful in main" if self.inside["main"] else "doubtful"
                self.blocks += [(text, mark) for text, inside in held if text and (
                    inside in ("article", *DOUBTFUL) or inside == "main" and not self.inside["main"])]
        elif element.tag in self.inside:
            self.blocks.append(("", element.tag))  # an article without text is one, too

    def close_to(self, tag: str, holders: tuple[str, ...] = ()) -> None:
        """End the innermost open ``tag`` unless one of ``holders`` is open inside it."""
        if self.open_tags.get(tag):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag == tag:
                    while len(self.stack) > depth:
                        self.close()
                    return
                if self.stack[depth].tag in holders:
                    return

    def element(self, tag: str, end: bool, attributes: str) -> None:
        if tag in BLOCKS or tag == "br":
            if tag == "br":
                self.words.append("\n")
                return
            self.flush()
        if end:
            self.close_to(tag)
            return
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            return
        if tag in SIBLINGS:
            self.close_to(tag, SIBLINGS[tag])
        elif tag in BLOCKS:
            self.close_to("p", ("td", "th", "li", "button", "object"))
        dropped = outside_article(tag, attributes, self.inside["article"] > 0)
        self.stack.append(Element(tag, dropped, len(self.blocks), self.words))
        if dropped:
            self.words = []  # the sentence around an inline element goes on behind it
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        if tag in self.inside:
            self.inside[tag] += 1

    def text(self) -> str:
        blocks = [(text, DOUBTFUL.get(inside, inside)) for text, inside in self.blocks]
        container = min((inside for _, inside in blocks), key=CONTAINERS.index, default="")
        return "\n\n".join(text for text, inside in blocks if text and inside == container)


def article_text(html: str) -> str:
    """Main text of a single page, as far as its own markup tells."""
    return Page(html).text()


def host_of(url: str):
    """Host of an address without its port, in lower case; empty if the address has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_page_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; blocks of text are parted by an empty line.

    A template stands on at least ``min_pages`` pages and ``min_share`` of all pages
    of its host; copies of a page count as one.  NULL and empty pages have an empty
    text.  Pages without a host share one template count.  A page without a ``page_id`` only loses what its own markup
    marks as no article text.  Repeated rows stay; other columns are ignored.
    """
    def subtrees():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [(page.whole, sorted(page.subtrees)) for page in map(Page, texts(batch, "html"))]
            return pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), pa.array([whole for whole, _ in found], pa.int64()),
                 pa.array([own for _, own in found], pa.list_(pa.int64()))], ["page_id", "host", "whole", "subtrees"])
        return step

    def main_text():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [Page(html, frozenset(templates or ())).text()
                     for html, templates in zip(texts(batch, "html"), batch.column("templates").to_pylist())]
            return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                              ["page_id", "url", "text"])
        return step

    spark = pages.sparkSession
    folder = new_run_folder(spark, "page-subtrees")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    pages.select("page_id", host_of("url").alias("host"), "html").mapInArrow(
        per_task(subtrees), "page_id long, host string, whole long, subtrees array<long>").write.parquet(f"{folder}/all")
    # A number for the host keeps the rows of these counts small.
    read = spark.read.parquet(f"{folder}/all").withColumn("host", F.xxhash64("host"))
    different = read.groupBy("host", "whole").agg(F.first("subtrees").alias("subtrees"))
    read.select("host", "whole").distinct().groupBy("host").agg(F.count("*").alias("host_pages")).where(
        F.col("host_pages") >= min_pages).write.parquet(f"{folder}/hosts")
    hosts = spark.read.schema("host long, host_pages long").parquet(f"{folder}/hosts")
    recurring = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= min_pages).join(hosts, "host").where(
        F.col("pages") >= min_share * F.col("host_pages")).select("host", "subtree")
    places = read.select("page_id", "host", F.explode("subtrees").alias("subtree"))
    # Written first, so that Spark knows its size and can leave the pages where they are if it is small.
    places.join(recurring, ["host", "subtree"]).where("page_id IS NOT NULL").groupBy("page_id").agg(
        F.collect_set("subtree").alias("templates")).write.parquet(f"{folder}/templates")
    templates = spark.read.schema("page_id long, templates array<long>").parquet(f"{folder}/templates")
    return pages.join(templates, "page_id", "left").mapInArrow(per_task(main_text), "page_id long, url string, text string")
