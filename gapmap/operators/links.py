"""Lodging data-file links from the portal's link pages, and the download targets still missing.

Pages are parsed where they lie, one Arrow batch of pages at a time
(``mapInPandas`` with the standard library's HTML parser); everything after
parsing is DataFrame work.  For each ``h3`` heading whose text names a US or
Canadian city, the links are the ``a href`` values inside the first ``table``
that follows the heading among its siblings, even past later headings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapmap.functions.values import name_words, url_basename

COUNTRIES = ("United States", "Canada")
SUFFIXES = (".csv", ".csv.gz")
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LINK_SCHEMA = "page_id bigint, heading int, city string, link int, url string"


class _Node:
    __slots__ = ("tag", "attrs", "children", "text")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children, self.text = tag, attrs, [], []


class _TreeBuilder(HTMLParser):
    """A small element tree: enough structure for heading, sibling and descendant lookups."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _inside(node: _Node) -> Iterator[_Node | str]:
    """Everything below ``node`` in document order, without recursion: unclosed tags nest thousands deep."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        yield child
        if isinstance(child, _Node):
            waiting.extend(reversed(child.children))


def page_links(html: str) -> list[tuple[int, str, int, str]]:
    """``(heading, city, link, href)`` for every kept heading of one page, in document order."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    tables: dict[int, _Node | None] = {}  # by heading: the first table among its later siblings
    for parent in [builder.root, *(n for n in _inside(builder.root) if isinstance(n, _Node))]:
        following = None
        for node in reversed(parent.children):
            if isinstance(node, _Node):
                if node.tag == "h3":
                    tables[id(node)] = following
                following = node if node.tag == "table" else following
    out = []
    headings = (n for n in _inside(builder.root) if isinstance(n, _Node) and n.tag == "h3")
    for heading, node in enumerate(headings):
        city, table = "".join(x for x in _inside(node) if isinstance(x, str)).strip(), tables[id(node)]
        if table is not None and any(country in city for country in COUNTRIES):
            anchors = (n for n in _inside(table) if isinstance(n, _Node) and n.tag == "a")
            hrefs = [a.attrs["href"] for a in anchors if a.attrs.get("href") is not None]
            out.extend((heading, city, i, h) for i, h in enumerate(hrefs))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = [
            (pid, heading, city, link, href)
            for pid, html in zip(pages["page_id"], pages["html"])
            for heading, city, link, href in page_links(html)
        ]
        yield pd.DataFrame(rows, columns=["page_id", "heading", "city", "link", "url"])


def dataset_links(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Kept links ``(page_id, heading, link, city, position, url)``; cities without a kept link drop.

    ``position`` numbers a city's kept links from 0, by page, then document order.
    """
    links = pages.select("page_id", "html").mapInPandas(_parse_batches, LINK_SCHEMA)
    kept = links.where(_any_suffix(F.col("url"), suffixes))
    order = Window.partitionBy("city").orderBy("page_id", "heading", "link")
    return kept.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def _any_suffix(url, suffixes: Sequence[str]):
    """Case-sensitive suffix test: a query string or another case fails."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.coalesce(url.endswith(s), F.lit(False))
    return cond


def download_targets(links: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per target ``<city folder>/<file name>`` not yet present; the first link wins a clash."""
    targeted = links.withColumn("target", F.concat(name_words(F.col("city")), F.lit("/"), url_basename(F.col("url"))))
    first = targeted.groupBy("target").agg(
        F.min_by(F.struct("city", "position", "url"), F.struct("page_id", "heading", "link")).alias("w")
    ).select(F.col("w.city").alias("city"), F.col("w.position").alias("position"), F.col("w.url").alias("url"), "target")
    if existing is not None:
        first = first.join(existing.select("target"), "target", "left_anti")
    return first.select("city", "position", "url", "target")


def existing_targets(spark: SparkSession, targets: Sequence[str] = ()) -> DataFrame:
    """Targets already present, as a one-column table."""
    return spark.createDataFrame([(t,) for t in targets], "target string")
