"""Main text of web pages by site style trees.

The pages of one host are merged into one tree of element paths. A node's
content is important if it differs from page to page, and its presentation is
important if its children do; both are measured by entropy. Branches that a
site repeats on its pages are of low importance and are removed from each page,
together with those whose markup says what they are: menus, headers, footers,
sidebars, notices, adverts, forms and reader comments.

Pages are never gathered by host: only counts of node features are, and they
are summed before and after one shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A host's node is judged once this many pages have it.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.2
# A page of which less is left keeps all its text.
LEAST_SHARE = 0.1

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
INVISIBLE = set("script style noscript template".split())
RAW = INVISIBLE | set("iframe textarea title svg math object".split())
# These do not end a line of text.
WITHIN_LINE = INLINE | INVISIBLE | VOID - {"br", "hr"} | set("iframe svg math object".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 dt th caption legend summary".split())
NOISE_TAGS = set("head nav footer aside form button select dialog menu".split()) | RAW
NOISE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
NOISE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
                  "pagination popup promo promoted related replies respond share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget".split())
# Words that stand beside these in a name without changing what it means.
PLACE_NAMES = set("site page main global top bottom primary secondary box block bar area section list wrap wrapper "
                  "container inner outer item items link links module region slot text unit".split())
# An open element of the first kind ends where one of the second starts.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
             "p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    node: int
    noise: bool
    article: bool
    depth: int
    # The element itself, or the one around it if it is part of a line.
    block: Element | None = None
    parent: Element | None = None
    children: list[str] = field(default_factory=list)
    # The number of the page's text blocks when the element ended.
    end: int | None = None


@dataclass
class Block:
    """A run of text between block-level tags."""

    element: Element
    text: str
    noise: bool
    article: bool


def _key(*parts: object) -> int:
    digest = hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


@functools.lru_cache(maxsize=1 << 14)
def _child(node: int, style: str) -> int:
    return _key(node, style)


@functools.lru_cache(maxsize=1 << 14)
def _is_noise_name(name: str) -> bool:
    """True for a class or id all of whose parts name noise or its place, as in site-footer; not for has-sidebar."""
    parts = set(_NAME_PART.findall(name))
    return not parts.isdisjoint(NOISE_NAMES) and parts <= NOISE_NAMES | PLACE_NAMES


def _open(parent: Element, tag: str, attributes: str) -> Element:
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = f"{found.get('class', '')} {found.get('id', '')}".split() if found else []
    noise = (parent.noise or tag in NOISE_TAGS or found.get("role") in NOISE_ROLES or "hidden" in found
             or (tag not in ("html", "body") and any(map(_is_noise_name, names)))
             or (tag == "header" and not parent.article))
    article = parent.article or tag in ("article", "main") or found.get("role") in ("main", "article")
    style = ".".join([tag, *_NAME_PART.findall(" ".join(names))]) if names else tag
    parent.children.append(style)
    element = Element(tag, _child(parent.node, style), noise, article, parent.depth + 1, parent=parent)
    element.block = parent.block if tag in INLINE else element
    return element


def parse(page: str) -> tuple[list[Block], list[tuple[int, tuple[str, ...]]]]:
    """The text blocks of a page, in order, and the node and child tags of its block elements.

    A node is known by a hash of its path, so deep nesting costs no more than
    the same tags side by side.
    """
    root = Element("", 0, False, False, 0)
    root.block = root
    stack, blocks, styles, text, at = [root], [], [], [], 0
    opened: Counter[str] = Counter()

    def flush():
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            top = stack[-1]
            blocks.append(Block(top.block, joined, top.noise, top.article))
        text.clear()

    def close(depth):
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            element.end = len(blocks)
            if element.tag not in INLINE:
                styles.append((element.node, tuple(element.children)))

    while at < len(page):
        mark = _MARKUP.search(page, at)
        text.append(page[at : mark.start() if mark else len(page)])
        if not mark:
            break
        at = mark.end()
        closing, tag = mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        if tag not in WITHIN_LINE:
            flush()
        if closing:
            if opened[tag]:
                depth = next(e.depth for e in reversed(stack) if e.tag == tag)
                if stack[depth].noise != stack[depth - 1].noise:
                    flush()
                close(depth)
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)
            continue
        around = stack[-1].block
        if tag in CLOSED_BY.get(around.tag, ()):
            close(around.depth)
        element = _open(stack[-1], tag, mark[3])
        if element.noise != stack[-1].noise:
            flush()
        stack.append(element)
        opened[tag] += 1
    flush()
    close(1)
    root.end = len(blocks)
    return blocks, styles


def node_features(page: str) -> list[dict]:
    """The distinct features of each node of a page: its texts, and its children's tags.

    ``pages`` is 1 for the first feature of its kind and node, so that its sum
    counts the pages that have the node.
    """
    blocks, styles = parse(page)
    features, counted = {}, set()
    for kind, node, value in [
        *(("text", b.element.node, b.text) for b in blocks if not b.noise),
        *(("style", node, " ".join(children)) for node, children in styles),
    ]:
        key = (kind, node, _key(value))
        if key not in features:
            features[key] = int((kind, node) not in counted)
            counted.add((kind, node))
    return [{"kind": k, "node": n, "feature": f, "pages": p} for (k, n, f), p in features.items()]


def main_text(page: str, unimportant: set[int]) -> str:
    """The page's article without noise and without nodes of low importance.

    A heading is judged by the text that it stands above, since articles of one
    kind share their headings. If hardly any text is left, the host repeats whole
    articles, perhaps under new dates, and nothing is removed.
    """
    blocks = parse(page)[0]
    in_article = any(b.article and not b.noise for b in blocks)
    kept, whole, below = [], [], None
    for at in range(len(blocks) - 1, -1, -1):
        block = blocks[at]
        if block.noise or (in_article and not block.article):
            continue
        important = block.element.node not in unimportant
        if block.element.tag not in HEADINGS:
            below = (at, important)
        elif not important:
            section = block.element.parent
            important = below is not None and below[1] and below[0] < section.end
        whole.append(block.text)
        if important:
            kept.append(block.text)
    if sum(map(len, kept)) < LEAST_SHARE * sum(map(len, whole)):
        kept = whole
    return " ".join(reversed(kept))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Per host, the nodes whose texts and children both hardly vary between its pages.

    A text on ``c`` of a node's ``m`` pages has the entropy ``log c / log m``:
    1 if every page has it. The content's importance is 1 less the mean of
    that, and the presentation's is the entropy of the children's tags.
    """

    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(node_features)

    kind = "array<struct<kind: string, node: long, feature: long, pages: int>>"
    counted = (
        pages.where("host is not null").select("host", F.explode(F.pandas_udf(features, kind)("html")).alias("f"))
        .groupBy("host", "f.node", "f.kind", "f.feature")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("f.pages").alias("pages"))
    )
    c, m = F.col("c"), F.col("m")
    nodes = counted.groupBy("host", "node", "kind").agg(
        F.sum("pages").alias("m"), F.avg(F.ln("c")).alias("mean_log"), F.sum(c * F.ln(c)).alias("weighted_log"),
    ).where(m >= MIN_PAGES).withColumn(
        "importance",
        F.when(F.col("kind") == "text", 1 - F.col("mean_log") / F.ln(m)).otherwise(1 - F.col("weighted_log") / (m * F.ln(m))),
    )
    return (
        nodes.groupBy("host", "node").agg(F.max("importance").alias("importance"), F.count_if(F.col("kind") == "text").alias("texts"))
        .where((F.col("texts") > 0) & (F.col("importance") < MIN_IMPORTANCE))
        .groupBy("host").agg(F.collect_list("node").alias("unimportant"))
    )


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by one space in page order. A null page has an empty
    text. Pages without a host in their url are judged by their own markup
    alone. Every row gives one row, repeated or not; other columns are ignored.
    """
    sites = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)).alias("host"),
    ).withColumn("host", F.when(F.col("host") != "", F.col("host")))

    def text(htmls: pd.Series, unimportant: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set(() if nodes is None else nodes)) for page, nodes in zip(htmls, unimportant, strict=True)])

    # A host can hold a third of all pages: its nodes go to the pages' ids, and only then to their html.
    marked = sites.select("host", "page_id").join(unimportant_nodes(sites), "host").select(
        "page_id", "unimportant").dropDuplicates(["page_id"])
    return sites.join(marked, "page_id", "left").select(
        "page_id", "url", F.pandas_udf(text, "string")("html", "unimportant").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
