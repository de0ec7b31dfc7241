"""Main text of web pages, without what a site repeats on many of its pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.url_rules import url_host
from larder.llm.work import written
from larder.operators.joins import lookup_side

# An element found beside this many different texts on one host belongs to the host's template.
TEMPLATE_PAGES = 10

# Elements that never hold main text.
LEFT_OUT = frozenset(
    "nav header footer aside form button select textarea script style noscript template iframe object svg canvas head "
    "menu dialog".split()
)
# Words of classes, ids and roles that mark parts beside the main text, and words that may stand with them in a name.
_BESIDE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|cookies?|"
    r"consent|notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|disqus\w*|complementary|"
    r"contentinfo|search)"
)
_WITH_IT = (
    r"(?:site|page|main|top|bottom|left|right|inner|outer|box|block|bar|area|list|links?|items?|section|wrapper|container|"
    r"widget|slot|unit|buttons?|form|posts?|articles?|stories|content|text|user|reader|entry|signup|thread|sticky|\d+)"
)
# The whole name must say so: "site-header" does, "has-sidebar", "no-comments" and "related-work" don't.
BESIDE = re.compile(rf"(?<!\S)(?:{_WITH_IT}[_-]+)*{_BESIDE}(?:[_-]+(?:{_BESIDE}|{_WITH_IT}))*(?!\S)", re.I)
# Elements that hold a page's main text, where it has them.
ROOTS = ("article", "main")
# Elements whose text is a block of its own; all others run on within a line.
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening element of the first kind ends an open element of the second.
ENDS = {tag: frozenset({"p"}) for tag in BLOCKS} | {
    "li": frozenset({"p", "li"}),
    "dt": frozenset({"p", "dt", "dd"}),
    "dd": frozenset({"p", "dt", "dd"}),
    "tr": frozenset({"p", "td", "th", "tr"}),
    "td": frozenset({"p", "td", "th"}),
    "th": frozenset({"p", "td", "th"}),
}

# Markup left open reaches to the end of the page, so that no part of a page is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element(NamedTuple):
    """An element's tag, its range in the page, its parent's number and whether its names set it beside the main text."""

    tag: str
    start: int
    end: int
    parent: int
    beside: bool


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str, bool]]]:
    """Elements of a page in order, and its runs of text as (element, text, whether a new block begins)."""
    elements: list[list] = [["", 0, len(page), -1, False]]
    texts, open_, at, fresh = [], [0], 0, True
    # How many elements of each tag are open, to look for one only where there is one.
    count: Counter[str] = Counter()

    def close(until: int, end: int) -> None:
        while len(open_) > until:
            element = elements[open_.pop()]
            element[2] = end
            count[element[0]] -= 1

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            texts.append((open_[-1], page[at : m.start()], fresh))
            fresh = False
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        fresh = fresh or tag in BLOCKS
        if m[2]:
            for depth in range(len(open_) - 1 if count[tag] else 0, 0, -1):
                if elements[open_[depth]][0] == tag:
                    close(depth, m.end())
                    break
            continue
        if tag == "br":
            texts.append((open_[-1], " ", fresh))
            fresh = False
        if tag in EMPTY:
            continue
        ends = ENDS.get(tag, ())
        for depth in range(len(open_) - 1, 0, -1):
            if not any(count[other] for other in ends):
                break
            if elements[open_[depth]][0] in ends:
                close(depth, m.start())
            elif elements[open_[depth]][0] in BLOCKS:
                break
        names = " ".join(x or y or z for x, y, z in _NAMES.findall(m[4])) if m[4] else ""
        elements.append([tag, m.start(), len(page), open_[-1], bool(names and BESIDE.search(names))])
        open_.append(len(elements) - 1)
        count[tag] += 1
    if at < len(page):
        texts.append((open_[-1], page[at:], fresh))
    return [Element(*e) for e in elements], texts


def subtree_hashes(page: str, elements: list[Element]) -> list[int]:
    """64-bit hash of every element with all it holds, as signed numbers.

    An element is hashed from its own markup and text and the hashes of the elements
    in it, so that a page costs the same however deep its elements lie.
    """
    inner: list[list[int]] = [[] for _ in elements]
    for i, e in enumerate(elements[1:], 1):
        inner[e.parent].append(i)
    hashes = [0] * len(elements)
    for i in range(len(elements) - 1, -1, -1):
        pieces, at = [], elements[i].start
        for k in inner[i]:
            pieces += [page[at : elements[k].start], f"\0{hashes[k]}\0"]
            at = elements[k].end
        pieces.append(page[at : elements[i].end])
        hashes[i] = xxhash.xxh3_64_intdigest("".join(pieces).encode()) - (1 << 63)
    return hashes


def _beside(elements: list[Element]) -> list[bool]:
    """Whether each element, or one that it lies in, is beside the main text by its tag or name.

    A form around an article is only a wrapper, and the header of an article that holds
    its title belongs to it.
    """
    holds: list[set[str]] = [set() for _ in elements]
    for i in range(len(elements) - 1, 0, -1):
        holds[elements[i].parent] |= holds[i] | ({elements[i].tag} & {*ROOTS, "h1"})
    article, out = [False], [False]
    for i, e in enumerate(elements[1:], 1):
        within = article[e.parent]
        article.append(within or e.tag == "article")
        wrapper = (e.tag == "form" and not holds[i].isdisjoint(ROOTS)) or (e.tag == "header" and within and "h1" in holds[i])
        named = e.beside and e.tag not in ("html", "body", "main") and (within or e.tag != "article")
        out.append(out[e.parent] or (not wrapper and (e.tag in LEFT_OUT or named)))
    return out


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks in order, one per line, white space within a block as one blank.

    If the page has ``article`` or ``main`` elements, only they count: the articles, unless
    most of the text in ``main`` lies outside them. Elements that are beside the main text by tag or name are left out, and so are those in
    ``template``, by subtree hash. A site may carry the same article on many pages,
    so the article itself, its text blocks, and a part holding more than half of its
    text stay.
    """
    return _kept_text(page, *read_page(page), template) if page else ""


def _kept_text(page: str, elements: list[Element], texts: list[tuple[int, str, bool]], template: frozenset[int] = frozenset()) -> str:
    out, within = _beside(elements), {tag: [False] for tag in ROOTS}
    for tag, inside in within.items():
        for e in elements[1:]:
            inside.append(inside[e.parent] or e.tag == tag)
    length = {tag: sum(len(text.strip()) for i, text, _ in texts if inside[i] and not out[i]) for tag, inside in within.items()}
    root = next((tag for tag in ROOTS if any(within[tag])), "")
    if any(within["main"]) and 2 * length["article"] < length["main"]:
        root = "main"
    inside = within[root] if root else [True] * len(elements)
    if template:
        hashes = subtree_hashes(page, elements)
        size = [0] * len(elements)
        for i, text, _ in texts:
            if inside[i] and not out[i]:
                size[i] += len(text)
        for i in range(len(elements) - 1, 0, -1):
            size[elements[i].parent] += size[i]
        for i, e in enumerate(elements[1:], 1):
            repeated = hashes[i] in template and 2 * size[i] <= size[0]
            protected = root and (e.tag == root or (inside[i] and (e.tag not in BLOCKS or e.tag[0] in "ph" or e.tag in ("li", "blockquote"))))
            out[i] = out[i] or out[e.parent] or (repeated and not protected)
    blocks: list[list[str]] = [[]]
    for i, text, fresh in texts:
        if fresh:
            blocks.append([])
        if inside[i] and not out[i]:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, contents = [], []
        for page in batch.column("html"):
            page = page.as_py() or ""
            elements, texts = read_page(page)
            contents.append(xxhash.xxh3_64_intdigest(_kept_text(page, elements, texts).encode()) - (1 << 63))
            found.append(sorted({h for e, h in zip(elements, subtree_hashes(page, elements), strict=True) if e.tag}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), pa.array(contents, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
            names=["page_id", "host", "content", "subtrees"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page.as_py(), frozenset(template.as_py() or ()))
            for page, template in zip(batch.column("html"), batch.column("template"), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``: the main text without the site's template.

    ``pages`` has ``page_id, url, html``; other columns are ignored. Every element is
    hashed with all it holds; hashes found on ``template_pages`` pages of a host or
    more are its template and are deleted from those pages. Pages with the same main
    text count as one, so that copies of a page do not make a template of it. A null
    or empty page has an empty text. Pages without a host share one template.
    """
    keyed = pages.select(F.col("page_id").cast("long"), url_host(F.col("url")).alias("host"), "html")
    found = written(keyed.mapInArrow(_subtrees, "page_id long, host string, content long, subtrees array<long>"), "page-subtrees")
    each = found.select("page_id", F.xxhash64("host").alias("host"), "content", F.explode("subtrees").alias("subtree"))
    common = each.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= template_pages)
    common = written(common.select("host", "subtree"), "page-template")
    per_page = each.join(lookup_side(common), ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))
    side = lookup_side(written(per_page, "page-template"))
    return (
        pages.select(F.col("page_id").cast("long"), "url", "html")
        .join(side, "page_id", "left")
        .mapInArrow(_texts, "page_id long, url string, text string")
    )
