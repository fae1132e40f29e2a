"""Main text of web pages by way of a site style tree.

The pages of one host are merged into a tree whose nodes are element paths (tags
with their classes).  A node whose content hardly varies over the pages that
have it, measured by entropy, belongs to the template: it has low importance, and
its branch is cut from each page.  What markup says outright needs no
statistics: menus, forms, adverts and the like go by their element, role or
class, and if there is an ``article`` or ``main`` element, only its content counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm import tokens
from trailscope.llm.storage import stored

#: Nodes below this importance (0: the same content on every page, 1: never the same) are cut.
IMPORTANCE = 0.3
#: Pages of a host that must have a node before it is judged.
PAGES = 5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=\s|/|\Z)""", re.I)

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never part of the main text.
APART = set("nav footer aside form script style noscript template iframe button select option textarea title head "
            "dialog menu object embed svg canvas audio video".split())
ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
#: Classes and ids that name parts around the main text.
PARTS = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|footer|masthead|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|comments?|disqus|replies|respond|login|signup|search|widget|toolbar|"
    r"pagination|pager|copyright)(?:$|\s)", re.I)
HEADING = re.compile(r"h[1-6]")
#: Elements that a start tag of the key ends if they are open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class Block(NamedTuple):
    """Text of one block: its path, and whether markup puts it in (True) or beside (False) the main text."""

    path: str
    text: str
    main: bool | None
    heading: bool


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order; white space is made single."""
    out: list[Block] = []
    open_: list[tuple[str, str, bool | None, bool]] = []  # tag, path, main, whether only the name of a wrapper puts it apart
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            block = next((e for e in reversed(open_) if e[0] not in INLINE), ("", "", None, False))
            out.append(Block(block[1], text, open_[-1][2] if open_ else None, bool(HEADING.fullmatch(block[0]))))

    at, length = 0, len(page)
    while at < length:
        tag = _TAG.search(page, at)
        parts.append(html.unescape(page[at:tag.start() if tag else length]))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in VOID:
            if name not in INLINE:
                close_block()
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None and not (name in INLINE and any(e[0] not in INLINE for e in open_[depth:])):
                if name not in INLINE or open_[-1][2] is False:
                    close_block()
                del open_[depth:]
            continue
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(tag[3])} if tag[3] else {}
        label = f"{named.get('class', '')} {named.get('id', '')}".strip()
        inside = open_[-1][2] if open_ else None
        names = named.get("class", "") if HEADING.fullmatch(name) else label  # a heading's id is made of its text
        markup = (name in APART or name == "header" and inside is None or named.get("role", "").lower() in ROLES or "hidden" in named
                  or "display:none" in named.get("style", "").replace(" ", "").lower())
        apart = markup or bool(names and name not in ("html", "body", "article", "main") and PARTS.search(names))
        if name not in INLINE or apart:
            close_block()
        if name not in INLINE:
            # A block ends an open paragraph, and an item the item before it.
            ended = ENDS.get(name, set()) | {"p"}
            while open_ and (open_[-1][0] in ended or open_[-1][0] in INLINE and any(e[0] in ended for e in open_[-3:])):
                open_.pop()
        inside, wrapped = open_[-1][2:] if open_ else (None, False)
        if wrapped and not apart and name in ("article", "main"):
            main = name == "main" or None  # an article there may be a teaser: it counts if the page has no other main text
        else:
            main = False if apart or inside is False else True if name in ("article", "main") else inside
        wrapped = main is False and not markup and (wrapped or inside is None)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = end.start() if end else length
        style = re.sub(r"\d+", "", label)
        open_.append((name, f"{open_[-1][1] if open_ else ''}/{name}.{style}" if len(open_) < 64 else open_[-1][1], main, wrapped))
    close_block()
    return out


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def main_text(page: str | None, low: Iterable[int] = ()) -> str:
    """The main text of a page; ``low`` holds the keys of nodes of low importance on its site."""
    blocks, low = page_blocks(page or ""), set(low or ())
    main = [b for b in blocks if b.main]
    # Articles of a site may have the same headings, such as "Method": inside an article they are text.
    kept = [b for b in main or blocks if b.main is not False and (b.heading and b.main or _key(b.path) not in low)]
    # An article that all pages of a site have is still the text of each.
    return "\n".join(b.text for b in kept or main)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) of every node with text in the merged pages of each host.

    Importance is the entropy of a node's content over the pages that have it,
    as a share of the most it could be.  Copies of a page count once.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "html", 1 << 22):
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                content: dict[str, list[str]] = {}
                for block in page_blocks(page or ""):
                    if block.main is not False:
                        content.setdefault(block.path, []).append(block.text)
                rows += [(host, _key(path), _key("\n".join(texts)), _key(page)) for path, texts in content.items()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 3)],
                                             ["host", "node", "content", "page"])

    seen = pages.select("host", "html").mapInArrow(run, "host string, node long, content long, page long").distinct()
    same = seen.groupBy("host", "node", "content").agg(F.count("*").alias("n"))
    nodes = same.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("known"))
    # Entropy of shares n/N is log N - sum(n log n)/N.
    importance = F.when(F.col("pages") > 1, 1 - F.col("known") / F.col("pages") / F.log2("pages")).otherwise(1.0)
    return nodes.select("host", "node", "pages", importance.alias("importance"))


def extract_text(pages: DataFrame, importance: float = IMPORTANCE, least_pages: int = PAGES) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  The text is
    that of the page's ``article`` or ``main`` elements if it has any with text, else all
    that is not beside the main text by its markup; of either, nodes of low importance in
    its site's style tree are left out, but for headings inside an article.  Blocks are joined by line breaks.  A page without
    html has the empty text.  Pages without a url share one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # Written, so that the join knows its size: a small table is broadcast, and else a hot host is split.
    low = stored(style_tree(pages).where((F.col("importance") < importance) & (F.col("pages") >= least_pages))
                 .groupBy("host").agg(F.collect_list("node").alias("low")), "site-templates")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "html", 1 << 22):
            text = [main_text(*row) for row in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.join(low, "host", "left").select("page_id", "url", "html", "low").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
