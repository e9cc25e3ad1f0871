"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host share a template. A wrapper describes it as a union-free
regular expression over elements: a sequence of elements, each of which may be
optional or repeated, with slots for text. It starts as the first sample page;
every further page is aligned with it, and mismatches make elements optional or
repeated and fixed texts slots. Roles are then given to the wrapper's elements
once: the article, or page furniture such as menus and adverts. Furniture is what
its name says so of, and what has the same text on all sample pages that have it:
at least three and half of them, as fewer may be versions of one article. Every
page is aligned with its host's wrapper, and the text in article elements is its
result. Elements that the sample did not have get their role from their own names.

Defined results: null html gives an empty text; pages without a host share one
wrapper; unclosed elements end with their parent; repeated rows are kept.
Elements nested over ``DEEPEST`` levels count as text of the one at that depth.
"""

from __future__ import annotations

import functools
import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.rows import unpack_row, with_row

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that structure a page; all others are markup inside a text.
STRUCTURE = frozenset("head body div section article main nav header footer aside form menu dialog ul ol li table td".split())
#: Markup that does not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
FURNITURE_ELEMENTS = frozenset("head nav header footer aside form menu dialog".split())
#: Elements that hold the article; neither their class nor a fixed text makes them furniture.
HOLDERS = frozenset("page body main article".split())
#: Names in the class, id or role of an element that mark it as page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer header login menu modal "
    "nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
COMMENT_WORDS = frozenset("comment comments discussion disqus replies".split())
#: What may stand around such a name, as in share-bar, top-links or user-comments. Other words may deny it, as in has-comments.
FURNITURE_NAME = re.compile(
    rf"(?:(?:(?:global|left|main|page|right|site|top)[-_])?(?:{'|'.join(sorted(FURNITURE_WORDS))})|(?:footer|quick|top)[-_]links"
    rf"|(?:(?:article|post|reader|user)[-_])?(?:{'|'.join(sorted(COMMENT_WORDS))}))"
    r"(?:[-_](?:area|bar|box|container|links|list|menu|section|slot|widget|wrapper|[0-9x]+))*"
)
#: Elements that lie deeper are not told apart from the one at this depth.
DEEPEST = 300
ARTICLE, FURNITURE, OTHER = "article", "furniture", "other"


@dataclass
class Element:
    """An element of a page: ``items`` are texts and elements in order, None where a block ends."""

    name: str
    items: list[str | None | Element] = field(default_factory=list)
    digest: str = ""  # of all text inside; empty if there is none

    def children(self) -> list[Element]:
        return [item for item in self.items if isinstance(item, Element)]


def parse(page: str) -> Element:
    """The structure elements of a page. The name of an element has its class, role and, if it tells the kind, id."""
    root = Element("page")
    open_elements, elements, at = [root], [root], 0
    deeper: list[str] = []
    for tag in TAG.finditer(page):
        if tag.start() > at:
            open_elements[-1].items.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            continue
        open_elements[-1].items.append(None)
        if name not in STRUCTURE:
            continue
        if deeper and tag[2]:
            if name in deeper[-DEEPEST:]:
                while deeper.pop() != name:
                    pass
            continue
        if len(open_elements) > DEEPEST and not tag[2]:
            deeper.append(name)
            continue
        opened = [element.name.split(" ")[0] for element in open_elements]
        if tag[2]:
            if name in opened:
                del open_elements[len(opened) - 1 - opened[::-1].index(name) :]
            continue
        if name == "body" or name in ("li", "td") and opened[-1] == name:
            del open_elements[1 if name == "body" else -1 :]
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in NAMED.findall(tag[4])]
        words = [value for kind, value in named if kind != "id" or FURNITURE_NAME.fullmatch(value)]
        element = Element(" ".join([name, *words]))
        open_elements[-1].items.append(element)
        open_elements.append(element)
        elements.append(element)
    open_elements[-1].items.append(page[at:])
    for element in reversed(elements):  # inner ones first
        texts = [item.digest if isinstance(item, Element) else " ".join(item.split()) for item in element.items if item]
        if any(texts):
            element.digest = hashlib.blake2b("\0".join(filter(None, texts)).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()
    return root


@dataclass
class Part:
    """A wrapper's element: its name, whether it is optional or repeated, its fixed text (None: a slot), its parts."""

    name: str
    optional: bool
    repeated: bool
    text: str | None
    parts: list[Part]
    role: str = OTHER
    same: list[str] | frozenset[str] | None = None  # digests of the element, or of all its repeats, if every page has the same
    pages: int = 1


def as_wrapper(element: Element) -> Part:
    """The wrapper that fits one page: neighbours of the same name are one repeated part."""
    parts: list[Part] = []
    for child in map(as_wrapper, element.children()):
        if parts and parts[-1].name == child.name:
            run = parts[-1].same
            run += child.same
            parts[-1] = align(parts[-1], child)
            parts[-1].repeated, parts[-1].same, parts[-1].pages = True, run, 1
        else:
            parts.append(child)
    text = " ".join(" ".join(item for item in element.items if isinstance(item, str)).split())
    return Part(element.name, False, False, text, parts, same=[element.digest])


def matches(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of a longest common subsequence."""
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if left[i] == right[j] else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    found = []
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def align(wrapper: Part, page: Part) -> Part:
    """The smallest wrapper that fits both: what one side lacks is optional, texts that differ are a slot."""
    parts: list[Part] = []
    i = j = 0
    pairs = matches([part.name for part in wrapper.parts], [part.name for part in page.parts])
    for a, b in [*pairs, (len(wrapper.parts), len(page.parts))]:
        for part in (*wrapper.parts[i:a], *page.parts[j:b]):
            part.optional = True
            parts.append(part)
        if a < len(wrapper.parts) and b < len(page.parts):
            parts.append(align(wrapper.parts[a], page.parts[b]))
        i, j = a + 1, b + 1
    text = wrapper.text if wrapper.text == page.text else None
    same = wrapper.same if wrapper.same == page.same else None
    return Part(
        wrapper.name, wrapper.optional or page.optional, wrapper.repeated or page.repeated, text, parts,
        same=same, pages=wrapper.pages + page.pages,
    )


def own_role(name: str) -> str | None:
    """The role that an element's name gives it; None if it has that of its parent."""
    tag, _, words = name.partition(" ")
    if tag in FURNITURE_ELEMENTS or tag not in HOLDERS and any(map(FURNITURE_NAME.fullmatch, words.split())):
        return FURNITURE
    return ARTICLE if tag in ("article", "main") else None


def give_roles(part: Part, role: str = OTHER) -> bool:
    """Set the roles of a wrapper's parts; furniture keeps all it holds. True if there is an article."""
    part.role = role if role == FURNITURE else own_role(part.name) or role
    return any([give_roles(inner, part.role) for inner in part.parts]) or part.role == ARTICLE


def keep_fixed(part: Part, least: int, judged: bool = True) -> None:
    """Leave ``same`` only where it makes furniture: at least ``least`` pages have it alike, outside the article."""
    fixed = judged and part.pages >= least and part.same is not None and any(part.same)
    holder = part.name.split(" ")[0] in HOLDERS
    if not fixed or holder:
        part.same = None
    for inner in part.parts:
        keep_fixed(inner, least, judged and not (fixed and holder) and part.name.split(" ")[0] not in ("article", "main"))


def infer_wrapper(pages: list[str]) -> str:
    """The wrapper of some pages of one host, as JSON."""
    different = list(dict.fromkeys(pages))
    wrapper = functools.reduce(align, [as_wrapper(parse(page)) for page in different])
    keep_fixed(wrapper, max(3, -(-len(different) // 2)))
    wrapper.optional = not give_roles(wrapper)  # of the page as a whole: it may have no article
    return json.dumps(wrapper, default=lambda part: [part.name, part.optional, part.repeated, part.text, part.parts, part.role, part.same])


@functools.lru_cache(4096)
def read_wrapper(text: str) -> Part:
    build = lambda name, optional, repeated, fixed, parts, role, same: Part(name, optional, repeated, fixed, [build(*p) for p in parts], role, same and frozenset(same))
    return build(*json.loads(text))


def blocks(element: Element, part: Part | None, role: str, wanted: str, fixed: bool) -> Iterator[str | None]:
    """Texts of the elements with the wanted role, None between blocks."""
    place = 0
    for item in element.items:
        if not isinstance(item, Element):
            if role == wanted:
                yield item
            continue
        inner = None
        if part:
            # A repeated part stays the current one; optional parts are passed over.
            found = next((k for k in range(place, len(part.parts)) if part.parts[k].name == item.name), None)
            if found is not None:
                inner, place = part.parts[found], found if part.parts[found].repeated else found + 1
        inner_role = inner.role if inner else role if role == FURNITURE else own_role(item.name) or role
        if fixed and inner and inner.same and item.digest in inner.same:
            inner, inner_role = None, FURNITURE
        yield None
        yield from blocks(item, inner, inner_role, wanted, fixed)
        yield None


def main_text(page: str, wrapper: Part) -> str:
    """The article's blocks, joined by spaces; without an article, all text that is not furniture.

    A page that has nothing but its host's fixed texts keeps them.
    """
    root = parse(page)
    return text_of(root, wrapper, True) or text_of(root, wrapper, False)


def text_of(root: Element, wrapper: Part, fixed: bool) -> str:
    for wanted in (ARTICLE, OTHER):
        text, found = [], False
        for item in blocks(root, wrapper, wrapper.role, wanted, fixed):
            found |= item is not None
            text.append(" " if item is None else html.unescape(item))
        if found:
            return " ".join("".join(text).split())
    return ""


def extract_main_text(pages: DataFrame, sample: int = 12) -> DataFrame:
    """``pages`` (``url``, ``html`` and any others) with the column ``text``.

    Wrappers are inferred from up to ``sample`` pages of each host, the first by
    a hash of the page.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = with_row(pages, host.alias("host"))
    first = Window.partitionBy("host").orderBy(F.xxhash64("row.url", "row.html"))
    chosen = (
        hosted.where(F.col("row.html").isNotNull())
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample)
        .select("host", "row.html")
    )

    def infer(table: pa.Table) -> pa.Table:
        return pa.table({"of_host": table["host"][:1], "wrapper": [infer_wrapper(table["html"].to_pylist())]})

    wrappers = chosen.groupBy("host").applyInArrow(infer, "of_host string, wrapper string")

    @F.pandas_udf("string")
    def extract(texts: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, read_wrapper(w)) if t else "" for t, w in zip(texts, wrapper, strict=True)])

    joined = hosted.join(wrappers, F.col("host") == F.col("of_host"), "left")
    return unpack_row(joined.select("row", extract("row.html", "wrapper").alias("text")), pages.columns, "text")
