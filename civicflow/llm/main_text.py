"""Main text of web pages by composite text density.

Running text has many characters for each tag and few of them inside links;
menus, footers and link lists are the opposite.  Every element gets a density:
characters per tag, lowered by the share of linked characters.  The element
whose children's densities sum to the most holds the article.  The least
density on the way from it up to the body is the threshold: an article split
over several elements reaches as far as others beside it are that dense, and
menus below it are left out of the article.  A menu is a list or container of
several short links and hardly anything else; headings, paragraphs, single
links and lists of references stay, linked or not.

Elements that are never article text (menus, headers, footers, sidebars, forms,
scripts, styles) and those whose class, id or role names an advert, a notice or
reader comments are left out before densities are counted.  A form that holds most
of a page's text is the page itself, as servers build some, and stays.

Broken markup is read as browsers read it, in time proportional to its length.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose whole content is never main text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside button select textarea input iframe object embed "
    "svg canvas audio video dialog menu".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: What closes an open paragraph or item that has no end tag.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}
#: Elements that can be a menu if they hold links, and those that no menu holds.
CONTAINERS = frozenset("ul ol div section".split())
TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote table dl figure".split())
#: Fewest characters for each link in a list of references or titles; menus have shorter labels.
TITLE_CHARS = 24
#: Text of these elements is read raw, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())

#: Elements nested deeper than this are read as if they stood beside each other.
MOST_DEPTH = 256

#: Class names of an article's own header.
_OWN_HEADER = re.compile(r"(?:^|(?<=\s))(?:entry|post|article|story|content|blog|news)[_-]+(?:header|masthead)(?=$|\s)", re.I)
#: Words in class, id or role that mark parts other than the article.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|gdpr|popup|modal|newsletter|"
    r"subscribe|sidebar|side-bar|nav\w*|menu|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|respond|"
    r"related|recommend\w*|share|sharing|social|pagination|pager|toolbar|skip|contentinfo|complementary|search)(?=$|[\s_-])",
    re.I,
)
# A quote counts only right after the equals sign.  A tag that never ends takes the rest of the page.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]{0,20000}+"|'[^']{0,20000}+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|\s|=)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """A node of the page: child elements and text in order, and what its subtree holds."""

    name: str
    parent: Element | None = None
    parts: list = field(default_factory=list)
    left_out: bool = False
    depth: int = 0
    text_block: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0


def parse(page: str) -> Element:
    """The element tree of a page.  Comments and raw text are dropped; missing end tags are supplied."""
    root = here = Element("html")
    at, stray = 0, set()
    while found := _TAG.search(page, at):
        if found.start() > at:
            here.parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if (id(here), name) in stray:
                continue
            node = here
            while node.parent and node.name != name:
                if node.name in ("article", "body") and name in INLINE:
                    break
                node = node.parent
            if node.name == name and node.parent:
                here = node.parent
            else:
                stray.add((id(here), name))
            continue
        if name in ("html", "body") and root.parts and name == "html":
            continue
        if name not in INLINE and name not in EMPTY | LEFT_OUT:
            node = here
            while node.parent and node.name in INLINE:
                node = node.parent
            if node.name == "p":
                here = node.parent
        if name in CLOSES:
            node = here
            while node.parent and node.name in INLINE | {"p", *CLOSES[name]}:
                if node.name in CLOSES[name]:
                    here = node.parent
                node = node.parent
        child = Element(name, here, depth=here.depth + 1)
        named = " ".join(x.strip("\"'") for x in _NAMES.findall(found[3])) if found[3] else ""
        named = _OWN_HEADER.sub(" ", named)
        child.left_out = name in LEFT_OUT or bool(
            found[3] and name not in ("html", "body", "article", "main") and (_OTHER_PARTS.search(named) or _HIDDEN.search(found[3]))
        ) or (name == "header" and not _inside(here, "article"))
        here.parts.append(child)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in EMPTY and not found[3].endswith("/") and child.depth < MOST_DEPTH:
            here = child
    if at < len(page):
        here.parts.append(page[at:])
    return root


def _inside(node: Element | None, name: str) -> bool:
    while node:
        if node.name == name:
            return True
        node = node.parent
    return False


def _in_order(root: Element) -> list[Element]:
    """Elements that are not left out, parents before children."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo.extend(x for x in reversed(node.parts) if isinstance(x, Element) and not x.left_out)
    return out


def weigh(root: Element) -> list[Element]:
    """Count characters, tags and links of every subtree and set the densities; returns the elements in order."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.text_block = node.name in TEXT_BLOCKS
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.left_out:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
                node.text_block |= part.text_block
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    whole = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + whole * node.chars + math.e)
            links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * max(math.log(links), 0.0) / base
    return nodes


def _is_menu(node: Element) -> bool:
    """Whether a list or container holds several short links and hardly anything else."""
    return (
        node.name in CONTAINERS
        and node.link_tags > 1
        and 2 * node.link_chars > node.chars
        and node.chars < TITLE_CHARS * node.link_tags
        and not node.text_block
    )


def _blocks(top: Element, threshold: float) -> list[str]:
    """Text blocks below ``top`` in page order, without menus under the threshold."""
    out, line = [], []

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            out.append(text)
        line.clear()

    todo: list = [top]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.name == "br":
            line.append(" ")
        elif not part.left_out and (part is top or part.density >= threshold or not _is_menu(part)):
            if part.name in INLINE:
                todo.extend(reversed(part.parts))
            else:
                end_block()
                todo.append(None)
                todo.extend(reversed(part.parts))
    end_block()
    return out


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by an empty line, white space inside a block made one space.

    A null or empty page, or one with nothing but left-out parts, has none.
    """
    if not page:
        return ""
    nodes = weigh(parse(page))
    forms = [x for x in nodes if x.name == "form" and 2 * x.chars <= nodes[0].chars]
    if forms:
        for form in forms:
            form.left_out = True
        nodes = weigh(nodes[0])
    best, most = nodes[0], -1.0
    for node in nodes:
        total = sum(x.density for x in node.parts if isinstance(x, Element) and not x.left_out)
        if total > most:
            best, most = node, total
    marked = [x for x in nodes if x.name in ("article", "main") and 2 * x.chars > nodes[0].chars]
    threshold, node = best.density, best
    while node.parent and node.name != "body":
        node = node.parent
        threshold = min(threshold, node.density)
    # One article may be split over siblings: widen to every parent that holds another child as dense as the path demands.
    node = best
    while node.parent and node.name not in ("article", "main", "body"):
        others = (x for x in node.parent.parts if isinstance(x, Element) and x is not node and not x.left_out)
        if (
            _inside(node.parent, "article")
            or (node is best and node.name in INLINE | {"p", "section"})
            or any(x.density >= threshold > 0 for x in others)
        ):
            best = node.parent
        node = node.parent
    if marked and not any(_inside(best, x.name) for x in marked):
        best = marked[0]
    return "\n\n".join(_blocks(best, threshold))


def page_text(page: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py()) for x in pages), pa.string(), size=len(pages))

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
